"""Streaming jobs over files that arrive in several drops, with restarts:
the stored tables equal the batch answers over all rows."""

import datetime as dt

from amity.operators.graph import user_degrees
from amity.sources.feed import edge_set
from amity.sources.profiles import current_profiles
from amity.streaming import jobs
from conftest import rows_of
from fixtures import GOLDEN_PROFILES, profile_df

T0 = dt.datetime(2024, 1, 1)


def feed_rows():
    rows = []
    for i, (s, d) in enumerate([(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (1, 2), (4, 4), (5, None), (3, 2), (6, 1)]):
        rows.append((s, d, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, minutes=5)))
    # A late re-delivery with an earlier recorded time for edge (2, 3).
    rows.append((2, 3, T0 - dt.timedelta(days=3), T0 + dt.timedelta(days=30)))
    return rows


SCHEMA = "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp"


def drop_files(spark, folder, rows, start):
    """Write each row group as its own arriving file."""
    for j, chunk in enumerate([rows[i:i + 3] for i in range(0, len(rows), 3)]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/friend_edges-{start + j:04d}.parquet")


def test_edge_dedupe_resumes_without_loss_or_repeat(spark, scratch):
    rows = feed_rows()
    src = f"{scratch}/in"
    drop_files(spark, src, rows[:6], 0)
    table = jobs.edge_table(f"{scratch}/edges")
    glob = jobs.table_files(src, "friend_edges")
    jobs.dedupe_feed(spark, glob, table, f"{scratch}/ck", files_per_batch=1).awaitTermination()
    drop_files(spark, src, rows[6:], 10)
    jobs.dedupe_feed(spark, glob, table, f"{scratch}/ck", files_per_batch=1).awaitTermination()
    jobs.dedupe_feed(spark, glob, table, f"{scratch}/ck").awaitTermination()
    want = rows_of(edge_set(spark.createDataFrame(rows, SCHEMA)))
    assert rows_of(table.read(spark).select("src", "dst", "first_recorded_at", "first_loaded_at")) == want


def test_degrees_resume(spark, scratch):
    rows = feed_rows()
    src = f"{scratch}/in"
    drop_files(spark, src, rows[:5], 0)
    glob = jobs.table_files(src, "friend_edges")
    args = (spark, glob, f"{scratch}/edges", f"{scratch}/deltas", f"{scratch}/ck")
    jobs.track_degrees(*args, files_per_batch=1).awaitTermination()
    drop_files(spark, src, rows[5:], 10)
    jobs.track_degrees(*args, files_per_batch=1).awaitTermination()
    jobs.track_degrees(*args).awaitTermination()
    want = rows_of(user_degrees(spark.createDataFrame(rows, SCHEMA)))
    assert rows_of(jobs.read_degrees(spark, f"{scratch}/deltas")) == want


def test_profile_upsert_later_load_wins(spark, scratch):
    zed = "1,Zed,x,2 Elm St,Boise,ID,x,x,x,06/15/1980"
    first = profile_df(spark, GOLDEN_PROFILES + ["id,first,last,street,city,state,zip,country,login,dob"])
    delta = profile_df(spark, [zed], file_name="delta.txt", loaded_at=dt.datetime(2023, 6, 1), start_id=100)
    src = f"{scratch}/in"
    # The delta file arrives first; its later load time still wins.
    delta.coalesce(1).write.parquet(f"{src}/profile_lines-0001")
    table = jobs.profile_table(f"{scratch}/profiles")
    glob = f"{src}/profile_lines-*"
    jobs.upsert_profiles(spark, glob, table, f"{scratch}/q", f"{scratch}/ck").awaitTermination()
    first.coalesce(1).write.parquet(f"{src}/profile_lines-0002")
    jobs.upsert_profiles(spark, glob, table, f"{scratch}/q", f"{scratch}/ck").awaitTermination()
    got = rows_of(jobs.read_profile_table(spark, table))
    want = rows_of(current_profiles(first.unionByName(delta)))
    assert got == want
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_adjacency_ingest_dedupes_across_files(spark, scratch):
    from fixtures import adjacency_df
    src = f"{scratch}/in"
    adjacency_df(spark, ["1\t2,3", "2\t1", "x\t1"]).coalesce(1).write.parquet(f"{src}/adjacency_lines-0001")
    adjacency_df(spark, ["1\t3,2", "3\t1"], file_name="b.txt").coalesce(1).write.parquet(f"{src}/adjacency_lines-0002")
    queries = jobs.ingest_adjacency(spark, f"{src}/adjacency_lines-*", f"{scratch}/edges", f"{scratch}/q",
                                    f"{scratch}/ck", files_per_batch=1)
    for q in queries:
        q.awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/edges").collect()) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()] == ["bad_user"]


def test_common_counts_resume_and_match_batch(spark, scratch):
    import random

    from amity.operators import common
    from amity.sources.feed import distinct_edges
    from amity.operators.graph import friend_pairs

    rng = random.Random(5)
    rows = []
    for i in range(400):
        # User 1 is a hub that most others befriend.
        a, b = (1 if rng.random() < 0.3 else rng.randrange(1, 30)), rng.randrange(1, 60)
        rows.append((a, b, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1)))
        if rng.random() < 0.7:
            rows.append((b, a, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 2)))
    src = f"{scratch}/in"
    for j, start in enumerate(range(0, len(rows), 120)):
        spark.createDataFrame(rows[start:start + 120], SCHEMA).coalesce(1).write.parquet(
            f"{src}/friend_edges-{j:04d}.parquet")
        if j == 1:
            args = (spark, jobs.table_files(src, "friend_edges"), f"{scratch}/edges", f"{scratch}/deltas", f"{scratch}/ck")
            jobs.track_common_counts(*args, files_per_batch=1).awaitTermination()
    jobs.track_common_counts(*args, files_per_batch=1).awaitTermination()
    index = common.index_edges(distinct_edges(spark.createDataFrame(rows, SCHEMA)))
    want = rows_of(common.common_friend_counts_for(friend_pairs(index.edges), index))
    assert rows_of(jobs.read_common_counts(spark, f"{scratch}/deltas")) == want


def test_daily_friendships_emit_closed_days_once(spark, scratch):
    from amity.operators.quality import daily_new_friendships

    day = dt.datetime(2024, 5, 1)
    rows = [
        (1, 2, day + dt.timedelta(hours=1), day + dt.timedelta(hours=2)),
        (2, 1, day + dt.timedelta(hours=1), day + dt.timedelta(hours=3)),
        (3, 4, day + dt.timedelta(days=1), day + dt.timedelta(days=1, hours=1)),
        # Late: loaded more than three days after its day began.
        (5, 6, day + dt.timedelta(hours=5), day + dt.timedelta(days=4)),
        (7, 8, day + dt.timedelta(days=7), day + dt.timedelta(days=7, hours=1)),
        (1, 2, day - dt.timedelta(days=1), day + dt.timedelta(days=9)),
    ]
    src = f"{scratch}/in"
    for j, chunk in enumerate([rows[:3], rows[3:5], rows[5:]]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{src}/friend_edges-{j:04d}.parquet")
        if j == 0:
            args = (spark, jobs.table_files(src, "friend_edges"), f"{scratch}/state", f"{scratch}/out", f"{scratch}/ck")
            jobs.track_daily_friendships(*args, files_per_batch=1).awaitTermination()
    jobs.track_daily_friendships(*args, files_per_batch=1).awaitTermination()
    want = rows_of(daily_new_friendships(spark.createDataFrame(rows, SCHEMA)))
    assert rows_of(jobs.read_daily_state(spark, f"{scratch}/state")) == want
    emitted = [r.day for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(emitted) == sorted(set(emitted))
    # The last clock is May 10: May 8 closes on May 11 and stays open.
    assert dt.date(2024, 5, 1) in emitted and dt.date(2024, 5, 8) not in emitted


def test_snapshots_hold_one_row_per_key_and_change_no_answer(spark, scratch):
    latest = jobs.KeyedTable(f"{scratch}/latest", ["id"], snapshot_every=2, order=["at"])
    total = jobs.CounterTable(f"{scratch}/total", ["id"], snapshot_every=2)
    batches = [[(1, 5), (2, 1)], [(1, 4), (3, 1)], [(2, 1), (3, 9)], [(1, 1)], [(4, 4)]]
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "id long, at long")
        for table in (latest, total):
            table.write_batch(batch, i)
            table.write_batch(batch, i)  # a replay
    assert rows_of(latest.read(spark)) == [(1, 5), (2, 1), (3, 9), (4, 4)]
    assert rows_of(total.read(spark)) == [(1, 10), (2, 2), (3, 10), (4, 4)]
    assert spark.read.parquet(f"{scratch}/total/snapshots/through=3").count() == 3


def test_edge_store_reads_the_buckets_of_given_users_only(spark, scratch):
    store = jobs.EdgeStore(f"{scratch}/store", "src", buckets=8, snapshot_every=2)
    batches = [[], [(i, 0) for i in range(50)], [(i, 1) for i in range(50)], [(3, 7)], [(3, 8)]]
    users = spark.createDataFrame([(3,)], "u long")
    for i, edges in enumerate(batches):
        for _ in range(2):  # the second one is a replay
            store.write_batch(spark.createDataFrame(edges, "src long, dst long"), i)
        got = store.of(users, i).where("src = 3")
        assert rows_of(got.select("dst")) == sorted((d,) for b in batches[:i + 1] for s, d in b if s == 3)
    assert rows_of(got.where("batch_id = 4").select("dst")) == [(8,)]
    assert store.of(users, 4).select("src").distinct().count() < 25


def test_broken_stored_table_is_an_error(spark, scratch):
    import pytest

    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/t")
    assert jobs.stored(spark, f"{scratch}/none") is None
    with pytest.raises(Exception):
        jobs.stored(spark, f"{scratch}/t").collect()
