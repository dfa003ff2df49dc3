"""News, campaigns and erasures against plain searches and hand-made rows."""

import datetime as dt
import heapq
import random

from amity.operators import asof, common, coverage, erasure
from amity.plans import jobs
from amity.sources.tables import table_path
from conftest import folder
from fixtures import adjacency_df, feed_df, profile_df
from test_properties import random_graph

START = dt.datetime(2023, 1, 10)


def _timed_feed(spark, edges, rnd):
    times = {e: START + dt.timedelta(hours=rnd.randrange(-300, 600)) for e in edges}
    rows = [(*e, t + dt.timedelta(days=late), t) for e, t in times.items() for late in (0, 3)]
    df = spark.createDataFrame(rows, "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp")
    return df, times


def test_news_arrives_as_in_a_plain_search(spark):
    rnd, delay = random.Random(3), dt.timedelta(hours=24)
    edges = random_graph(5, n=60, p=0.04, hub_share=0.4)
    feed, times = _timed_feed(spark, edges, rnd)
    for source in (1, 7, 999):
        arrived, waiting = {}, [(START, source)]
        while waiting:
            now, user = heapq.heappop(waiting)
            if user in arrived:
                continue
            arrived[user] = now
            for a, b in edges:
                if a == user and (b, a) in edges:
                    heapq.heappush(waiting, (max(now, times[a, b], times[b, a]) + delay, b))
        if len(arrived) == 1:
            arrived = {}
        got = asof.news_arrival(feed, source, START, delay, hot_ids=[1]).collect()
        assert {r.user_id: r.arrived_at for r in got} == arrived and len(got) == len(arrived)


def test_news_rounds_do_not_shuffle_the_friendships(spark, monkeypatch):
    plans, store = [], asof.StoredRounds.store

    def noted(rounds, df, metric=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(rounds, df, metric)

    monkeypatch.setattr(asof.StoredRounds, "store", noted)
    feed, _ = _timed_feed(spark, random_graph(5, n=30, p=0.1), random.Random(3))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        asof.news_arrival(feed, 1, START, dt.timedelta(hours=24), hot_ids=[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) > 2
    assert all("hashpartitioning(src" not in p and "hashpartitioning(user_id" in p for p in plans[1:])


def test_lookups_count_what_existed_when_they_were_asked(spark):
    rnd = random.Random(4)
    edges = random_graph(6, n=30, p=0.15, hub_share=0.6)
    feed, times = _timed_feed(spark, edges, rnd)
    asked = [
        (i, rnd.randrange(1, 34), rnd.choice([None, 1, 2, *range(1, 34)]), START + dt.timedelta(hours=rnd.randrange(-300, 600)))
        for i in range(300)
    ] + [(1000 + i, 1, 2, START) for i in range(50)] + [(2000, 1, 2, None)]
    df = spark.createDataFrame(asked, "request_id bigint, user_a bigint, user_b bigint, requested_at timestamp")
    got = {r.request_id: r for r in asof.lookups_as_asked(df, feed).collect()}
    assert len(got) == len(asked)
    for i, a, b, at in asked:
        listed = lambda u: {w for (s, w), t in times.items() if s == u and at and t <= at}
        known = b is not None and a != b
        assert got[i].n_common == (len(listed(a) & listed(b)) if known else None)
        assert got[i].are_friends == ((b in listed(a) and a in listed(b)) if known else None)


def test_campaigns_choose_as_the_plain_rule(spark):
    edges = random_graph(8, n=70, p=0.03, hub_share=0.5) | {(200, 201), (201, 200)}
    reach = {}
    for a, b in edges:
        if (b, a) in edges:
            reach.setdefault(a, {a}).add(b)
    expected, covered = [], set()
    while len(covered) < len(reach):
        user = min(reach, key=lambda u: (-len(reach[u] - covered), u))
        new = len(reach[user] - covered)
        covered |= reach[user]
        expected.append((len(expected) + 1, user, new, len(covered)))
    index = common.index_edges(feed_df(spark, sorted(edges)).select("src", "dst"), hot_users=3)
    for k in (4, 1000):
        assert list(map(tuple, coverage.campaign_seed_users(index, k).collect())) == expected[:k]
    nobody = common.index_edges(index.edges.limit(0))
    assert coverage.campaign_seed_users(nobody).count() == 0


def test_campaign_rounds_do_not_shuffle_who_reaches_whom(spark, monkeypatch):
    plans, store = [], coverage.StoredRounds.store

    def noted(rounds, df, metric=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(rounds, df, metric)

    monkeypatch.setattr(coverage.StoredRounds, "store", noted)
    index = common.index_edges(feed_df(spark, sorted(random_graph(5, n=30, p=0.2))).select("src", "dst"), hot_users=2)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coverage.campaign_seed_users(index, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 3
    assert not any("hashpartitioning(dst" in p for p in plans[1:])


def test_erased_lines(spark):
    adjacency = {
        "3\t1,2": None, " 003\r": None, "13\t3,5": "13\t", "1\t2,03, 5 ,7,3": "1\t2,7", "1\t2,,x3": "1\t2,,x3",
        "2\t3,4\t3,5\tz": "2\t4\t3,5\tz", "": "", "# 3": "# 3", "4": "4", "4\t": "4\t", "5": None, "\t3": "\t",
    }
    rows = erasure.erased_adjacency_lines(adjacency_df(spark, [*adjacency, None]), [3, 5]).collect()
    assert {r.line: r.new_line for r in rows} == adjacency | {None: None}
    profiles = {"3,a": None, "\t05 \r,b,c": None, "3": None, "3x,3": "3x,3", "1,3": "1,3", "": ""}
    rows = erasure.erased_profile_lines(profile_df(spark, list(profiles)), [3, 5]).collect()
    assert {r.line: r.new_line for r in rows} == profiles


def test_erasing_writes_all_tables_and_leaves_the_input(spark, scratch):
    source = folder("odd")
    tables = ["adjacency_lines", "profile_lines", "friend_edges", "pair_lookups"]
    before = {t: spark.read.parquet(table_path(source, t)).count() for t in tables}
    changed = jobs.run_erase_users(spark, source, f"{scratch}/out", (3, 5))
    deleted = {s: changed.where(f"source = '{s}' and line is null").count() for s in tables[:2]}
    assert all(deleted.values())
    for t in tables:
        copy = spark.read.parquet(table_path(f"{scratch}/out", t))
        assert copy.columns == spark.read.parquet(table_path(source, t)).columns
        assert spark.read.parquet(table_path(source, t)).count() == before[t]
        if t in deleted:
            assert copy.count() == before[t] - deleted[t]
    left = spark.read.parquet(table_path(f"{scratch}/out", "friend_edges"))
    assert left.where("src in (3, 5) or dst in (3, 5)").count() == 0
    assert left.count() == spark.read.parquet(table_path(source, "friend_edges")).where(
        "src not in (3, 5) and (dst is null or dst not in (3, 5))"
    ).count()
    again = jobs.run_erase_users(spark, f"{scratch}/out", f"{scratch}/again", (3, 5))
    assert again.count() == 0
