"""Path-in, folder-out jobs over raw text files written by the test."""

import datetime as dt
import os

import pytest

from amity.plans import jobs
from fixtures import GOLDEN_ADJACENCY, GOLDEN_PROFILES


@pytest.fixture
def text_inputs(scratch):
    adj = os.path.join(scratch, "adj")
    users = os.path.join(scratch, "users")
    os.makedirs(adj)
    os.makedirs(users)
    with open(os.path.join(adj, "part-0.txt"), "w") as f:
        f.write("\n".join(GOLDEN_ADJACENCY[:5]) + "\n")
    with open(os.path.join(adj, "part-1.txt"), "w") as f:
        f.write("\n".join(GOLDEN_ADJACENCY[5:]) + "\r\n")
    with open(os.path.join(users, "users.txt"), "w") as f:
        f.write("id,first,last,street,city,state,zip,country,login,dob\n" + "\n".join(GOLDEN_PROFILES) + "\n")
    return adj, users


def test_text_jobs_write_reports(spark, scratch, text_inputs):
    adj, users = text_inputs
    out = os.path.join(scratch, "out")
    jobs.run_common_friends(spark, adj, f"{out}/common")
    lines = [r.value for r in spark.read.text(f"{out}/common").collect()]
    assert lines[1] == "0,2\t1, 3, 10" and "3,4\t" in lines
    jobs.run_top_pairs(spark, adj, f"{out}/top")
    final = [r.value for r in spark.read.text(f"{out}/top/final").collect()]
    assert final[:2] == ["0,2\t3", "0,1\t2"] and len(final) == 10
    assert spark.read.text(f"{out}/top/temp").count() == 13
    jobs.run_pair_friend_details(spark, 2, 0, adj, users, f"{out}/pair")
    assert [r.value for r in spark.read.text(f"{out}/pair").collect()] == ["0,2\t[Bo:Boise,Di:Dover,Ivy:Irving]"]
    jobs.run_friend_age_report(spark, adj, users, f"{out}/ages")
    ages = [r.value for r in spark.read.text(f"{out}/ages").collect()]
    assert ages[0] == "5\t6 Bay St,Fargo,ND\t45.5000" and ages[-1] == "7\t8 Fig St,Hilo,HI\t9.3333"
    jobs.run_youngest_circles(spark, adj, users, f"{out}/young", k=3)
    assert [r.value.split("\t")[0] for r in spark.read.text(f"{out}/young").collect()] == ["3", "10", "7"]
    with pytest.raises(Exception):
        jobs.run_common_friends(spark, adj, f"{out}/common")


def test_tables_and_incremental_update(spark, scratch, text_inputs):
    adj, users = text_inputs
    jobs.run_adjacency_quarantine(spark, adj, f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == 1  # the friendless "6\t" line
    jobs.run_current_profiles(spark, users, f"{scratch}/profiles")
    assert spark.read.parquet(f"{scratch}/profiles").count() == 9
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 2, t, t), (2, 1, t, t), (1, 3, t, t), (3, 1, t, t),
            (2, 3, t, t + dt.timedelta(days=200)), (3, 2, t, t + dt.timedelta(days=200))]
    feed = spark.createDataFrame(rows, "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp")
    feed.write.parquet(f"{scratch}/feed")
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    changed = {(r.user_a, r.user_b): list(r.common)
               for r in jobs.update_common_friends_table(spark, f"{scratch}/feed", f"{scratch}/cf", cut).collect()}
    assert changed == {(1, 2): [3], (1, 3): [2], (2, 3): [1]}
    assert jobs.read_common_friends_table(spark, f"{scratch}/cf").count() == 3


def test_text_lines_are_numbered_per_file(spark, scratch, text_inputs):
    from amity.sources.adjacency import read_adjacency_text

    adj, _ = text_inputs
    rows = read_adjacency_text(spark, adj).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_file["part-0.txt"]) == [(i + 1, line) for i, line in enumerate(GOLDEN_ADJACENCY[:5])]
    assert [n for n, _ in sorted(by_file["part-1.txt"])] == [1, 2, 3, 4, 5]
