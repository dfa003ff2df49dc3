"""Golden answers on the ten-user graph, including the exact report text."""

import datetime as dt

import pytest

from amity.operators import ages, common, graph
from amity.sources.adjacency import adjacency_edges, read_adjacency
from amity.sources.profiles import current_profiles
from amity.sources.reports import read_report, report_line, write_report
from fixtures import GOLDEN_ADJACENCY, GOLDEN_PROFILES, adjacency_df, profile_df
from pyspark.sql import functions as F

COMMON = {
    (0, 1): [2, 3], (0, 2): [1, 3, 10], (0, 3): [1, 2], (0, 10): [2],
    (1, 2): [0, 3], (1, 3): [0, 2], (2, 3): [0, 1], (2, 10): [0],
    (3, 4): [], (4, 5): [7], (4, 7): [5], (5, 7): [4], (7, 8): [],
}
TOP = [(0, 2), (0, 1), (0, 3), (1, 2), (1, 3), (2, 3), (0, 10), (2, 10), (4, 5), (4, 7)]
DETAILS_TEXT = {
    (0, 1): "[Cy:Cary,Di:Dover]", (0, 2): "[Bo:Boise,Di:Dover,Ivy:Irving]",
    (0, 3): "[Bo:Boise,Cy:Cary]", (0, 10): "[Cy:Cary]", (1, 2): "[Ada:Austin,Di:Dover]",
    (1, 3): "[Ada:Austin,Cy:Cary]", (2, 3): "[Ada:Austin,Bo:Boise]", (2, 10): "[Ada:Austin]",
    (4, 5): "[Hal:Hilo]", (4, 7): "[Fen:Fargo]", (5, 7): "[Eli:Erie]",
}
AGE_REPORT = [
    (5, "6 Bay St,Fargo,ND", 2, "45.5000"),
    (4, "5 Yew St,Erie,PA", 3, "38.6667"),
    (2, "3 Ash St,Cary,NC", 4, "37.2500"),
    (1, "2 Elm St,Boise,ID", 3, "36.6667"),
    (0, "1 Oak St,Austin,TX", 4, "34.7500"),
    (3, "4 Fir St,Dover,DE", 4, "32.2500"),
    (10, "9 Gum St,Irving,TX", 2, "28.5000"),
    (7, "8 Fig St,Hilo,HI", 3, "9.3333"),
]


@pytest.fixture(scope="module")
def golden(spark):
    edges = adjacency_edges(adjacency_df(spark, GOLDEN_ADJACENCY))
    index = common.index_edges(edges)
    profiles = current_profiles(profile_df(spark, GOLDEN_PROFILES))
    return index, profiles


def test_common_friends(golden):
    index, _ = golden
    got = {(r.user_a, r.user_b): list(r.common) for r in common.common_friend_lists(graph.friend_pairs(index.edges), index).collect()}
    assert got == COMMON


def test_top_pairs(golden):
    index, _ = golden
    counts = common.common_friend_counts_for(graph.friend_pairs(index.edges), index)
    rows = common.top_pairs(counts, 10).orderBy("position").collect()
    assert [(r.user_a, r.user_b) for r in rows] == TOP
    assert [r.position for r in rows] == list(range(1, 11))
    assert [r.n_common for r in rows] == [len(COMMON[p]) for p in TOP]


def test_top_pairs_plans_as_take_ordered(golden):
    index, _ = golden
    counts = common.common_friend_counts_for(graph.friend_pairs(index.edges), index)
    plan = common.top_pairs(counts, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("pair", sorted(DETAILS_TEXT))
def test_pair_details_text(golden, pair):
    index, profiles = golden
    for a, b in (pair, pair[::-1]):
        df = common.pair_friend_details(index.edges, profiles, a, b)
        lines = [r.value for r in df.select(report_line(df, "pair_details").alias("value")).collect()]
        assert lines == [f"{pair[0]},{pair[1]}\t{DETAILS_TEXT[pair]}"]


def test_pair_details_absent_for_empty_and_non_friends(golden):
    index, profiles = golden
    assert common.pair_friend_details(index.edges, profiles, 3, 4).count() == 0
    # Users 1 and 10 share 0 and 2 but do not list each other.
    assert common.pair_friend_details(index.edges, profiles, 1, 10).count() == 0


def test_pair_details_empty_when_shared_friend_has_no_profile(spark, golden):
    index, _ = golden
    without_7 = current_profiles(profile_df(spark, [p for p in GOLDEN_PROFILES if not p.startswith("7,")]))
    rows = common.pair_friend_details(index.edges, without_7, 4, 5).collect()
    assert [(r.user_a, r.user_b, list(r.details)) for r in rows] == [(4, 5, [])]


def test_all_pair_details_matches_single_pair(golden):
    index, profiles = golden
    df = common.all_pair_details(index, profiles)
    got = {(r.user_a, r.user_b): r.value[r.value.index("\t") + 1:]
           for r in df.select("user_a", "user_b", report_line(df, "pair_details").alias("value")).collect()}
    assert got == DETAILS_TEXT


def test_friend_age_report(golden):
    index, profiles = golden
    df = ages.friend_age_report(index, profiles, dt.date(2024, 1, 1))
    rows = df.orderBy("position").select(
        "position", "user_id", "address", "n_friends", report_line(df, "age_report").alias("line")
    ).collect()
    assert [r.position for r in rows] == list(range(1, 9))
    assert [(r.user_id, r.address, r.n_friends, r.line.split("\t")[2]) for r in rows] == AGE_REPORT
    assert rows[0].line == "5\t6 Bay St,Fargo,ND\t45.5000"


def test_youngest_circles_is_report_suffix(golden):
    index, profiles = golden
    rows = ages.youngest_circles(ages.friend_age_rows(index, profiles), 3).orderBy("position").collect()
    assert [(r.position, r.user_id) for r in rows] == [(1, 3), (2, 10), (3, 7)]


def test_unknown_age_counts_as_zero(golden):
    index, profiles = golden
    row = ages.avg_friend_age(index, profiles).where("user_id = 7").collect()[0]
    # Listers of 7 are 4, 5 and 8; 5 has no readable date, 8 no profile.
    assert (row.n_friends, row.age_sum) == (3, 10408)


def test_common_friends_report_text_and_roundtrip(spark, golden, scratch):
    index, _ = golden
    cf = common.common_friend_lists(graph.friend_pairs(index.edges), index)
    path = f"{scratch}/report"
    write_report(cf, path, "common_friends", order=[F.asc("user_a"), F.asc("user_b")])
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[:2] == ["0,1\t2, 3", "0,2\t1, 3, 10"]
    assert "3,4\t" in lines and "0,2\t1, 3, 10" in lines
    back = {(r.user_a, r.user_b): list(r.common) for r in read_report(spark, path, "common_friends").collect()}
    assert back == COMMON
    with pytest.raises(Exception):
        write_report(cf, path, "common_friends")


def test_read_adjacency_lists(spark):
    rows = {r.user_id: list(r.friends) for r in read_adjacency(adjacency_df(spark, GOLDEN_ADJACENCY)).collect()}
    assert 6 not in rows
    assert rows[0] == [1, 2, 3, 10] and rows[10] == [0, 2]
