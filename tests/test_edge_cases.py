"""Hand-worked edge cases of parsing, pairing and the age arithmetic."""

import datetime as dt

from amity.operators import ages, common, graph
from amity.sources.adjacency import adjacency_edges, adjacency_rejects, read_adjacency
from amity.sources.profiles import current_profiles, parse_profiles, profile_rejects
from fixtures import GOLDEN_PROFILES, adjacency_df, feed_df, profile_df


def lists(spark, lines):
    index = common.index_edges(adjacency_edges(adjacency_df(spark, lines)))
    return {(r.user_a, r.user_b): list(r.common)
            for r in common.common_friend_lists(graph.friend_pairs(index.edges), index).collect()}


def test_one_way_edge_makes_no_pair(spark):
    assert lists(spark, ["1\t2,3", "2\t1,3", "3\t1"]) == {(1, 2): [3], (1, 3): []}
    one_way = graph.one_way_edges(feed_df(spark, [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1)])).collect()
    assert [(r.src, r.dst) for r in one_way] == [(2, 3)]


def test_repeated_entries_and_lines_merge(spark):
    got = {r.user_id: list(r.friends) for r in read_adjacency(adjacency_df(spark, ["1\t2,2", "1\t3", "2\t1", "3\t1"])).collect()}
    assert got[1] == [2, 3]


def test_self_loop_is_dropped(spark):
    assert lists(spark, ["1\t1,2", "2\t1"]) == {(1, 2): []}


def test_leading_zeros_and_bad_entries(spark):
    assert lists(spark, ["1\t02,3,x", "2\t1,3", "3\t1,2"])[(1, 3)] == [2]


def test_malformed_lines_yield_nothing_and_give_reasons(spark):
    lines = ["", "   ", "6", "6\t", "1\t2\t3", "a1\t2", " 7 \t 8 ,x,,1e5\r", "9\tx,null"]
    df = adjacency_df(spark, lines)
    assert [(r.src, r.dst) for r in adjacency_edges(df).collect()] == [(7, 8)]
    reasons = {r.line_no: r.reason for r in adjacency_rejects(df).collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "no_friends", 4: "no_friends",
                       5: "too_many_fields", 6: "bad_user", 8: "no_friends"}


def test_profile_validity_and_reasons(spark):
    lines = ["id,first_name,last_name,street,city,state,zip,country,login,birth_date",
             "1,Bo,x,2 Elm St,Boise,ID,x,x,x",
             "2,Cy,x,Apt 1, 3 Ash St,Cary,NC,x,x,x,2/29/2000",
             " 3,Di,x,4 Fir St,Dover,DE,x,x,x, 12/31/1970 ",
             "",
             "4,Eli,x,5 Yew St,Erie,PA,x,x,x,02/30/1990",
             "5,Fen,x,6 Bay St,Fargo,ND,x,x,x,1/2/90",
             "6,Gil,x,7 Box St,Gary,IN,x,x,x,2031-01-01",
             "7,Hal,x,8 Fig St,Hilo,HI,x,x,x,1/1/2031"]
    df = profile_df(spark, lines)
    valid = {r.user_id: r.dob for r in parse_profiles(df).collect()}
    assert valid == {3: dt.date(1970, 12, 31), 4: None, 5: None, 6: None, 7: dt.date(2031, 1, 1)}
    reasons = {r.line_no: r.reason for r in profile_rejects(df).collect()}
    assert reasons == {1: "bad_user", 2: "field_count", 3: "field_count", 5: "blank"}


def test_last_line_in_load_order_wins(spark):
    zed = "1,Zed,x,2 Elm St,Boise,ID,x,x,x,06/15/1980"
    early = profile_df(spark, GOLDEN_PROFILES, loaded_at=dt.datetime(2023, 1, 1))
    late = profile_df(spark, [zed], file_name="delta.txt", loaded_at=dt.datetime(2023, 2, 1), start_id=100)
    cur = {r.user_id: r.name for r in current_profiles(early.unionByName(late)).collect()}
    assert cur[1] == "Zed"
    older = profile_df(spark, [zed], file_name="delta.txt", loaded_at=dt.datetime(2022, 2, 1), start_id=100)
    cur = {r.user_id: r.name for r in current_profiles(early.unionByName(older)).collect()}
    assert cur[1] == "Bo"
    same_file = profile_df(spark, GOLDEN_PROFILES + [zed])
    assert {r.user_id: r.name for r in current_profiles(same_file).collect()}[1] == "Zed"


def test_negative_averages_sort_numerically(spark):
    # Three isolated pairs whose members are aged 365, -365 and -730 days.
    as_of = dt.date(2024, 1, 1)
    adj = ["1\t2", "2\t1", "3\t4", "4\t3", "5\t6", "6\t5"]
    births = {1: as_of - dt.timedelta(365), 2: as_of - dt.timedelta(365),
              3: as_of + dt.timedelta(365), 4: as_of + dt.timedelta(365),
              5: as_of + dt.timedelta(730), 6: as_of + dt.timedelta(730)}
    prof = [f"{u},N{u},x,S{u},C{u},T,x,x,x,{d.month}/{d.day}/{d.year}" for u, d in births.items()]
    index = common.index_edges(adjacency_edges(adjacency_df(spark, adj)))
    rows = ages.friend_age_report(index, current_profiles(profile_df(spark, prof)), as_of).orderBy("position").collect()
    assert [r.avg_age for r in rows] == [1.0, 1.0, -1.0, -1.0, -2.0, -2.0]
    assert [r.user_id for r in rows] == [1, 2, 3, 4, 5, 6]


def test_hub_star_with_ring(spark):
    n = 5000
    pairs = []
    for leaf in range(1, n + 1):
        nxt = leaf % n + 1
        pairs += [(0, leaf), (leaf, 0), (leaf, nxt), (nxt, leaf)]
    index = common.index_edges(feed_df(spark, pairs).select("src", "dst").distinct())
    counts = common.common_friend_counts_for(graph.friend_pairs(index.edges), index)
    hist = {r.n_common: r["count"] for r in counts.groupBy("n_common").count().collect()}
    assert hist == {2: n, 1: n}


def test_strict_parsing_raises_on_malformed_lines(spark):
    import pytest
    ok = adjacency_df(spark, ["", "6", "6\t", "1\t2,3", "2\t1"])
    assert adjacency_edges(ok, strict=True).count() == 3
    for bad in (["1\t2\t3"], ["a\t1"], ["1\t2,x"]):
        with pytest.raises(Exception):
            adjacency_edges(adjacency_df(spark, bad), strict=True).collect()
    with pytest.raises(Exception):
        parse_profiles(profile_df(spark, ["1,Bo,x,2 Elm St,Boise,ID,x,x,x"]), strict=True).collect()
    assert parse_profiles(profile_df(spark, ["", GOLDEN_PROFILES[0]]), strict=True).count() == 1


def test_unknown_age_skip(spark):
    from fixtures import GOLDEN_ADJACENCY
    index = common.index_edges(adjacency_edges(adjacency_df(spark, GOLDEN_ADJACENCY)))
    profiles = current_profiles(profile_df(spark, GOLDEN_PROFILES))
    row = ages.avg_friend_age(index, profiles, unknown_age="skip").where("user_id = 7").collect()[0]
    assert (row.n_friends, row.avg_age) == (1, 28.0)


def test_one_way_on_text_edges(spark):
    edges = adjacency_edges(adjacency_df(spark, ["1\t2,3", "2\t1,3", "3\t1"]))
    assert [(r.src, r.dst) for r in graph.one_way(edges).collect()] == [(2, 3)]


def test_days_are_utc_whatever_the_session_zone(spark):
    from amity.operators import quality

    t = dt.datetime(2024, 3, 1, 23, 30)
    rows = [(1, 2, t, t + dt.timedelta(hours=1)), (2, 1, t, t + dt.timedelta(days=4))]
    feed = spark.createDataFrame(rows, "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = feed  # the same instants, read under another zone
        days = {r.load_day: r.n_rows for r in quality.feed_lateness_report(shifted).collect()}
        new = [(r.day, r.new_pairs, r.late_rows) for r in quality.daily_new_friendships(shifted).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {dt.date(2024, 3, 2): 1, dt.date(2024, 3, 5): 1}
    assert new == [(dt.date(2024, 3, 1), 1, 1)]
