"""Physical plans stay inside the JVM and never pair rows blindly."""

import pytest

from amity.plans import queries
from conftest import folder

BATCH = [
    "common_friends", "top_pairs", "pair_friend_details", "friend_age_report", "youngest_circles",
    "batch_pair_details", "all_pair_details", "adjacency_text_export", "pair_lookup_counts",
    "edge_set", "to_adjacency", "friend_pairs", "one_way_edges", "edge_common_friends",
    "edge_common_friend_counts", "edge_top_pairs", "user_degrees", "degree_histogram",
    "top_connected_users", "graph_summary", "user_clustering", "common_friend_histogram",
    "pair_jaccard", "closest_friends", "same_city_share", "read_adjacency", "adjacency_rejects",
    "adjacency_to_edges", "read_profiles", "profile_rejects", "dedupe_profiles",
    "profile_conflicts", "missing_profile_friends", "friendless_profiles",
    "graph_quality_summary", "feed_lateness_report", "adjacency_feed_diff",
    "daily_new_friendships", "approx_pair_jaccard", "approx_two_hop_reach",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(queries, name)(spark, folder("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("name", ["top_pairs", "edge_top_pairs", "top_connected_users", "youngest_circles"])
def test_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in _plan(getattr(queries, name)(spark, folder("sf0.001")))


def test_feed_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(queries.user_degrees(spark, folder("sf0.001")))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "IsNotNull(dst)" in pushed
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_text_input_is_read_once_unless_lines_are_counted(spark, scratch):
    from amity.plans import inputs
    from amity.sources import adjacency, profiles

    with open(f"{scratch}/lines.txt", "w") as f:
        f.write("1\t2,3\n2\t1\n")
    plans = [
        _plan(adjacency.adjacency_edges(inputs.adjacency_lines(spark, scratch))),
        _plan(profiles.current_profiles(inputs.profile_lines(spark, scratch))),
    ]
    assert all(p.count("FileScan text") == 1 and "Join" not in p for p in plans)



def test_members_that_hubs_cover_are_dropped_in_the_join(spark):
    plan = _plan(queries.two_hop_reach(spark, folder("sf0.001")))
    assert any("Join" in line and " & " in line for line in plan.splitlines())
