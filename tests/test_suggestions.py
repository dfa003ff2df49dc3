"""Suggestions against a comparison of every two users."""

import re

import pytest

from amity.operators import common, suggestions
from fixtures import feed_df
from test_properties import random_graph


def _expected(edges, k, skipped):
    users = {u for e in edges for u in e}
    friends = {u: {v for v in users if (u, v) in edges and (v, u) in edges} for u in users}
    rows = []
    for u in users:
        shared = [
            (-n, v) for v in users
            if v != u and not {(u, v), (v, u)} & edges and (n := len((friends[u] & friends[v]) - set(skipped)))
        ]
        rows += [(u, rank, v, -n) for rank, (n, v) in enumerate(sorted(shared)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("bits, listed", [(10, 128), (3, 5), (0, 5)])
def test_suggestions_equal_all_pairs(spark, bits, listed):
    edges = random_graph(11, n=90, p=0.03, hub_share=0.8)
    for hub, step in ((2, 2), (3, 3), (4, 5)):  # smaller hubs
        for v in range(5, 90, step):
            edges |= {(hub, v), (v, hub)}
    index = common.index_edges(feed_df(spark, sorted(edges)).select("src", "dst"), hot_users=3)
    hubs = suggestions.hub_users(index.edges)
    assert hubs
    for skipped in ([], hubs):
        got = suggestions.friend_suggestions(index, 4, skipped, hot_bits=bits, listed=listed).collect()
        assert sorted(map(tuple, got)) == _expected(edges, 4, skipped)


def test_no_friendships_give_no_suggestions(spark):
    index = common.index_edges(feed_df(spark, [(1, 2), (2, 3)]).select("src", "dst"))
    assert suggestions.friend_suggestions(index).count() == 0
    assert suggestions.friend_suggestions(common.index_edges(index.edges.limit(0))).count() == 0


def test_candidates_are_shuffled_once_to_their_user(spark):
    index = common.index_edges(feed_df(spark, random_graph(4, n=20, p=0.2)), 2)
    plan = suggestions.friend_suggestions(index, 3, hot_bits=0)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+L, suggested_id", plan)
