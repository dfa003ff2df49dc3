"""Shared-friend results against brute force on seeded random graphs with a
hub, for every split of users into hot and cold."""

import itertools
import random

import pytest

from amity.operators import common, graph, metrics
from fixtures import feed_df


def random_graph(seed, n=120, p=0.06, hub_share=0.8):
    rng = random.Random(seed)
    edges = set()
    for a, b in itertools.combinations(range(1, n + 1), 2):
        if rng.random() < p:
            edges |= {(a, b), (b, a)}
    for u in range(2, n + 1):
        if rng.random() < hub_share:
            edges |= {(1, u), (u, 1)}
    # A few one-way entries, repeats and junk rows.
    for _ in range(20):
        a, b = rng.randrange(1, n + 1), rng.randrange(1, n + 1)
        if a != b:
            edges.add((a, b))
    return edges


def brute(edges):
    lists = {}
    for s, d in edges:
        lists.setdefault(s, set()).add(d)
    pairs = {(a, b) for a, b in edges if a < b and (b, a) in edges}
    return {p: sorted(lists[p[0]] & lists[p[1]]) for p in pairs}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("hot_users", [0, 1, 3, 1000])
def test_common_friends_equal_brute_force(spark, seed, hot_users):
    edges = random_graph(seed)
    raw = list(edges) + [(s, d) for s, d in list(edges)[:30]] + [(5, None), (7, 7)]
    from amity.sources.feed import distinct_edges
    index = common.index_edges(distinct_edges(feed_df(spark, raw)), hot_users=hot_users)
    pairs = graph.friend_pairs(index.edges)
    got = {(r.user_a, r.user_b): list(r.common) for r in common.common_friend_lists(pairs, index).collect()}
    assert got == brute(edges)
    counts = {(r.user_a, r.user_b): r.n_common for r in common.common_friend_counts_for(pairs, index).collect()}
    assert counts == {k: len(v) for k, v in got.items()}


def test_triangles_sum_and_partition_independence(spark):
    edges = random_graph(3)
    sym = {(a, b) for a, b in edges if (b, a) in edges}
    tri = sum(1 for a, b, c in itertools.combinations(sorted({u for e in sym for u in e}), 3)
              if (a, b) in sym and (b, c) in sym and (a, c) in sym)
    index = common.index_edges(feed_df(spark, list(edges)).select("src", "dst"))
    per_user = metrics.user_clustering(index).collect()
    assert sum(r.triangles for r in per_user) == 3 * tri
    summary = metrics.graph_summary(index).collect()[0]
    assert summary.n_triangles == tri
    wide = common.index_edges(feed_df(spark, list(edges)).select("src", "dst").repartition(13))
    a = sorted(tuple(r) for r in common.common_friend_lists(graph.friend_pairs(index.edges), index).collect())
    b = sorted(tuple(r) for r in common.common_friend_lists(graph.friend_pairs(wide.edges), wide).collect())
    assert a == b


@pytest.mark.parametrize("hot_bits", [0, 2, 16])
def test_two_hop_reach_equals_brute_force(spark, hot_bits):
    from amity.operators.reach import two_hop_reach

    edges = random_graph(11, n=90, p=0.05, hub_share=0.7)
    adj = {}
    for a, b in edges:
        if (b, a) in edges:
            adj.setdefault(a, set()).add(b)
    want = {}
    for u, friends in adj.items():
        reach = set(friends)
        for v in friends:
            reach |= adj[v]
        reach.discard(u)
        want[u] = (len(friends), len(reach))
    index = common.index_edges(feed_df(spark, sorted(edges)).select("src", "dst"))
    got = {r.user_id: (r.n_friends, r.n_reach) for r in two_hop_reach(index, hot_bits).collect()}
    assert got == want


@pytest.mark.parametrize("hot_users", [0, 2, 50])
def test_short_and_long_lists_share_the_same_friends(spark, monkeypatch, hot_users):
    monkeypatch.setattr(common, "SHORT_LIST", 5)
    edges = random_graph(11, n=40, p=0.15, hub_share=0.7)
    index = common.index_edges(feed_df(spark, edges), hot_users)
    listed = {u: {b for a, b in edges if a == u} for u in range(60)}
    assert any(len(listed[a]) <= 5 for a, _ in edges) and sum(len(v) > 5 for v in listed.values()) > 2
    want = {(a, b): sorted(listed[a] & listed[b]) for a in range(1, 50) for b in range(a + 1, 50)}
    pairs = spark.createDataFrame(list(want), "user_a bigint, user_b bigint")
    lists = common.common_friend_lists(pairs, index).collect()
    assert len(lists) == len(want) and {(r.user_a, r.user_b): r.common for r in lists} == want
    counts = common.common_friend_counts_for(pairs, index).collect()
    assert sorted(map(tuple, counts)) == sorted((*k, len(v)) for k, v in want.items())
    members = common.shared_members(pairs, index).collect()
    assert sorted(map(tuple, members)) == sorted((*k, w) for k, v in want.items() for w in v)


def test_short_lists_travel_whole(spark):
    """Pairs of users with short lists make no row per candidate."""
    edges = [(a, b) for a in range(1, 9) for b in range(1, 9) if a != b]
    index = common.index_edges(feed_df(spark, edges), hot_users=1)
    hot = next(iter(index.hot))
    rows = common.wedge_candidates(index.friends, index, long_only=True).collect()
    assert len(rows) == 7 * 7 and {r.y for r in rows} == {hot}


def test_repeated_edges_are_indexed_once(spark):
    """An index groups its edges by pair, so they need no grouping before."""
    edges = [(1, 2), (2, 1), (1, 2), (3, 1), (3, 1), (1, 3), (2, 3), (4, 1)]
    index = common.index_edges(feed_df(spark, edges).repartition(5), hot_users=2)
    assert sorted(tuple(r) for r in index.edges.collect()) == sorted(set(edges))
    assert index.hot == {1: 5, 3: 3}
    counts = common.common_friend_counts_for(index.friends, index)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 2, 1), (1, 3, 0)]
