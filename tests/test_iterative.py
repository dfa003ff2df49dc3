"""Iterative graph algorithms against brute force on a seeded graph with a hub."""

import pytest

from amity.operators import common
from fixtures import feed_df
from test_properties import random_graph


@pytest.fixture(scope="module")
def graph_case(spark):
    edges = random_graph(7, n=80, p=0.04, hub_share=0.5)
    # A separate chain component, far from the hub.
    for a, b in [(200, 201), (201, 202), (202, 203)]:
        edges |= {(a, b), (b, a)}
    adj = {}
    for a, b in edges:
        if (b, a) in edges:
            adj.setdefault(a, set()).add(b)
    index = common.index_edges(feed_df(spark, sorted(edges)).select("src", "dst"), hot_users=3)
    return index, adj


def test_components_look_frequent_ids_up_map_side(spark, monkeypatch):
    from amity.operators import components

    asked = []
    join = components.lookup_join
    monkeypatch.setattr(components, "FREQUENT_LINKS", 20)
    monkeypatch.setattr(components, "lookup_join", lambda *a: asked.append((a[1], sorted(a[-1]))) or join(*a))
    links = [(1, i) for i in range(100, 140)] + [(900, i) for i in range(200, 240)] + [(500, 501), (139, 200)]
    got = {r.id: r.component_id for r in components.link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 500 if i in (500, 501) else 1 for link in links for i in link}
    assert ("parent", [1]) in asked and ("child", [900]) in asked
