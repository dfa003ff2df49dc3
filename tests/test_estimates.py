"""Estimates and predictions checked against exact answers on real tables."""

import statistics

import pytest

from pyspark.sql import functions as F

from amity.operators import approx, common
from amity.plans import queries
from conftest import folder


def test_quantiles_are_values_of_the_report_with_close_ranks(spark):
    where = folder("sf0.01")
    values = sorted(r.avg_age for r in queries.friend_age_report(spark, where).collect())
    n = len(values)
    got = queries.approx_friend_age_quantiles(spark, where).orderBy("q").collect()
    assert [r.q for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        below = sum(v < r.value for v in values)
        upto = sum(v <= r.value for v in values)
        assert r.value in values
        assert below - 0.01 * n <= r.q * n <= upto + 0.01 * n


def test_birth_year_imputation_beats_the_median_on_holdout(spark):
    where = folder("sf0.01")
    pred = {r.user_id: r.predicted_birth_year for r in queries.birth_year_imputation(spark, where).collect()}
    dob = {r.user_id: r.dob for r in queries.dedupe_profiles(spark, where).collect()}
    holdout = [u for u in pred if u % 5 == 0 and dob[u] is not None]
    median = statistics.median(d.year for u, d in dob.items() if d is not None and u % 5 != 0)
    mae = sum(abs(pred[u] - dob[u].year) for u in holdout) / len(holdout)
    base = sum(abs(median - dob[u].year) for u in holdout) / len(holdout)
    assert holdout and mae <= 0.8 * base
    # Every user with a missing date is predicted if a friend's year is known.
    known = {u for u, d in dob.items() if d is not None and u % 5 != 0}
    missing = {u for u, d in dob.items() if d is None}
    assert {u for u, friends in _links(where).items() if u in missing and friends & known} <= set(pred)


def _links(where):
    import duckdb

    rows = duckdb.sql(
        f"SELECT DISTINCT src, dst FROM read_parquet('{where}/friend_edges.parquet') "
        "WHERE dst IS NOT NULL AND src <> dst"
    ).fetchall()
    edges = set(rows)
    adj = {}
    for a, b in edges:
        if (b, a) in edges:
            adj.setdefault(a, set()).add(b)
    return adj


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_triangle_estimate_within_five_percent(spark, scale):
    where = folder(scale)
    exact = queries.graph_summary(spark, where).collect()[0].n_triangles
    est = queries.approx_triangle_count(spark, where).collect()[0].n_triangles_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_jaccard_estimates_close(spark):
    where = folder("sf0.01")
    exact = {(r.user_a, r.user_b): r.jaccard or 0.0 for r in queries.pair_jaccard(spark, where).collect()}
    est = {(r.user_a, r.user_b): r.jaccard_estimate for r in queries.approx_pair_jaccard(spark, where).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) for k in exact]
    assert all(0.0 <= v <= 1.0 for v in est.values())
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.2


def test_two_hop_reach_estimates_close(spark):
    where = folder("sf0.01")
    adj = _links(where)
    exact = {}
    for u, friends in adj.items():
        reach = set(friends)
        for v in friends:
            reach |= adj[v]
        reach.discard(u)
        exact[u] = len(reach)
    est = {r.user_id: r.n_reach_estimate for r in queries.approx_two_hop_reach(spark, where).collect()}
    assert set(est) == set(exact)
    assert max(abs(est[u] - exact[u]) / exact[u] for u in exact) <= 0.05


def test_reach_through_a_hub_is_counted_not_estimated(spark):
    """Everyone reaches everyone through one hub; no sketch has to hold them."""
    n = 3000
    edges = spark.range(2, n + 2).select(F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("src"), F.col("id").alias("dst")),
        F.struct(F.col("id").alias("src"), F.lit(1).cast("long").alias("dst")),
    )).alias("e")).select("e.*")
    got = approx.approx_two_hop_reach(common.index_edges(edges))
    assert [tuple(r) for r in got.groupBy("n_reach_estimate").count().collect()] == [(float(n), n + 1)]
