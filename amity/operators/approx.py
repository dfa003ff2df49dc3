"""Estimates from compact or sampled summaries of the friendship graph.

* Triangles: a hash picks a fixed share of the candidates for a triangle's
  third user, and those that close one are counted and scaled.
* Pair overlap: each user's friend list is summarized by a bottom-k
  sketch, the ``k`` least hashes of its friends.
* Two-hop reach: each user's list plus the user is summarized by a
  HyperLogLog sketch; a user's reach is the union of its friends' sketches
  and of the lists of hub friends, whose union is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.common import (
    EdgeIndex,
    check_candidates,
    index_edges,
    wedge_candidates,
)
from amity.operators.metrics import link_edges
from amity.operators.ordering import top_k_per_group
from amity.operators.reach import split_reach
from amity.operators.skew import lookup_join

_HASH_RANGE = 1 << 30


def approx_triangle_count(index: EdgeIndex, rate: float = 0.5) -> DataFrame:
    """``n_triangles_estimate``: triangles of the link graph, estimated from
    the share ``rate`` of the places where one may close.

    Every triangle can be found from each of its three sides. A hash picks
    which of a link's candidates for the third user are looked up, each on
    its own, so links that lie in many triangles weigh no more than others.
    With ``n`` triangles the standard error is ``sqrt((1 / rate - 1) / 3n)``:
    1.5% of 1,500 triangles, less of more.
    """
    links = index_edges(link_edges(index.friends), hot_users=len(index.hot) or 256)
    candidates = wedge_candidates(index.friends, links)
    picked = F.pmod(F.xxhash64("x", "y", "w"), F.lit(_HASH_RANGE)) < F.lit(int(rate * _HASH_RANGE))
    found = check_candidates(candidates.where(picked), links)
    return found.agg((F.count(F.lit(1)) / F.lit(rate) / 3).alias("n_triangles_estimate"))


def bottom_k_sketches(edges: DataFrame, k: int = 256) -> DataFrame:
    """``user_id, sk, d``: the ``k`` least 63-bit hashes of each listing
    user's friends (ascending) and the list's exact size.

    The per-user top-k runs in two rounds over hashed slices, so a hub's list
    is never sorted in one task; a list of at most ``k`` friends is kept
    whole, which makes small overlaps exact.
    """
    hashed = edges.select(
        F.col("src").alias("user_id"), "dst", F.pmod(F.xxhash64("dst"), F.lit((1 << 62) - 1)).alias("h")
    )
    smallest = top_k_per_group(hashed, "user_id", [F.asc("h"), F.asc("dst")], k, spread_by="dst")
    sizes = edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("d"))
    return smallest.groupBy("user_id").agg(F.array_sort(F.collect_list("h")).alias("sk")).join(sizes, "user_id")


def approx_pair_jaccard(index: EdgeIndex, k: int = 256) -> DataFrame:
    """``user_a, user_b, jaccard_estimate`` for every two-way pair.

    Among the ``k`` least hashes of the two sketches together, the share
    found in both estimates |L(a) ∩ L(b)| / |L(a) ∪ L(b)| (exact when both
    lists hold at most ``k`` friends). The two users themselves, who are in
    each other's lists, are then taken out of the union using the exact
    list sizes. Hub sketches are looked up map-side.
    """
    sketches = bottom_k_sketches(index.edges, k)
    pairs = index.friends
    hot = list(index.hot)
    a = lookup_join(pairs, "user_a", sketches.withColumnRenamed("sk", "sa").withColumnRenamed("d", "da"),
                    "user_id", ["sa", "da"], hot)
    ab = lookup_join(a, "user_b", sketches.withColumnRenamed("sk", "sb").withColumnRenamed("d", "db"),
                     "user_id", ["sb", "db"], hot)
    union_k = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    both = F.size(F.array_intersect(union_k, F.array_intersect("sa", "sb")))
    j = (both / F.size(union_k)).cast("double")
    inter = j * (F.col("da") + F.col("db")) / (1 + j)
    union = F.col("da") + F.col("db") - inter - 2
    est = F.when(union > 0.5, F.least(F.lit(1.0), F.greatest(F.lit(0.0), inter / union))).otherwise(F.lit(0.0))
    return ab.select("user_a", "user_b", est.alias("jaccard_estimate"))


def approx_two_hop_reach(index: EdgeIndex, lg_k: int = 14) -> DataFrame:
    """``user_id, n_reach_estimate``: distinct users within two links.

    What a user's hot friends cover is counted (see ``amity.operators.reach``).
    The sketch of a cold friend ``v`` covers its friends and ``v`` itself, less
    those whom the hot friends cover already, so there is one for each set of
    hot friends among the friends of ``v``. Most sketches are then a few
    values long, and their union over a user's cold friends is estimated.
    """
    split = split_reach(index)
    sets = split.ways.select("v", "s").distinct()
    sketches = (
        sets.join(split.members, "v").where(F.col("s").bitwiseAND(F.col("t")) == 0)
        .groupBy("v", "s").agg(F.hll_sketch_agg("w", lg_k).alias("sk"))
    )
    cold_part = split.ways.join(sketches, ["v", "s"]).groupBy("user_id").agg(F.hll_union_agg("sk").alias("sk"))
    return split.users.join(cold_part, "user_id", "left").select(
        "user_id",
        (F.col("hot_union") + F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)) - 1)
        .cast("double").alias("n_reach_estimate"),
    )
