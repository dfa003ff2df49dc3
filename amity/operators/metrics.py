"""Structure of the two-way friendship graph: triangles, clustering,
overlap of friend lists, closest friends and same-city shares.

The friendship graph links ``u`` and ``v`` when both list each other. Its
triangles come from the shared-member expansion run over the graph's own
links (see ``amity.operators.common``): every triangle gives one member row
per side, so per-user and global counts are plain combinable aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.common import (
    EdgeIndex,
    common_friend_counts_for,
    index_edges,
    shared_members,
)
from amity.operators.ordering import top_k_per_group
from amity.operators.skew import lookup_join


def link_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every two-way pair, as an edge set ``src, dst``."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("src"), F.col("user_b").alias("dst")),
                F.struct(F.col("user_b").alias("src"), F.col("user_a").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def link_index(index: EdgeIndex) -> tuple[DataFrame, EdgeIndex]:
    """Two-way pairs of an edge set and an index over the link graph."""
    pairs = index.friends
    return pairs, index_edges(link_edges(pairs), hot_users=len(index.hot) or 256)


def user_clustering(index: EdgeIndex) -> DataFrame:
    """``user_id, degree, triangles, clustering`` for every linked user."""
    pairs, links = link_index(index)
    tri = shared_members(links.friends, links).groupBy(
        F.col("member").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("triangles"))
    # Degrees in the link graph count both directions of every link.
    deg = links.degrees.select("user_id", (F.col("degree") / 2).cast("long").alias("degree"))
    out = deg.join(tri, "user_id", "left").select(
        "user_id", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles")
    )
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return out.withColumn(
        "clustering", F.when(F.col("degree") >= 2, F.col("triangles") / possible)
    )


def graph_summary(index: EdgeIndex) -> DataFrame:
    """One row: ``n_users, n_pairs, n_triangles, transitivity, avg_clustering``."""
    per_user = user_clustering(index)
    wedges = F.col("degree") * (F.col("degree") - 1) / 2
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce((F.sum("degree") / 2).cast("long"), F.lit(0)).alias("n_pairs"),
        F.coalesce((F.sum("triangles") / 3).cast("long"), F.lit(0)).alias("n_triangles"),
        F.sum(wedges).alias("_wedges"),
        F.avg("clustering").alias("avg_clustering"),
    ).select(
        "n_users", "n_pairs", "n_triangles",
        F.when(F.col("_wedges") > 0, F.col("n_triangles") * 3 / F.col("_wedges")).alias("transitivity"),
        "avg_clustering",
    )


def common_friend_histogram(counts: DataFrame) -> DataFrame:
    """How many two-way pairs share each number of listed friends."""
    return counts.groupBy("n_common").agg(F.count(F.lit(1)).alias("n_pairs"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def pair_jaccard(index: EdgeIndex) -> DataFrame:
    """Overlap of the two friend lists of every two-way pair.

    ``n_union`` leaves out the pair's own two users, who are in each other's
    lists: ``out(a) + out(b) - n_common - 2``. Out-degrees of hub users are
    looked up map-side.
    """
    counts = common_friend_counts_for(index.friends, index)
    outs = out_degrees(index.edges)
    hot = list(index.hot)
    with_a = lookup_join(counts, "user_a", outs.withColumnRenamed("out_degree", "out_a"),
                         "user_id", ["out_a"], hot)
    with_b = lookup_join(with_a, "user_b", outs.withColumnRenamed("out_degree", "out_b"),
                         "user_id", ["out_b"], hot)
    union = F.col("out_a") + F.col("out_b") - F.col("n_common") - 2
    return with_b.select(
        "user_a", "user_b", "n_common", union.alias("n_union"),
    ).withColumn(
        "jaccard", F.when(F.col("n_union") > 0, F.col("n_common") / F.col("n_union"))
    )


def closest_friends(index: EdgeIndex, k: int = 5) -> DataFrame:
    """Each user's ``k`` two-way friends sharing the most listed friends."""
    counts = common_friend_counts_for(index.friends, index)
    both = counts.select(
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"), "n_common"),
                F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"), "n_common"),
            )
        ).alias("r")
    ).select("r.*")
    return top_k_per_group(
        both, "user_id", [F.desc("n_common"), F.asc("friend_id")], k, spread_by="friend_id"
    ).select("user_id", "rank", "friend_id", "n_common")


def _city_key(c: str):
    return F.lower(F.btrim(F.col(c), F.lit(" \t\r\n")))


def same_city_share(index: EdgeIndex, profiles: DataFrame) -> DataFrame:
    """Share of each profiled user's two-way friends who live in their city.

    Cities match after trimming white space and ignoring letter case."""
    links = link_edges(index.friends)
    cities = profiles.select("user_id", _city_key("city").alias("city"))
    hot = list(index.hot)
    with_v = lookup_join(links, "dst", cities.withColumnRenamed("city", "city_v"),
                         "user_id", ["city_v"], hot)
    with_u = lookup_join(with_v, "src", cities.withColumn("has_u", F.lit(True)).withColumnRenamed("city", "city_u"),
                         "user_id", ["city_u", "has_u"], hot)
    per_user = with_u.where(F.col("has_u")).groupBy(F.col("src").alias("user_id")).agg(
        F.count("city_v").alias("n_profiled_friends"),
        F.count_if(F.col("city_v") == F.col("city_u")).alias("n_same_city"),
    )
    return per_user.withColumn(
        "share",
        F.when(F.col("n_profiled_friends") > 0, F.col("n_same_city") / F.col("n_profiled_friends")),
    )
