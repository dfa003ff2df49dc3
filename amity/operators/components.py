"""Connected components of any link table.

Links are kept as (child, parent) rows with the larger id as the child. A
round first lets every link skip to its parent's own smallest parent, then
ties all parents of a child to the smallest of them. Paths shorten by a
constant factor each round, so the number of rounds grows with the logarithm
of the longest path, and the loop ends only when every id points straight at
the smallest id it can reach.

Nearly all links soon have the same few parents. Values for such ids are looked
up map-side, so that no task gets all their links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.skew import lookup_join
from amity.session import StoredRounds

# An id with more links than this is looked up map-side.
FREQUENT_LINKS = 100_000


def _frequent(column: str) -> Column:
    """The ids most frequent in a column, a bounded list, estimated while the
    table is written. They decide where rows are joined, not the result."""
    top = F.expr(f"approx_top_k({column}, 64, 4096)")
    return F.transform(F.filter(top, lambda t: t["count"] > FREQUENT_LINKS), lambda t: t["item"])


def link_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for the ids in ``links`` (two bigint columns).

    ``component_id`` is the smallest id reachable. Repeated links, links in
    both directions and nulls are allowed; an id linked only with itself is
    its own component. No links give no rows.
    """
    one, other = (F.col(c) for c in links.columns[:2])
    clean = links.where(one.isNotNull() & other.isNotNull())
    rounds = StoredRounds(links.sparkSession, "components")
    lifts = StoredRounds(links.sparkSession, "lifted")
    tree, parents = rounds.store(
        clean.select(F.greatest(one, other).alias("child"), F.least(one, other).alias("parent")).distinct(),
        _frequent("parent"),
    )
    while True:
        smallest = tree.groupBy(F.col("child").alias("_id")).agg(F.min("parent").alias("_up"))
        lifted = (
            lookup_join(tree, "parent", smallest, "_id", ["_up"], parents)
            .select(
                "child",
                F.coalesce("_up", "parent").alias("parent"),
                (F.col("_up") < F.col("parent")).alias("moved"),
            )
            .groupBy("child", "parent")
            .agg(F.max(F.coalesce("moved", F.lit(False))).alias("moved"))
        )
        # The smallest parent is found by an aggregate and joined back: a child
        # with very many parents is combined before the shuffle.
        lifted, children = lifts.store(lifted, _frequent("child"))
        root = lifted.groupBy(F.col("child").alias("_id")).agg(F.min("parent").alias("root"))
        tied = lookup_join(lifted, "child", root, "_id", ["root"], children).select(
            F.when(F.col("parent") == F.col("root"), F.col("child")).otherwise(F.col("parent")).alias("child"),
            F.col("root").alias("parent"),
            (F.col("moved") | (F.col("parent") != F.col("root"))).alias("moved"),
        )
        tree, (moved, parents) = rounds.store(
            tied.groupBy("child", "parent").agg(F.max("moved").alias("moved")),
            F.struct(F.count(F.when(F.col("moved"), True)), _frequent("parent")),
        )
        tree = tree.select("child", "parent")
        if not moved:
            lifts.drop()
            break
    # A child with itself as parent comes from a self-link; it matters only
    # where the id has no other row.
    ids = tree.select(F.col("child").alias("id"), F.col("parent").alias("component_id")).unionByName(
        tree.select(F.col("parent").alias("id"), F.col("parent").alias("component_id"))
    )
    return ids.groupBy("id").agg(F.min("component_id").alias("component_id"))
