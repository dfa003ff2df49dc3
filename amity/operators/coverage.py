"""Choosing users who together reach as many others as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.common import EdgeIndex
from amity.operators.metrics import link_edges
from amity.operators.skew import lookup_join
from amity.session import StoredRounds, materialize_buckets


def campaign_seed_users(index: EdgeIndex, k: int = 10) -> DataFrame:
    """``position, user_id, n_new, n_reached``: up to ``k`` users, each the
    one who reaches the most users that no earlier choice reaches, the
    smallest id on a tie. A user with a two-way friend reaches themself and
    their friends; the choice ends early when everyone is reached.

    What each user would add is kept in a table. Whoever is newly reached is
    taken off the counts of all who reach them, once, so the choices together
    look at every friendship twice at most, however many there are. Who
    reaches whom lies in buckets of the one reached, so no choice shuffles it.
    """
    spark = index.edges.sparkSession
    friends = link_edges(index.friends)
    reach = materialize_buckets(
        friends.unionByName(friends.select("src", F.col("src").alias("dst")).distinct()), "reach", "dst", list(index.hot)
    )
    rounds = StoredRounds(spark, "gains")
    gains = rounds.store(reach.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("n_new")))
    chosen = []
    while True:
        best = gains.orderBy(F.desc("n_new"), "user_id").first()
        if best is None:
            break
        earlier = [user for _, user, _, _ in chosen]
        reached = best["n_new"] + (chosen[-1][3] if chosen else 0)
        chosen.append((len(chosen) + 1, best["user_id"], best["n_new"], reached))
        if len(chosen) == k:
            break
        new = reach.where(F.col("src") == best["user_id"]).select(F.col("dst").alias("id"), F.lit(1).alias("new"))
        if earlier:
            new = new.join(reach.where(F.col("src").isin(earlier)).select(F.col("dst").alias("id")), "id", "left_anti")
        lost = (
            lookup_join(reach, "dst", new, "id", ["new"], list(index.hot))
            .where(F.col("new").isNotNull())
            .groupBy(F.col("src").alias("user_id")).agg(F.count("new").alias("lost"))
        )
        left = F.col("n_new") - F.coalesce("lost", F.lit(0))
        gains = rounds.store(gains.join(lost, "user_id", "left").select("user_id", left.alias("n_new")).where("n_new > 0"))
    rounds.drop()
    return spark.createDataFrame(chosen, "position int, user_id bigint, n_new bigint, n_reached bigint")
