"""Edge-set operators: two-way pairs, one-way entries, lists and degrees.

Most answers about a friendship depend only on which of its two directions
exist. ``pair_flags`` groups the rows once by their unordered pair
``(user_a < user_b)`` and records both directions (and their first times);
pairs, one-way entries and degrees all derive from it without another pass
over the raw rows. Keying by the pair spreads a user listed by most of the
graph over every partition, and the flags are combinable, so partial
aggregation shrinks repeated rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.ordering import top_k
from amity.sources.feed import usable_rows


def pair_flags(edges: DataFrame, with_times: bool = False) -> DataFrame:
    """One row per unordered pair with at least one edge.

    Columns ``user_a < user_b``, ``ab`` (a lists b), ``ba`` (b lists a) and,
    with ``with_times``, ``ab_first`` / ``ba_first``: the earliest
    ``recorded_at`` of each direction's rows. ``edges`` may hold repeats and
    unusable rows; they are filtered here.
    """
    rows = usable_rows(edges)
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    aggs = [
        F.bool_or(forward).alias("ab"),
        F.bool_or(~forward).alias("ba"),
    ]
    if with_times:
        aggs += [
            F.min(F.when(forward, F.col("recorded_at"))).alias("ab_first"),
            F.min(F.when(~forward, F.col("recorded_at"))).alias("ba_first"),
        ]
    return rows.groupBy(a.alias("user_a"), b.alias("user_b")).agg(*aggs)


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``user_a < user_b`` listed in both directions."""
    return pair_flags(edges).where(F.col("ab") & F.col("ba")).select("user_a", "user_b")


def friend_pairs_since(feed: DataFrame) -> DataFrame:
    """Two-way pairs with ``since``: the later of the two directions' first
    ``recorded_at``, i.e. when both sides had listed each other."""
    return (
        pair_flags(feed, with_times=True)
        .where(F.col("ab") & F.col("ba"))
        .select("user_a", "user_b", F.greatest("ab_first", "ba_first").alias("since"))
    )


def one_way_edges(feed: DataFrame) -> DataFrame:
    """Edges whose reverse edge is missing, with their first ``recorded_at``."""
    flags = pair_flags(feed, with_times=True).where(F.col("ab") != F.col("ba"))
    return flags.select(
        F.when(F.col("ab"), F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(F.col("ab"), F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
        F.when(F.col("ab"), F.col("ab_first")).otherwise(F.col("ba_first")).alias("first_recorded_at"),
    )


def one_way(edges: DataFrame) -> DataFrame:
    """``src, dst`` edges of any edge set whose reverse edge is missing."""
    flags = pair_flags(edges).where(F.col("ab") != F.col("ba"))
    return flags.select(
        F.when(F.col("ab"), F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(F.col("ab"), F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
    )


def to_adjacency(feed: DataFrame) -> DataFrame:
    """One distinct, ascending friend list per listing user.

    The list of a user is a single row, so its size is that user's degree;
    partial ``collect_set`` removes repeats before the shuffle.
    """
    return (
        usable_rows(feed)
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.array_sort(F.collect_set("dst")).alias("friends"))
    )


def user_degrees_from_flags(flags: DataFrame) -> DataFrame:
    """``user_id, out_degree, in_degree, friend_count`` from pair flags.

    Every pair emits one small row per endpoint and a combinable sum follows,
    so a hub's many pairs are pre-summed in each map task.
    """
    ab = F.col("ab").cast("long")
    ba = F.col("ba").cast("long")
    both = (F.col("ab") & F.col("ba")).cast("long")
    per_end = flags.select(
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("user_id"), ab.alias("o"), ba.alias("i"), both.alias("f")),
                F.struct(F.col("user_b").alias("user_id"), ba.alias("o"), ab.alias("i"), both.alias("f")),
            )
        ).alias("r")
    ).select("r.*")
    return per_end.groupBy("user_id").agg(
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_degree"),
        F.sum("f").alias("friend_count"),
    )


def user_degrees(feed: DataFrame) -> DataFrame:
    """Listed friends, listers and two-way friends of every user in an edge."""
    return user_degrees_from_flags(pair_flags(feed))


def friend_counts(edges: DataFrame) -> DataFrame:
    """``user_id, friend_count`` for users with at least one two-way friend."""
    pairs = friend_pairs(edges)
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friend_count"))


def degree_histogram(feed: DataFrame) -> DataFrame:
    """How many users have each number (at least 1) of two-way friends."""
    return (
        friend_counts(feed)
        .groupBy("friend_count")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def top_connected_users(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most two-way friends, ties by user id."""
    return top_k(
        friend_counts(feed),
        k,
        [F.desc("friend_count"), F.asc("user_id")],
    ).select("position", "user_id", "friend_count")
