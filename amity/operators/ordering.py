"""Ordered results: top-k reports and positions over a whole table.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps only its best
``k`` rows, so no task ever sorts the table. ``with_position`` numbers every
row of a global order without moving all rows into one task: the rows are
range-partitioned and sorted, each partition counts its rows, and a row's
position is the count of all earlier partitions plus its place inside its
own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import checkpoint_folder


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``order`` with ``position`` 1..k (int).

    The order must be total (end with a unique key) for a stable answer.
    Only ``k`` rows reach the numbering window.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], n_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (bigint, 1..n) following ``order`` over all rows.

    ``order`` must be total. A range exchange splits the rows into sorted,
    contiguous ranges, checkpointed to the shared checkpoint folder;
    ``monotonically_increasing_id`` then counts rows in each range in sorted
    order (its low 33 bits) and a small per-range count table gives each
    range its offset.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample whose rows depend on shuffle-read
    # order, so the sorted ranges are checkpointed once: the per-range counts
    # and the numbering then read the very same partitions.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))).alias("_idx"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_part", "_idx", "_offset")
    )


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank",
    spread: int = 64, spread_by: str | None = None, slices: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` with ``rank`` 1..k.

    Two rounds keep a hub's group out of a single task: each group is first
    cut into ``spread`` slices by a hash of ``spread_by`` and every slice
    keeps its own top ``k``; a second window then ranks at most
    ``k * spread`` survivors per group. ``order`` must be total within a
    group. ``slices`` names a column that cuts the groups already; it is
    dropped.
    """
    salt = F.col(slices) if slices else F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread)) if spread_by else F.lit(0)
    sliced = df.withColumn("_slice", salt)
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn(rank_name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
        .where(F.col(rank_name) <= k)
        .drop("_slice", "_r", *([slices] if slices else []))
    )
