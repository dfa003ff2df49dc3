"""Comparing the members of groups without listing their pairs.

Joining a group with itself makes a row for every pair, and a group that
holds a large part of all rows would do so in one task. Here the members of
a group are dealt into parts of bounded size, and every two parts meet in a
block of their own, which one task compares in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task holds at a time, on average, when it compares blocks.
ROWS_AT_A_TIME = 20_000


def paired_blocks(rows: DataFrame, group: str, member: str, part_rows: int) -> DataFrame:
    """``rows`` of groups with more than one member, each once for every
    block it is compared in.

    Adds ``block`` (bigint), ``part`` (the row's own part) and ``across``
    (whether the block compares two parts, so that only rows of different
    ``part`` meet). Parts hold about ``part_rows`` rows.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    return (
        rows.join(sizes, F.col(group) == F.col("_group"))
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("across", F.col("part") != F.col("_other"))
        .withColumn("block", F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other")))
        .drop("_group", "_n", "_other")
    )


def gathered(blocks: DataFrame, n_rows: int, rows_at_a_time: int = ROWS_AT_A_TIME):
    """Group whole blocks into bins of about ``rows_at_a_time`` rows."""
    bins = max(1, -(-n_rows // rows_at_a_time))
    return blocks.groupBy(F.pmod("block", F.lit(bins)).alias("bin"))


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    if not len(values):
        return []
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]))


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest one it is connected with by
    the links ``left[i]``, ``right[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
