"""The friendship feed: one row per friend-list entry as delivered.

Rows repeat (exact copies and re-deliveries), name the user themself or
carry a null friend. The usable rows have a non-null ``dst`` different from
``src``; the edge set is their distinct ``(src, dst)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(c_src: str = "src", c_dst: str = "dst") -> Column:
    """Predicate of a usable feed row."""
    return F.col(c_dst).isNotNull() & (F.col(c_src) != F.col(c_dst))


def usable_rows(feed: DataFrame) -> DataFrame:
    return feed.where(usable())


def distinct_edges(feed: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst`` of the usable rows.

    Partial aggregation removes repeats inside each input partition before
    the shuffle on ``(src, dst)``.
    """
    return usable_rows(feed).select("src", "dst").distinct()


def edge_set(feed: DataFrame) -> DataFrame:
    """Distinct directed edges with the earliest ``recorded_at`` and
    ``loaded_at`` of their rows; late and repeated rows count like any other."""
    return (
        usable_rows(feed)
        .groupBy("src", "dst")
        .agg(
            F.min("recorded_at").alias("first_recorded_at"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
