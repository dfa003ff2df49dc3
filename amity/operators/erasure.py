"""Erasing users from the stored tables.

Ids are compared as the parsers read them: a text names a user if, without
the white space around it, it is the user's number in ASCII digits, with or
without leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.text import parse_id


def _names(text: Column, users: list[int]) -> Column:
    return F.coalesce(parse_id(text).isin(users), F.lit(False))


def erased_profile_lines(lines: DataFrame, users: Iterable[int]) -> DataFrame:
    """``lines`` with ``new_line``: null if the line belongs to one of
    ``users``, else as it is. The line need not be a valid profile."""
    owner = F.substring_index("line", ",", 1)
    return lines.withColumn("new_line", F.when(~_names(owner, list(users)), F.col("line")))


def erased_adjacency_lines(lines: DataFrame, users: Iterable[int]) -> DataFrame:
    """``lines`` with ``new_line``: null if it is the list of one of
    ``users``, else without the friends who are. All other entries and fields
    stay as written, and a list that loses all its friends keeps its user."""
    users = list(users)
    fields = F.split("line", "\t", 3)
    friends = F.split(fields[1], ",")
    kept = F.filter(friends, lambda f: ~_names(f, users))
    rest = F.slice(fields, 3, 1)
    shorter = F.array_join(F.concat(F.array(fields[0], F.array_join(kept, ",")), rest), "\t")
    changed = (F.size(fields) > 1) & F.exists(friends, lambda f: _names(f, users))
    return lines.withColumn(
        "new_line",
        F.when(~_names(fields[0], users), F.when(changed, shorter).otherwise(F.col("line"))),
    )


def without_rows_of(rows: DataFrame, columns: list[str], users: Iterable[int]) -> DataFrame:
    """``rows`` that name none of ``users`` in any of the ``columns``."""
    named = F.lit(False)
    for c in columns:
        named |= F.coalesce(F.col(c).isin(list(users)), F.lit(False))
    return rows.where(~named)


def cleaned(lines: DataFrame) -> DataFrame:
    """The lines that are left, in place of the original ones. ``lines`` has
    ``new_line``; a line that was null before stays."""
    return lines.where(F.col("new_line").isNotNull() | F.col("line").isNull()).withColumn("line", F.col("new_line")).drop("new_line")


def changes(lines: DataFrame, source: str) -> DataFrame:
    """``source, line_id, line`` for every line that was deleted (null) or
    changed."""
    return lines.where(~F.col("new_line").eqNullSafe(F.col("line"))).select(
        F.lit(source).alias("source"), "line_id", F.col("new_line").alias("line")
    )
