"""Tab-separated text reports: writing them and reading them back.

Layouts (``<TAB>`` is one tab):

==================  ============================================  =========
layout              line                                          columns
==================  ============================================  =========
``common_friends``  ``0,2<TAB>1, 3, 10`` (comma and space)        user_a, user_b, common
``pair_counts``     ``0,2<TAB>3``                                 user_a, user_b, n_common
``pair_common``     ``0,2<TAB>1,3,10``                            user_a, user_b, common
``pair_details``    ``0,2<TAB>[Bo:Boise,Di:Dover]``               user_a, user_b, details
``age_report``      ``0<TAB>1 Oak St,Austin,TX<TAB>34.7500``      user_id, address, avg_age
``adjacency``       ``0<TAB>1,2,3``                               user_id, friends
==================  ============================================  =========

Writers fail when the output folder exists. Ordered reports are range
partitioned and sorted inside each partition, so the part files hold the
lines in order without funnelling the report through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.text import format_avg, join_ids, render_details

TAB = "\t"


def _pair_key() -> Column:
    return F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))


def report_line(df: DataFrame, layout: str) -> Column:
    """The text line of each row in ``layout``."""
    if layout == "common_friends":
        return F.concat(_pair_key(), F.lit(TAB), join_ids("common", ", "))
    if layout == "pair_common":
        return F.concat(_pair_key(), F.lit(TAB), join_ids("common", ","))
    if layout == "pair_counts":
        return F.concat(_pair_key(), F.lit(TAB), F.col("n_common").cast("string"))
    if layout == "pair_details":
        return F.concat(_pair_key(), F.lit(TAB), render_details("details"))
    if layout == "age_report":
        return F.concat_ws(
            TAB, F.col("user_id").cast("string"), F.col("address"), format_avg("avg_age")
        )
    if layout == "adjacency":
        return F.concat(F.col("user_id").cast("string"), F.lit(TAB), join_ids("friends", ","))
    raise ValueError(f"unknown layout {layout!r}")


def write_report(
    df: DataFrame,
    path: str,
    layout: str,
    order: list[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` as text lines in ``layout`` to the new folder ``path``.

    With ``order`` the lines are in that order across the part files (part
    names sort in line order). ``single_file`` is for short reports only,
    such as a top-k.
    """
    lines = df.withColumn("value", report_line(df, layout))
    if order and single_file:
        lines = lines.orderBy(*order).coalesce(1)
    elif order:
        lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    elif single_file:
        lines = lines.coalesce(1)
    lines.select("value").write.mode("errorifexists").text(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string").option("lineSep", "\n").text(path)


def _ids(text: Column, sep: str) -> Column:
    """Parse ids joined by ``sep``; an empty text gives ``[]``."""
    return F.when(F.length(text) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(text, sep, -1), lambda s: s.cast("bigint"))
    )


def read_report(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a report folder back as typed rows, one per line.

    Lossy layouts give only what the line holds: ``pair_details`` yields
    ``user_a, user_b, details_text`` and ``age_report`` yields
    ``user_id, address, avg_age``.
    """
    parts = F.split(F.col("value"), TAB, -1)
    lines = _read_lines(spark, path)
    if layout == "age_report":
        return lines.select(
            F.get(parts, 0).cast("bigint").alias("user_id"),
            F.get(parts, 1).alias("address"),
            F.get(parts, 2).cast("double").alias("avg_age"),
        )
    if layout == "adjacency":
        return lines.select(
            F.get(parts, 0).cast("bigint").alias("user_id"),
            _ids(F.coalesce(F.get(parts, 1), F.lit("")), ",").alias("friends"),
        )
    pair = F.split(F.get(parts, 0), ",", -1)
    key = [F.get(pair, 0).cast("bigint").alias("user_a"), F.get(pair, 1).cast("bigint").alias("user_b")]
    rest = F.coalesce(F.get(parts, 1), F.lit(""))
    if layout == "common_friends":
        return lines.select(*key, _ids(rest, ", ").alias("common"))
    if layout == "pair_common":
        return lines.select(*key, _ids(rest, ",").alias("common"))
    if layout == "pair_counts":
        return lines.select(*key, rest.cast("bigint").alias("n_common"))
    if layout == "pair_details":
        return lines.select(*key, rest.alias("details_text"))
    raise ValueError(f"unknown layout {layout!r}")
