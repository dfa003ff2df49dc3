"""Token counts of a corpus for every context limit.

Documents are aggregated by their encoded length. Sums over the histogram
from each length upwards then answer, without touching the documents again,
how many tokens there are, where the quantiles lie, and how many tokens are
left when every document is cut at a context limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lengths are summed in ranges of this many, so no task holds all of them.
LENGTH_RANGE = 256


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """``n_tokens, n_docs`` for each length that occurs. Null counts as 0."""
    return docs.select(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")).groupBy("n_tokens").agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def limit_totals(histogram: DataFrame) -> DataFrame:
    """One row per length in the histogram, read as a context limit:

    - ``docs_at_least``, ``tokens_at_least``: documents of at least this
      length and their tokens;
    - ``truncated_tokens``: all tokens left when documents are cut at this
      length;
    - ``quantile``: share of documents that are no longer than this.

    An empty histogram gives no rows.
    """
    ranged = histogram.withColumn("_range", F.floor(F.col("n_tokens") / LENGTH_RANGE)).withColumn(
        "_tokens", F.col("n_tokens") * F.col("n_docs")
    )
    # One row per LENGTH_RANGE lengths: a few thousand even for texts of
    # millions of tokens.
    by_range = ranged.groupBy("_range").agg(F.sum("n_docs").alias("d"), F.sum("_tokens").alias("t"))
    above = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = by_range.select(
        "_range",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("_tokens_above"),
        F.sum("d").over(everything).alias("_all_docs"),
        F.sum("t").over(everything).alias("_all_tokens"),
    )
    up = Window.partitionBy("_range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    docs = F.sum("n_docs").over(up) + F.col("_docs_above")
    tokens = F.sum("_tokens").over(up) + F.col("_tokens_above")
    return (
        ranged.join(offsets, "_range")
        .withColumn("docs_at_least", docs)
        .withColumn("tokens_at_least", tokens)
        .select(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            (F.col("_all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias(
                "truncated_tokens"
            ),
            ((F.col("_all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("_all_docs")).alias("quantile"),
        )
    )
