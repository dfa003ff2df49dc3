"""Reading the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked to be sent to every task if it has at most ``rows``
    rows (of a few numbers each); a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
