"""Loading the inputs of a job from paths.

Adjacency and profile inputs come either as raw text files (the form the
batch jobs receive) or as Parquet tables of lines. A path ending in
``.parquet`` is read as a table, anything else as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.sources.adjacency import read_adjacency_table, read_adjacency_text
from amity.sources.profiles import read_profile_table, read_profile_text
from amity.sources.tables import table_path, read_table


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def adjacency_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Adjacency lines from text files or a Parquet table of lines. Text
    lines are counted only if asked for, as that takes a second reading."""
    return read_adjacency_table(spark, path) if _is_table(path) else read_adjacency_text(spark, path, numbered)


def profile_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Profile lines from text files or a Parquet table of lines, text lines
    counted only if asked for."""
    return read_profile_table(spark, path) if _is_table(path) else read_profile_text(spark, path, numbered)


class Tables:
    """The tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "friend_edges")

    def adjacency_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "adjacency_lines")

    def profile_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "profile_lines")

    def pair_lookups(self) -> DataFrame:
        return read_table(self.spark, self.folder, "pair_lookups")
