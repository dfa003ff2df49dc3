"""Declared schemas of the input tables and a reader for a folder of them.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading with a declared schema avoids schema inference and keeps column
pruning and filter push-down at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One row per friend-list entry as delivered by the feed.
FRIEND_EDGES = "src bigint, dst bigint, recorded_at timestamp, loaded_at timestamp"

# One row per line of an adjacency-list text file.
ADJACENCY_LINES = "line_id bigint, file_name string, line_no bigint, line string"

# One row per line of a ten-field profile text file.
PROFILE_LINES = (
    "line_id bigint, file_name string, line_no bigint, loaded_at timestamp, line string"
)

# One row per request to compare two users.
PAIR_LOOKUPS = "request_id bigint, user_a bigint, user_b bigint, requested_at timestamp"

SCHEMAS = {
    "friend_edges": FRIEND_EDGES,
    "adjacency_lines": ADJACENCY_LINES,
    "profile_lines": PROFILE_LINES,
    "pair_lookups": PAIR_LOOKUPS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _raw_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file_name, loaded_at, line_no, line`` rows, in one scan.

    ``line_no`` orders the lines of a file by where they were read, and is no
    number; ``numbered_text_lines`` counts them. Otherwise as there.
    """
    return _raw_text_lines(spark, path).select(
        "file_name", "loaded_at", F.struct("_block", "_pos").alias("line_no"), "line"
    )


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_id, file_name, line_no, loaded_at, line`` rows.

    Lines end at ``\\n`` only; a carriage return stays part of its line. A
    large file is read in splits by different tasks. Each split counts its
    lines, and a line's number is the count of the file's earlier splits plus
    its place in its own, so no task handles a whole file. ``loaded_at`` is
    the file's modification time; ``line_id`` is a hash of file and line
    number.
    """
    raw = _raw_text_lines(spark, path)
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["file_name", "_block"]).withColumn(
        "line_no", F.col("_before") + F.col("_pos") - F.col("_first") + 1
    )
    return numbered.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "loaded_at", "line"
    )
