"""Named streaming queries over a folder of tables.

Each runs its stream over the table's files until every available file is
processed, into fresh stored tables under the checkpoint folder, and
returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.session import new_scratch_path
from amity.streaming import jobs


def streaming_adjacency_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges of the adjacency files, ingested as a stream."""
    root = new_scratch_path(spark, "adjacency-ingest")
    for q in jobs.ingest_adjacency(
        spark, jobs.table_files(folder, "adjacency_lines"),
        f"{root}/edges", f"{root}/quarantine", f"{root}/checkpoint",
    ):
        q.awaitTermination()
    return spark.read.parquet(f"{root}/edges")


def streaming_edge_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each directed feed edge once, with its earliest times, kept by upserts."""
    root = new_scratch_path(spark, "edge-dedupe")
    table = jobs.edge_table(f"{root}/edges")
    jobs.dedupe_feed(spark, jobs.table_files(folder, "friend_edges"), table, f"{root}/checkpoint").awaitTermination()
    return table.read(spark).select("src", "dst", "first_recorded_at", "first_loaded_at")


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of every user, merged file by file."""
    root = new_scratch_path(spark, "profile-upsert")
    table = jobs.profile_table(f"{root}/profiles")
    jobs.upsert_profiles(
        spark, jobs.table_files(folder, "profile_lines"), table, f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return jobs.read_profile_table(spark, table)


def streaming_user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Listed-friend, lister and two-way counts kept current from the feed."""
    root = new_scratch_path(spark, "user-degrees")
    jobs.track_degrees(
        spark, jobs.table_files(folder, "friend_edges"), f"{root}/edges", f"{root}/deltas", f"{root}/checkpoint"
    ).awaitTermination()
    return jobs.read_degrees(spark, f"{root}/deltas")


def streaming_common_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-friend counts of two-way pairs kept current from the feed."""
    root = new_scratch_path(spark, "common-counts")
    jobs.track_common_counts(
        spark, jobs.table_files(folder, "friend_edges"), f"{root}/edges", f"{root}/deltas", f"{root}/checkpoint"
    ).awaitTermination()
    return jobs.read_common_counts(spark, f"{root}/deltas")


def daily_new_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """New friendships and late rows per UTC day, counted from the feed stream."""
    root = new_scratch_path(spark, "daily-friendships")
    jobs.track_daily_friendships(
        spark, jobs.table_files(folder, "friend_edges"), f"{root}/state", f"{root}/emitted", f"{root}/checkpoint"
    ).awaitTermination()
    return jobs.read_daily_state(spark, f"{root}/state")
