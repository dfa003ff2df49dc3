"""End-to-end batch jobs: read input paths, compute, write an output folder.

Each job returns the DataFrame it wrote, so callers can chain or inspect
it. Output folders must not exist; writers fail rather than overwrite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import ages, common, erasure
from amity.operators.graph import to_adjacency
from amity.plans.inputs import adjacency_lines, profile_lines
from amity.sources.adjacency import adjacency_edges, adjacency_rejects, listed_edges
from amity.sources.feed import edge_set
from amity.sources.profiles import current_profiles, profile_rejects
from amity.sources.reports import read_report, write_report
from amity.sources.tables import FRIEND_EDGES, table_path


def pair_order() -> list:
    return [F.asc("user_a"), F.asc("user_b")]


def text_edge_index(spark: SparkSession, adjacency_path: str) -> common.EdgeIndex:
    """Parse adjacency lines into a materialized edge index."""
    return common.index_edges(listed_edges(adjacency_lines(spark, adjacency_path)))


def run_common_friends(spark: SparkSession, adjacency_path: str, out_path: str) -> DataFrame:
    """Write the common-friends report: ``a,b<TAB>c1, c2`` per two-way pair,
    ordered by ``user_a`` then ``user_b``."""
    index = text_edge_index(spark, adjacency_path)
    result = common.common_friend_lists(index.friends, index)
    write_report(result, out_path, "common_friends", order=pair_order())
    return result


def run_top_pairs(spark: SparkSession, adjacency_path: str, out_path: str, k: int = 10) -> DataFrame:
    """Write every pair's shared-friend count to ``<out>/temp`` and the top
    ``k`` lines, in order, to ``<out>/final``."""
    index = text_edge_index(spark, adjacency_path)
    counts = common.common_friend_counts_for(index.friends, index)
    write_report(counts, f"{out_path}/temp", "pair_counts")
    top = common.top_pairs(read_report(spark, f"{out_path}/temp", "pair_counts"), k)
    write_report(top, f"{out_path}/final", "pair_counts", order=[F.asc("position")], single_file=True)
    return top


def run_pair_friend_details(
    spark: SparkSession, user_a: int, user_b: int, adjacency_path: str, profile_path: str, out_path: str
) -> DataFrame:
    """Write ``a,b<TAB>[name:city,...]`` for one pair (no line if they are
    not friends or share nobody)."""
    edges = adjacency_edges(adjacency_lines(spark, adjacency_path))
    profiles = current_profiles(profile_lines(spark, profile_path))
    result = common.pair_friend_details(edges, profiles, user_a, user_b)
    write_report(result, out_path, "pair_details", single_file=True)
    return result


def run_all_pair_details(
    spark: SparkSession, adjacency_path: str, profile_path: str, out_path: str
) -> DataFrame:
    """Write ``a,b<TAB>[name:city,...]`` for every pair sharing someone."""
    index = text_edge_index(spark, adjacency_path)
    profiles = current_profiles(profile_lines(spark, profile_path))
    result = common.all_pair_details(index, profiles)
    write_report(result, out_path, "pair_details", order=pair_order())
    return result


def run_friend_age_report(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    out_path: str,
    as_of: dt.date = ages.DEFAULT_AS_OF,
) -> DataFrame:
    """Write ``id<TAB>address<TAB>avg`` lines, highest average first."""
    index = text_edge_index(spark, adjacency_path)
    profiles = current_profiles(profile_lines(spark, profile_path))
    report = ages.friend_age_report(index, profiles, as_of)
    write_report(report, out_path, "age_report", order=[F.asc("position")])
    return report


def run_youngest_circles(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    out_path: str,
    k: int = 15,
    as_of: dt.date = ages.DEFAULT_AS_OF,
) -> DataFrame:
    """Write the ``k`` report lines with the lowest averages, in report
    order, to one file."""
    index = text_edge_index(spark, adjacency_path)
    profiles = current_profiles(profile_lines(spark, profile_path))
    rows = ages.youngest_circles(ages.friend_age_rows(index, profiles, as_of), k)
    write_report(rows, out_path, "age_report", order=[F.asc("position")], single_file=True)
    return rows


def export_adjacency_text(feed: DataFrame, out_path: str) -> DataFrame:
    """Write the cleaned feed as adjacency-list text, one line per listing
    user, ordered by user id: ``id<TAB>f1,f2,...`` (ascending, distinct)."""
    lists = to_adjacency(feed)
    write_report(lists, out_path, "adjacency", order=[F.asc("user_id")])
    return lists


def write_table(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Store a result as a Parquet table; fails if the path exists.

    Rows are sorted by their key columns inside each partition, so Parquet's
    per-row-group minimum and maximum let readers skip by key. There is no
    repartition by key, which would write a hub's rows into one file.
    """
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode("errorifexists").parquet(path)


def feed_rows(spark: SparkSession, feed_path: str) -> DataFrame:
    """Feed rows from a Parquet table or folder, with the declared schema."""
    return spark.read.schema(FRIEND_EDGES).parquet(feed_path)


def run_adjacency_to_edges(spark: SparkSession, adjacency_path: str, out_path: str) -> DataFrame:
    """Store the clean directed edges of adjacency files as an edge table."""
    edges = adjacency_edges(adjacency_lines(spark, adjacency_path))
    write_table(edges, out_path, keys=["src"])
    return edges


def run_adjacency_quarantine(spark: SparkSession, adjacency_path: str, out_path: str) -> DataFrame:
    """Store the adjacency lines that yield no friend, with their reason."""
    rejects = adjacency_rejects(adjacency_lines(spark, adjacency_path, numbered=True))
    write_table(rejects, out_path)
    return rejects


def run_profile_quarantine(spark: SparkSession, profile_path: str, out_path: str) -> DataFrame:
    """Store the profile lines that are not valid profiles, with their reason."""
    rejects = profile_rejects(profile_lines(spark, profile_path, numbered=True))
    write_table(rejects, out_path)
    return rejects


def run_current_profiles(spark: SparkSession, profile_path: str, out_path: str) -> DataFrame:
    """Store the current profile of every user, clustered by ``user_id``."""
    current = current_profiles(profile_lines(spark, profile_path))
    write_table(current, out_path, keys=["user_id"])
    return current


def run_edge_set(spark: SparkSession, feed_path: str, out_path: str) -> DataFrame:
    """Store the feed's distinct directed edges with their first times."""
    edges = edge_set(feed_rows(spark, feed_path))
    write_table(edges, out_path, keys=["src"])
    return edges


def run_edge_common_friend_counts(spark: SparkSession, feed_path: str, out_path: str) -> DataFrame:
    """Store the shared-friend count of every two-way pair of the feed."""
    index = common.index_edges(feed_rows(spark, feed_path))
    counts = common.common_friend_counts_for(index.friends, index)
    write_table(counts, out_path, keys=["user_a"])
    return counts


def update_common_friends_table(
    spark: SparkSession, feed_path: str, table_path: str, cutoff: dt.datetime
) -> DataFrame:
    """Add to a stored common-friends table the pairs whose lists are new or
    changed by feed rows loaded at or after ``cutoff``.

    The table keeps one folder per update (``version=<cutoff>``); a reader
    takes each pair's row from the latest version that holds it, so an
    update writes only the changed rows.
    """
    feed = feed_rows(spark, feed_path)
    changed = common.changed_common_friends(edge_set(feed), cutoff)
    version = cutoff.strftime("%Y%m%dT%H%M%S")
    changed.write.mode("errorifexists").parquet(f"{table_path}/version={version}")
    return changed


def read_common_friends_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a stored common-friends table."""
    versions = spark.read.parquet(table_path)
    latest = versions.groupBy("user_a", "user_b").agg(
        F.max(F.struct(F.col("version").cast("string").alias("v"), "common")).alias("r")
    )
    return latest.select("user_a", "user_b", F.col("r.common").alias("common"))


def run_erase_users(spark: SparkSession, folder: str, out_path: str, users: tuple[int, ...]) -> DataFrame:
    """Write the tables of ``folder`` without ``users`` to ``out_path``.

    Their own lines and rows go, and so does every friend-list entry, feed row
    and look-up that names them; all else is copied. The input is left as it
    is. Returns the deleted and changed lines: ``source, line_id, line``.
    """
    read = lambda name: spark.read.parquet(table_path(folder, name))
    lines = {
        "adjacency_lines": erasure.erased_adjacency_lines(read("adjacency_lines"), users),
        "profile_lines": erasure.erased_profile_lines(read("profile_lines"), users),
    }
    copies = {name: erasure.cleaned(df) for name, df in lines.items()} | {
        "friend_edges": erasure.without_rows_of(read("friend_edges"), ["src", "dst"], users),
        "pair_lookups": erasure.without_rows_of(read("pair_lookups"), ["user_a", "user_b"], users),
    }
    for name, df in copies.items():
        df.write.parquet(table_path(out_path, name))
    adjacency, profiles = (erasure.changes(df, name) for name, df in lines.items())
    return adjacency.unionByName(profiles)
