"""Named queries over a folder of input tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a DataFrame; nothing is collected.
Tables: ``friend_edges`` (the friendship feed), ``adjacency_lines`` (lines
of adjacency-list files), ``profile_lines`` (lines of profile files) and
``pair_lookups`` (requests to compare two users).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import (
    ages, approx, asof, common, coverage, graph, growth, metrics, quality, reach, suggestions,
)
from amity.plans import jobs
from amity.plans.inputs import Tables
from amity.session import materialize, new_scratch_path
from amity.sources import adjacency, feed as feed_src, profiles as prof
from amity.sources.reports import read_report, write_report

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _feed_index(t: Tables) -> common.EdgeIndex:
    return common.index_edges(t.feed())


def _text_index(t: Tables) -> common.EdgeIndex:
    return common.index_edges(adjacency.listed_edges(t.adjacency_lines()))


def _current(t: Tables) -> DataFrame:
    return prof.current_profiles(t.profile_lines())


# Adjacency files (text edges) -------------------------------------------------


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One merged, cleaned, ascending friend list per user of the adjacency files."""
    return adjacency.read_adjacency(Tables(spark, folder).adjacency_lines())


def adjacency_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lines that yield no friend, with the first reason that applies."""
    return adjacency.adjacency_rejects(Tables(spark, folder).adjacency_lines())


def adjacency_to_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct directed edges listed by the adjacency files."""
    return adjacency.adjacency_edges(Tables(spark, folder).adjacency_lines())


def common_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Friends shared by every two-way pair of the adjacency files."""
    index = _text_index(Tables(spark, folder))
    return common.common_friend_lists(index.friends, index)


def top_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs of the adjacency files that share the most friends."""
    index = _text_index(Tables(spark, folder))
    counts = common.common_friend_counts_for(index.friends, index)
    return common.top_pairs(counts, k)


def pair_friend_details(spark: SparkSession, folder: str, user_a: int = 3, user_b: int = 2) -> DataFrame:
    """Names and cities of the friends one pair shares."""
    t = Tables(spark, folder)
    edges = adjacency.adjacency_edges(t.adjacency_lines())
    return common.pair_friend_details(edges, _current(t), user_a, user_b)


def all_pair_details(spark: SparkSession, folder: str) -> DataFrame:
    """Names and cities of the shared friends of every pair sharing someone."""
    t = Tables(spark, folder)
    return common.all_pair_details(_text_index(t), _current(t))


def batch_pair_details(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-friend details answering every stored pair look-up."""
    t = Tables(spark, folder)
    return common.batch_pair_details(t.pair_lookups(), _text_index(t), _current(t))


def friend_age_report(spark: SparkSession, folder: str, as_of: dt.date = ages.DEFAULT_AS_OF) -> DataFrame:
    """Address and average lister age of every listed, profiled user."""
    t = Tables(spark, folder)
    return ages.friend_age_report(_text_index(t), _current(t), as_of)


def youngest_circles(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The ``k`` report users whose listers are youngest on average."""
    t = Tables(spark, folder)
    return ages.youngest_circles(ages.friend_age_rows(_text_index(t), _current(t)), k)


def report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the common-friends report as text to a fresh folder under the
    checkpoint folder and read it back as typed rows."""
    result = common_friends(spark, folder)
    path = new_scratch_path(spark, "common-friends-report")
    write_report(result, path, "common_friends", order=[F.asc("user_a"), F.asc("user_b")])
    return read_report(spark, path, "common_friends")


# Friendship feed --------------------------------------------------------------


def edge_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges of the feed with their first times."""
    return feed_src.edge_set(Tables(spark, folder).feed())


def to_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One distinct, ascending friend list per listing user of the feed."""
    return graph.to_adjacency(Tables(spark, folder).feed())


def adjacency_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as adjacency-list lines ``id<TAB>f1,f2,...``."""
    lists = graph.to_adjacency(Tables(spark, folder).feed())
    return lists.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                 F.array_join(F.col("friends").cast("array<string>"), ",")).alias("line"),
    )


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way pairs of the feed with the time both sides had listed each other."""
    return graph.friend_pairs_since(Tables(spark, folder).feed())


def one_way_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Feed edges whose reverse edge is missing."""
    return graph.one_way_edges(Tables(spark, folder).feed())


def edge_common_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Friends both users list, for every two-way pair of the feed."""
    index = _feed_index(Tables(spark, folder))
    return common.common_friend_lists(index.friends, index)


def edge_common_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many friends both users list, for every two-way pair of the feed."""
    index = _feed_index(Tables(spark, folder))
    return common.common_friend_counts_for(index.friends, index)


def edge_top_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` two-way pairs of the feed sharing the most listed friends."""
    return common.top_pairs(edge_common_friend_counts(spark, folder), k)


def edge_friend_age_report(spark: SparkSession, folder: str, as_of: dt.date = ages.DEFAULT_AS_OF) -> DataFrame:
    """The friend age report over the feed's edges."""
    t = Tables(spark, folder)
    return ages.friend_age_report(_feed_index(t), _current(t), as_of)


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Listed friends, listers and two-way friends of every feed user."""
    return graph.user_degrees(Tables(spark, folder).feed())


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each number of two-way friends."""
    return graph.degree_histogram(Tables(spark, folder).feed())


def top_connected_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most two-way friends."""
    return graph.top_connected_users(Tables(spark, folder).feed(), k)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users, links, triangles and clustering of the two-way graph."""
    return metrics.graph_summary(_feed_index(Tables(spark, folder)))


def user_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles and local clustering of every linked user."""
    return metrics.user_clustering(_feed_index(Tables(spark, folder)))


def common_friend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many two-way pairs share each number of listed friends."""
    return metrics.common_friend_histogram(edge_common_friend_counts(spark, folder))


def pair_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the friend lists of every two-way pair."""
    return metrics.pair_jaccard(_feed_index(Tables(spark, folder)))


def closest_friends(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` friends sharing the most listed friends."""
    return metrics.closest_friends(_feed_index(Tables(spark, folder)), k)


def same_city_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each profiled user's friends living in the same city."""
    t = Tables(spark, folder)
    return metrics.same_city_share(_feed_index(t), _current(t))


def pair_lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each requested pair are friends and how many friends they share."""
    t = Tables(spark, folder)
    return common.pair_lookup_counts(t.pair_lookups(), _feed_index(t))


def incremental_common_friends(
    spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Common-friend rows that are new or changed since ``cutoff``."""
    return common.changed_common_friends(feed_src.edge_set(Tables(spark, folder).feed()), cutoff)


def triangle_closing_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """New friendships per month, and how many closed a triangle."""
    return growth.triangle_closing_friendships(Tables(spark, folder).feed())


def city_connectedness(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each two cities are tied by friendships."""
    t = Tables(spark, folder)
    index = _feed_index(t)
    return growth.city_connectedness(index.friends, _current(t), list(index.hot))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile version with its time span, from a stored history table."""
    versions = growth.profile_history(prof.parse_profiles(Tables(spark, folder).profile_lines()))
    return materialize(versions, "profile-history")


# Profiles and quality ---------------------------------------------------------


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every valid profile line."""
    return prof.parse_profiles(Tables(spark, folder).profile_lines()).select(
        "line_id", "file_name", "line_no", "loaded_at", *prof.PROFILE_FIELDS
    )


def profile_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Profile lines that are not valid profiles, with a reason."""
    return prof.profile_rejects(Tables(spark, folder).profile_lines())


def dedupe_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of every user."""
    return _current(Tables(spark, folder))


def profile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose valid profile lines disagree."""
    return prof.profile_conflicts(prof.parse_profiles(Tables(spark, folder).profile_lines()))


def missing_profile_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Feed users with no valid profile line."""
    t = Tables(spark, folder)
    return quality.missing_profile_friends(
        feed_src.distinct_edges(t.feed()), prof.parse_profiles(t.profile_lines())
    )


def friendless_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled users who appear in no feed edge."""
    t = Tables(spark, folder)
    return quality.friendless_profiles(feed_src.distinct_edges(t.feed()), _current(t))


def graph_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the feed in one row."""
    return quality.graph_quality_summary(Tables(spark, folder).feed())


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and lateness per load day of the feed."""
    return quality.feed_lateness_report(Tables(spark, folder).feed())


def adjacency_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges found in only one of the adjacency files and the feed."""
    t = Tables(spark, folder)
    return quality.edge_set_diff(
        adjacency.adjacency_edges(t.adjacency_lines()), feed_src.distinct_edges(t.feed())
    )


# Iterative graph algorithms ----------------------------------------------------


# Activity, estimates and predictions ------------------------------------------


def daily_new_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """New friendships and late rows per day of the feed."""
    return quality.daily_new_friendships(Tables(spark, folder).feed())


def approx_friend_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the friend age report's averages."""
    t = Tables(spark, folder)
    return ages.approx_avg_age_quantiles(ages.friend_age_rows(_text_index(t), _current(t)))


def birth_year_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted birth years of profiled users whose date is missing or held out."""
    t = Tables(spark, folder)
    return ages.impute_birth_years(_feed_index(t), _current(t))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of triangles of the two-way graph."""
    return approx.approx_triangle_count(_feed_index(Tables(spark, folder)))


def approx_pair_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated friend-list overlap of every two-way pair."""
    return approx.approx_pair_jaccard(_feed_index(Tables(spark, folder)))


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of users within two links of every linked user."""
    return approx.approx_two_hop_reach(_feed_index(Tables(spark, folder)))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of users within two links of every linked user."""
    return reach.two_hop_reach(_feed_index(Tables(spark, folder)))


# Suggestions, campaigns and the graph at a moment ------------------------------


def friend_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each user the ``k`` non-friends who share the most friends with them."""
    return suggestions.friend_suggestions(_feed_index(Tables(spark, folder)), k)


def friend_suggestions_without_hubs(
    spark: SparkSession, folder: str, k: int = 10, hub_share: float = 0.5
) -> DataFrame:
    """The same, not counting accounts that more than ``hub_share`` of all users list."""
    index = _feed_index(Tables(spark, folder))
    return suggestions.friend_suggestions(index, k, suggestions.hub_users(index.edges, hub_share))


def campaign_seed_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``k`` users who together reach many, chosen one after another."""
    return coverage.campaign_seed_users(_feed_index(Tables(spark, folder)), k)


def lookups_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship and shared friends of every look-up, as of when it was asked."""
    t = Tables(spark, folder)
    return asof.lookups_as_asked(t.pair_lookups(), t.feed())


NEWS_START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def news_arrival(
    spark: SparkSession, folder: str, source: int = 3, start: dt.datetime = NEWS_START,
    delay: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """When news that ``source`` has at ``start`` reaches each user."""
    t = Tables(spark, folder)
    return asof.news_arrival(t.feed(), source, start, delay, list(_feed_index(t).hot))


def erase_users(spark: SparkSession, folder: str, users: tuple[int, ...] = (3, 5), target: str | None = None) -> DataFrame:
    """Write copies of all four tables without ``users`` to the folder
    ``target`` (a new one under the checkpoint folder by default), and list
    the text lines that were deleted or changed."""
    return jobs.run_erase_users(spark, folder, target or new_scratch_path(spark, "erased"), users)
