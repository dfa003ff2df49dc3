"""Health of the inputs: feed defects, lateness, and disagreements between
the feed, the adjacency files and the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import pair_flags
from amity.sources.feed import usable, usable_rows

DAY_MICROS = 86_400 * 1_000_000


def utc_day_number(ts: str):
    """Days since 1970-01-01 of a timestamp's UTC calendar date, whatever
    the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int")


def utc_date(ts: str):
    return F.date_from_unix_date(utc_day_number(ts))


def _delay_micros():
    return F.unix_micros("loaded_at") - F.unix_micros("recorded_at")


def graph_quality_summary(feed: DataFrame) -> DataFrame:
    """One row of exact defect counts over the whole feed.

    Row-level counts and edge-level counts are two combinable aggregates;
    they are stacked and summed instead of joined."""
    rows = feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dst").isNull()).alias("n_null_dst"),
        F.count_if(F.col("dst") == F.col("src")).alias("n_self"),
        F.count_if(usable()).alias("_usable"),
        F.count_if(_delay_micros() > DAY_MICROS).alias("n_late"),
    ).select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_edges", "n_one_way", "n_friend_pairs")])
    flags = pair_flags(feed)
    ab = F.col("ab").cast("long")
    ba = F.col("ba").cast("long")
    edges = flags.agg(
        F.sum(ab + ba).alias("n_edges"),
        F.sum((F.col("ab") != F.col("ba")).cast("long")).alias("n_one_way"),
        F.sum((F.col("ab") & F.col("ba")).cast("long")).alias("n_friend_pairs"),
    ).select(
        *[F.lit(0).cast("long").alias(c) for c in ("n_rows", "n_null_dst", "n_self", "_usable", "n_late")],
        "n_edges", "n_one_way", "n_friend_pairs",
    )
    total = rows.unionByName(edges).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in rows.columns])
    return total.select(
        "n_rows", "n_null_dst", "n_self", "n_edges",
        (F.col("_usable") - F.col("n_edges")).alias("n_repeats"),
        "n_one_way", "n_friend_pairs", "n_late",
    )


def feed_lateness_report(feed: DataFrame) -> DataFrame:
    """Per UTC load day: rows loaded, rows over 24 hours late, and the
    largest delay in whole seconds (fractions dropped)."""
    delay = _delay_micros()
    return feed.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > DAY_MICROS).alias("n_late"),
        F.max(F.expr("(unix_micros(loaded_at) - unix_micros(recorded_at)) div 1000000")).alias("max_delay_seconds"),
    )


def edge_set_diff(text_edges: DataFrame, feed_edges: DataFrame) -> DataFrame:
    """Directed edges in exactly one of two edge sets, with ``side``
    ``text_only`` or ``feed_only``; one shuffle on ``(src, dst)``."""
    tagged = text_edges.select("src", "dst", F.lit(True).alias("t"), F.lit(False).alias("f")).unionByName(
        feed_edges.select("src", "dst", F.lit(False).alias("t"), F.lit(True).alias("f"))
    )
    both = tagged.groupBy("src", "dst").agg(F.bool_or("t").alias("t"), F.bool_or("f").alias("f"))
    return both.where(F.col("t") != F.col("f")).select(
        "src", "dst", F.when(F.col("t"), "text_only").otherwise("feed_only").alias("side")
    )


def edge_users(edges: DataFrame) -> DataFrame:
    """``user_id, n_listing, n_listed_by`` for every user in a distinct edge set."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("r")
    ).select("r.*")
    return ends.groupBy("user_id").agg(
        F.sum("o").cast("long").alias("n_listing"), F.sum("i").cast("long").alias("n_listed_by")
    )


def missing_profile_friends(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users of the edge set without any valid profile line."""
    ids = profiles.select("user_id")
    return edge_users(edges).join(ids, "user_id", "left_anti").select(
        "user_id", "n_listed_by", "n_listing"
    )


def friendless_profiles(edges: DataFrame, current: DataFrame) -> DataFrame:
    """Users with a current profile who are in no edge."""
    # Distinct ids first (partial aggregation), so a hub is one row, not a
    # tenth of the anti-join's build side.
    in_edges = edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
    return current.join(in_edges, "user_id", "left_anti").select("user_id", "name", "city")


def daily_new_friendships(feed: DataFrame) -> DataFrame:
    """Per UTC day of ``recorded_at``: pairs whose first counted row falls on
    that day, and the day's late rows.

    A usable row counts when it was loaded before its day's start plus three
    days; later rows are late. A pair is unordered; its first time is the
    earliest ``recorded_at`` among its counted rows. Days with usable rows
    but no new pair report zero.
    """
    day = utc_day_number("recorded_at")
    closes = (day.cast("long") + 3) * F.lit(DAY_MICROS)
    rows = usable_rows(feed).select(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
        "recorded_at", F.date_from_unix_date(day).alias("day"),
        (F.unix_micros("loaded_at") < closes).alias("counted"),
    )
    first = (
        rows.where("counted").groupBy("lo", "hi").agg(F.min("recorded_at").alias("first"))
        .groupBy(utc_date("first").alias("day")).agg(F.count(F.lit(1)).alias("new_pairs"))
    )
    late = rows.groupBy("day").agg(F.count_if(~F.col("counted")).alias("late_rows"))
    return late.join(first, "day", "left").select(
        "day", F.coalesce("new_pairs", F.lit(0)).alias("new_pairs"), "late_rows"
    )
