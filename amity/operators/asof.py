"""The friendship graph as it was at some moment, and how news travels on it
while it grows.

An edge exists from the first time that it was recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.common import index_edges, shared_members
from amity.operators.graph import friend_pairs_since
from amity.operators.skew import lookup_join
from amity.session import StoredRounds, materialize, materialize_buckets
from amity.sources.feed import edge_set


def lookups_as_asked(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """``requests`` (``request_id, user_a, user_b, requested_at``) with
    ``are_friends`` and ``n_common`` as of the moment each was asked.

    Both are null for a null or repeated user. Each pair is expanded once
    however often it is asked about. Its shared friends and its requests are
    put in order of time within each day, and whole days are summed up
    before, so a pair asked about very often is spread over many tasks.
    """
    edges = materialize(edge_set(feed).select("src", "dst", F.col("first_recorded_at").alias("since")), "edges")
    usable = F.col("user_a") != F.col("user_b")
    asked = requests.select(
        "request_id", "user_a", "user_b", "requested_at",
        F.when(usable, F.least("user_a", "user_b")).alias("lo"),
        F.when(usable, F.greatest("user_a", "user_b")).alias("hi"),
    )
    moments = asked.where("lo is not null and requested_at is not null").select("lo", "hi", F.col("requested_at").alias("at"))
    pairs = moments.select(F.col("lo").alias("user_a"), F.col("hi").alias("user_b")).distinct()
    since = lambda user: edges.select(F.col("src").alias(user), F.col("dst").alias("member"), F.col("since").alias(f"{user}_since"))
    shared = (
        shared_members(pairs, index_edges(edges))
        .join(since("user_a"), ["user_a", "member"])
        .join(since("user_b"), ["user_b", "member"])
        .select(
            F.col("user_a").alias("lo"), F.col("user_b").alias("hi"),
            F.greatest("user_a_since", "user_b_since").alias("at"), F.lit(1).alias("n"),
        )
    )
    events = materialize(
        shared.unionByName(moments.withColumn("n", F.lit(0)))
        .groupBy("lo", "hi", "at").agg(F.sum("n").alias("n"))
        .withColumn("day", F.to_date("at")),
        "events",
    )
    earlier = Window.partitionBy("lo", "hi").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("lo", "hi", "day").agg(F.sum("n").alias("n")).select(
        "lo", "hi", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    until_now = Window.partitionBy("lo", "hi", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = events.withColumn("today", F.sum("n").over(until_now)).join(days, ["lo", "hi", "day"]).select(
        "lo", "hi", F.col("at").alias("requested_at"), (F.col("before") + F.col("today")).alias("n")
    )
    friends = friend_pairs_since(feed).toDF("lo", "hi", "friends_since")
    are_friends = F.coalesce(F.col("friends_since") <= F.col("requested_at"), F.lit(False))
    known = F.col("lo").isNotNull()
    return (
        asked.join(friends, ["lo", "hi"], "left")
        .join(counts, ["lo", "hi", "requested_at"], "left")
        .select(
            "request_id", "user_a", "user_b", "requested_at",
            F.when(known, are_friends).alias("are_friends"),
            F.when(known, F.coalesce("n", F.lit(0))).cast("bigint").alias("n_common"),
        )
    )


def news_arrival(
    feed: DataFrame, source: int, start: dt.datetime, delay: dt.timedelta, hot_ids: list[int] = ()
) -> DataFrame:
    """``user_id, arrived_at``: when news that ``source`` has at ``start``
    first reaches everyone it can reach.

    Whoever gets it passes it to each friend, who has it one ``delay`` after
    the later of two times: when the sender got it and when their friendship
    began. Nobody gets it if the source has no friends. Each round passes on
    only what got better in the last one and ends when nothing does. The
    friendships lie in buckets of the sender, so that no round shuffles them.
    """
    pairs = friend_pairs_since(feed)
    turned = pairs.select(F.col("user_b").alias("src"), F.col("user_a").alias("dst"), "since")
    links = materialize_buckets(pairs.toDF("src", "dst", "since").unionByName(turned), "links", "src", list(hot_ids))
    rounds = StoredRounds(feed.sparkSession, "arrivals")
    reached, n = rounds.store(
        links.where(F.col("src") == source).limit(1).select(
            F.col("src").alias("user_id"), F.lit(start).alias("arrived_at"), F.lit(True).alias("new")
        ),
        F.count(F.lit(1)),
    )
    while n:
        senders = reached.where("new").select("user_id", F.col("arrived_at").alias("sent_at"))
        passed = (
            lookup_join(links, "src", senders, "user_id", ["sent_at"], list(hot_ids))
            .where("sent_at is not null")
            .select(
                F.col("dst").alias("user_id"), (F.greatest("sent_at", "since") + F.lit(delay)).alias("arrived_at"),
                F.lit(True).alias("new"),
            )
        )
        # The earliest arrival counts; an old one stays as it is on a tie.
        reached, n = rounds.store(
            reached.withColumn("new", F.lit(False)).unionByName(passed)
            .groupBy("user_id").agg(F.min(F.struct("arrived_at", "new")).alias("first"))
            .select("user_id", "first.*"),
            F.count(F.when(F.col("new"), True)),
        )
    return reached.select("user_id", "arrived_at")
