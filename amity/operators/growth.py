"""How the graph and the profiles change over time, and where friends live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.text import trim_ws
from amity.operators.common import index_edges, shared_members
from amity.operators.graph import friend_pairs_since
from amity.operators.metrics import link_edges
from amity.operators.skew import lookup_join
from amity.session import materialize


def triangle_closing_friendships(feed: DataFrame) -> DataFrame:
    """``month, n_pairs, n_closing, share``: friendships begun per UTC month,
    and how many of them joined users who already had a friend in common.

    A friendship begins when both sides have listed each other. The friends
    in common are found once per pair from its user with fewer friends, and
    checked against the times of the two friendships with them.
    """
    pairs = materialize(friend_pairs_since(feed), "friendships")
    links = index_edges(link_edges(pairs))
    begun = lambda a, b, name: pairs.select(F.col("user_a").alias(a), F.col("user_b").alias(b), F.col("since").alias(name))
    triangles = shared_members(pairs.select("user_a", "user_b"), links)
    for user, name in (("user_a", "t_a"), ("user_b", "t_b")):
        triangles = triangles.withColumns(
            {"lo": F.least(user, "member"), "hi": F.greatest(user, "member")}
        ).join(begun("lo", "hi", name), ["lo", "hi"]).drop("lo", "hi")
    earlier = triangles.groupBy("user_a", "user_b").agg(F.min(F.greatest("t_a", "t_b")).alias("open_since"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("since") / F.lit(86_400_000_000)).cast("int"))
    return (
        pairs.join(earlier, ["user_a", "user_b"], "left")
        .groupBy(F.trunc(day, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("open_since") < F.col("since")).alias("n_closing"))
        .withColumn("share", F.col("n_closing") / F.col("n_pairs"))
    )


def profile_history(profiles: DataFrame) -> DataFrame:
    """Every version of each user's profile and when it was current:
    ``user_id, valid_from, valid_to``, then the profile's values.

    ``profiles`` has the typed valid lines. Of lines loaded together the last
    counts. A version lasts until a line with other values is loaded; the
    last one has no ``valid_to``.
    """
    values = ("name", "street", "city", "state", "dob")
    loads = profiles.groupBy("user_id", "loaded_at").agg(
        F.max(F.struct("file_name", "line_no", F.struct(*values).alias("v")))["v"].alias("v")
    )
    in_order = Window.partitionBy("user_id").orderBy("loaded_at")
    previous = F.lag("v").over(in_order)
    first = loads.withColumn("same", previous.isNotNull() & previous.eqNullSafe(F.col("v"))).where("not same")
    return first.select(
        "user_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        *(F.col(f"v.{c}").alias(c) for c in values),
    )


def city_connectedness(friends: DataFrame, profiles: DataFrame, hot_users: list[int]) -> DataFrame:
    """Friendships between every two places that have any, and their share
    of all pairs of a user here and a user there.

    A place is a profile's city and state, trimmed and in lower case; users
    without either have none. ``friends`` has two-way pairs; ``hot_users``
    are those with the most friends.
    """
    tidy = lambda c: F.lower(trim_ws(c))
    homes = profiles.select("user_id", tidy("city").alias("city"), tidy("state").alias("state")).where(
        "city <> '' and state <> ''"
    )
    homes = materialize(homes.select("user_id", F.struct("city", "state").alias("place")), "homes")
    ends = friends
    for user, name in (("user_a", "pa"), ("user_b", "pb")):
        ends = lookup_join(ends, user, homes.withColumnRenamed("place", name), "user_id", [name], hot_users)
    ties = (
        ends.where("pa is not null and pb is not null")
        .groupBy(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    size = homes.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    return (
        ties.join(size.select(F.col("place").alias("a"), F.col("n").alias("n_users_a")), "a")
        .join(size.select(F.col("place").alias("b"), F.col("n").alias("n_users_b")), "b")
        .select(
            F.col("a.city").alias("city_a"), F.col("a.state").alias("state_a"),
            F.col("b.city").alias("city_b"), F.col("b.state").alias("state_b"),
            "n_pairs", "n_users_a", "n_users_b",
            (F.col("n_pairs") / (F.col("n_users_a").cast("double") * F.col("n_users_b"))).alias("connectedness"),
        )
    )
