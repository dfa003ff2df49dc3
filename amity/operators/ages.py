"""Average age of the users who list each user, with their address.

For every user ``d`` that has a current profile and is listed by at least
one user ``s``: ``n_friends`` is the number of such ``s``, ``S`` the sum of
their ages in days on ``as_of`` (0 for a lister without a profile or a
readable birth date), and ``avg_age = (S / 365 truncated toward zero) /
n_friends``. The sum is truncated to whole years before dividing, which is
neither the mean of whole-year ages nor the exact mean; the report keeps
that definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.common import EdgeIndex
from amity.operators.metrics import link_edges
from amity.operators.ordering import with_position
from amity.operators.skew import lookup_join
from amity.session import materialize

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def with_age(profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add ``age_days``: days from ``dob`` to ``as_of`` (negative for later
    birth dates, null without a date)."""
    return profiles.withColumn("age_days", F.datediff(F.lit(as_of), F.col("dob")))


def friend_ages(
    index: EdgeIndex, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF, unknown_age: str = "zero"
) -> DataFrame:
    """``user_id, age_days``: one row per edge ``s -> d``, keyed by the listed
    user ``d`` and carrying the lister's age.

    A lister without a profile or a readable birth date counts with age 0
    (``unknown_age="zero"``) or is left out (``unknown_age="skip"``). Hub
    listers are looked up map-side (see ``lookup_join``)."""
    if unknown_age not in ("zero", "skip"):
        raise ValueError("unknown_age must be 'zero' or 'skip'")
    ages = with_age(profiles, as_of).select("user_id", "age_days")
    joined = lookup_join(
        index.edges, "src", ages, "user_id", ["age_days"],
        hot_ids=list(index.hot),
    )
    if unknown_age == "skip":
        joined = joined.where(F.col("age_days").isNotNull())
    return joined.select(
        F.col("dst").alias("user_id"), F.coalesce("age_days", F.lit(0)).alias("age_days")
    )


def avg_friend_age(
    index: EdgeIndex, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF, unknown_age: str = "zero"
) -> DataFrame:
    """``user_id, n_friends, age_sum, avg_age`` per listed user.

    ``count`` and ``sum`` are combinable, so a hub's listers are pre-summed
    in every map task before the shuffle."""
    agg = friend_ages(index, profiles, as_of, unknown_age).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_friends"), F.sum("age_days").alias("age_sum")
    )
    years = F.expr("age_sum div 365")
    return agg.withColumn("avg_age", years.cast("double") / F.col("n_friends"))


def friend_age_rows(index: EdgeIndex, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Report rows without positions: ``user_id, address, n_friends, avg_age``.

    Users without a current profile are dropped by the inner join. The
    profiles are stored first, as ages and addresses both read them."""
    profiles = materialize(profiles, "profiles")
    addresses = profiles.select(
        "user_id", F.concat_ws(",", "street", "city", "state").alias("address")
    )
    return avg_friend_age(index, profiles, as_of).join(addresses, "user_id").select(
        "user_id", "address", "n_friends", "avg_age"
    )


def report_order() -> list:
    """Report order: highest average first, ties by user id."""
    return [F.desc("avg_age"), F.asc("user_id")]


def friend_age_report(index: EdgeIndex, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``position, user_id, address, n_friends, avg_age``, highest average
    first, ties by user id; positions are numbered without a single task."""
    rows = friend_age_rows(index, profiles, as_of)
    return with_position(rows, report_order()).select(
        "position", "user_id", "address", "n_friends", "avg_age"
    )


def youngest_circles(report_rows: DataFrame, k: int = 15) -> DataFrame:
    """The last ``k`` rows of the report order: the lowest averages, kept in
    report order and numbered 1..k, so position k has the lowest average.

    A bounded ascending top-k, then renumbered over those k rows only."""
    low = report_rows.orderBy(F.asc("avg_age"), F.desc("user_id")).limit(k)
    w_all = Window.partitionBy(F.lit(1))
    rank_low = F.row_number().over(Window.orderBy(F.asc("avg_age"), F.desc("user_id")))
    return low.select(
        (F.count(F.lit(1)).over(w_all) + 1 - rank_low).cast("int").alias("position"),
        "user_id", "address", "n_friends", "avg_age",
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_avg_age_quantiles(report_rows: DataFrame, qs: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``q, value``: approximate quantiles of ``avg_age`` over the report.

    ``percentile_approx`` keeps a mergeable summary per task, returns values
    that occur in the data, and with ``accuracy`` 10000 is off by at most
    1/10000 of the rows in rank.
    """
    values = report_rows.agg(F.percentile_approx("avg_age", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


def impute_birth_years(index: EdgeIndex, profiles: DataFrame, holdout: Column | None = None) -> DataFrame:
    """``user_id, predicted_birth_year`` for profiled users with a two-way
    friend whose birth date is missing or held out.

    The prediction is the median birth year of the user's labelled friends
    (a mergeable approximate median, so a hub's friends are summarized in
    every map task), or the median of all labelled users when no friend is
    labelled. ``holdout`` marks users whose dates are neither labels nor
    features (by default, ids divisible by 5).
    """
    held = holdout if holdout is not None else (F.col("user_id") % 5 == 0)
    labelled = profiles.where(F.col("dob").isNotNull() & ~held).select(
        "user_id", F.year("dob").alias("year")
    )
    # A single number, so it travels as a literal.
    global_median = labelled.agg(F.percentile_approx("year", 0.5, 10_000)).first()[0]
    links = link_edges(index.friends)
    with_year = lookup_join(links, "dst", labelled, "user_id", ["year"], list(index.hot))
    by_friends = with_year.groupBy(F.col("src").alias("user_id")).agg(
        F.percentile_approx("year", 0.5, 10_000).alias("friend_median")
    )
    targets = profiles.where(F.col("dob").isNull() | held).select("user_id").join(by_friends, "user_id")
    return targets.select(
        "user_id", F.coalesce("friend_median", F.lit(global_median)).cast("int").alias("predicted_birth_year")
    )
