"""Shared friends of pairs of users, computed on edge tables.

For a pair ``(a, b)`` the shared friends are the ``w`` with edges ``a -> w``
and ``b -> w``. Joining whole friend lists onto every pair ships a hub's
list once per friend of the hub, which is quadratic when one account is
listed by most users. Instead each pair is expanded from its endpoint of
lower degree (``x``) and every candidate ``w`` of ``x`` is checked against
the other endpoint (``y``) with an equi-join on ``(y, w)``. The work is the
sum over pairs of the smaller degree, the usual bound for triangle listing.

Pairs of two users with short lists (at most ``SHORT_LIST`` friends), which
most pairs are, need no rows per candidate: the list of one user travels to
that of the other, and the two are intersected.

Hot users: the ``hot_users`` accounts of highest degree are found with a
bounded top-k and travel inside the plan as a literal map (at most that many
entries). They are handled map-side, so no shuffle key ever belongs to a
hot user:

* the degree lookup of a pair reads hot degrees from the map; only pairs of
  two cold users take the shuffled lookup;
* a pair is expanded from a hot user only when both users are hot, so such
  pairs number at most ``hot_users**2 / 2`` and are broadcast against the
  streamed edges;
* the check on ``(y, w)`` is a shuffled semi-join whose build side has one
  row per key; a key repeats at most ``min(deg y, deg w)`` times on the
  streamed side, and adaptive execution splits a partition that hubs make
  large (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import pair_flags
from amity.operators.ordering import top_k
from amity.operators.skew import lookup_join
from amity.session import materialize

DEFAULT_HOT_USERS = 256

# Lists up to this length are sent whole to the other user of a pair.
SHORT_LIST = 128


@dataclass
class EdgeIndex:
    """A distinct edge set prepared for pair expansion.

    ``pairs`` holds every two users of whom one lists the other, with both
    directions as flags (see ``pair_flags``). It and ``degrees`` are stored in
    the shared checkpoint folder, because every expansion reads them several
    times; ``hot`` maps the ``hot_users`` ids first by (degree desc, id desc)
    to their degree. It is a bounded top-k, so it travels inside the plan as a
    literal map.
    """

    pairs: DataFrame
    degrees: DataFrame
    hot: dict[int, int]

    @cached_property
    def edges(self) -> DataFrame:
        """The distinct edges ``src, dst``."""
        return _edges_of(self.pairs)

    @cached_property
    def friends(self) -> DataFrame:
        """The two-way pairs ``user_a < user_b``."""
        return self.pairs.where("ab and ba").select("user_a", "user_b")

    @property
    def rest_is_short(self) -> bool:
        """Whether every user who is not hot is known to have a short list:
        none has more edges than the last hot user."""
        return bool(self.hot) and min(self.hot.values()) <= SHORT_LIST

    def cold_lists(self) -> DataFrame:
        """``user_id, friends``: whom every user who is not hot lists."""
        return (
            self.edges.where(~self.is_hot("src"))
            .groupBy(F.col("src").alias("user_id"))
            .agg(F.collect_list("dst").alias("friends"))
        )

    def hot_degree(self, c: Column | str) -> Column:
        """The degree of a hot user, null for every other user."""
        if not self.hot:
            return F.lit(None).cast("bigint")
        pairs = []
        for k, v in self.hot.items():
            pairs += [F.lit(k), F.lit(v)]
        col = F.col(c) if isinstance(c, str) else c
        return F.try_element_at(F.create_map(*pairs), col)

    def is_hot(self, c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        if not self.hot:
            return F.lit(False)
        return col.isin(list(self.hot))


def _edges_of(pairs: DataFrame) -> DataFrame:
    edge = lambda listed, src, dst: F.when(F.col(listed), F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")))
    both = F.array(edge("ab", "user_a", "user_b"), edge("ba", "user_b", "user_a"))
    return pairs.select(F.explode(both).alias("e")).where("e is not null").select("e.*")


def index_edges(edges: DataFrame, hot_users: int = DEFAULT_HOT_USERS) -> EdgeIndex:
    """Store the edges ``src, dst`` by pair, with how many edges touch each
    user in either direction, and find the hot users. Edges may repeat:
    grouping them by pair, their only shuffle, keeps each once."""
    pairs = materialize(pair_flags(edges), "pairs")
    n = F.col("ab").cast("long") + F.col("ba").cast("long")
    ends = F.array(*(F.struct(F.col(user).alias("user_id"), n.alias("n")) for user in ("user_a", "user_b")))
    degs = materialize(
        pairs.select(F.explode(ends).alias("e")).groupBy("e.user_id").agg(F.sum("e.n").alias("degree")), "degrees"
    )
    top = degs.orderBy(F.desc("degree"), F.desc("user_id")).limit(hot_users).collect()
    return EdgeIndex(pairs, degs, {r["user_id"]: r["degree"] for r in top})


def orient_pairs(pairs: DataFrame, index: EdgeIndex, long_only: bool = False) -> DataFrame:
    """Give each pair ``user_a, user_b`` that is not made of two hot users
    its expansion end ``x`` (the one with the shorter list, the smaller id on
    a tie) and other end ``y``. A pair with one hot user expands from the cold
    one without a lookup; only pairs of two cold users look the lengths of
    their lists up, through shuffled joins on cold keys. With ``long_only``
    pairs of two short lists are left out."""
    hot_a = index.is_hot("user_a")
    hot_b = index.is_hot("user_b")
    one_hot = pairs.where(hot_a != hot_b).select(
        F.when(hot_a, F.col("user_b")).otherwise(F.col("user_a")).alias("x"),
        F.when(hot_a, F.col("user_a")).otherwise(F.col("user_b")).alias("y"),
    )
    if long_only and index.rest_is_short:
        return one_hot
    d = index.cold_lists().select("user_id", F.size("friends").alias("degree"))
    cold = (
        pairs.where(~hot_a & ~hot_b)
        .join(d.select(F.col("user_id").alias("user_a"), F.col("degree").alias("da")), "user_a", "left")
        .join(d.select(F.col("user_id").alias("user_b"), F.col("degree").alias("db")), "user_b", "left")
    )
    da = F.coalesce("da", F.lit(0))
    db = F.coalesce("db", F.lit(0))
    a_low = (da < db) | ((da == db) & (F.col("user_a") < F.col("user_b")))
    if long_only:
        cold = cold.where(F.greatest(da, db) > SHORT_LIST)
    two_cold = cold.select(
        F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
        F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("y"),
    )
    return one_hot.unionByName(two_cold)


def orient_hot_pairs(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """Orient pairs of two hot users by the degrees in the literal map.

    At most ``hot_users**2 / 2`` rows, a bound that makes them safe to
    broadcast."""
    both = pairs.where(index.is_hot("user_a") & index.is_hot("user_b"))
    da = index.hot_degree("user_a")
    db = index.hot_degree("user_b")
    a_low = (da < db) | ((da == db) & (F.col("user_a") < F.col("user_b")))
    return both.select(
        F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
        F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("y"),
    )


def wedge_candidates(pairs: DataFrame, index: EdgeIndex, long_only: bool = False) -> DataFrame:
    """``x, y, w``: every friend ``w`` of each pair's expansion end ``x``,
    to be checked against the other end ``y``; with ``long_only`` not for
    pairs of two short lists."""
    as_xw = index.edges.select(F.col("src").alias("x"), F.col("dst").alias("w"))
    # Expansion from a cold x: its edges are never those of a hot user, so
    # no key of this shuffled join repeats more than a cold degree.
    cand_cold = (
        orient_pairs(pairs, index, long_only)
        .join(index.cold_lists().withColumnRenamed("user_id", "x"), "x")
        .select("x", "y", F.explode("friends").alias("w"))
    )
    # Expansion from a hot x (both users hot): broadcast the bounded pairs
    # and stream the hot users' edges past them.
    cand_hot = as_xw.where(index.is_hot("x")).join(
        F.broadcast(orient_hot_pairs(pairs, index)), "x"
    )
    return cand_cold.unionByName(cand_hot)


def check_candidates(candidates: DataFrame, index: EdgeIndex, hot_only: bool = False) -> DataFrame:
    """Keep the candidates whose ``y`` lists ``w``, as ``user_a, user_b, member``.

    A semi-join on (y, w); each key holds one edge. A key repeats once per
    candidate x, at most min(deg y, deg w) times; when both are hub accounts
    adaptive execution splits that partition of the streamed side across
    tasks. With ``hot_only`` every ``y`` is hot and only their edges are read.
    """
    edges = index.edges.where(index.is_hot("src")) if hot_only else index.edges
    checked = candidates.join(
        edges.select(F.col("src").alias("y"), F.col("dst").alias("w")), ["y", "w"], "left_semi"
    )
    return checked.select(
        F.least("x", "y").alias("user_a"),
        F.greatest("x", "y").alias("user_b"),
        F.col("w").alias("member"),
    )


def _short_pairs(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, common`` (in no order) for the pairs of two users
    with short lists, none of them hot. One list travels per pair."""
    lists = index.cold_lists()
    is_long = F.size("friends") > SHORT_LIST
    for user, name in (("user_a", "list_a"), ("user_b", "list_b")):
        side = lists.select(
            F.col("user_id").alias(user), F.when(~is_long, F.col("friends")).alias(name), is_long.alias(f"{name}_long")
        )
        pairs = (
            pairs.where(~index.is_hot(user)).join(side, user, "left")
            .where(~F.coalesce(f"{name}_long", F.lit(False))).drop(f"{name}_long")
        )
    none = F.array().cast("array<bigint>")
    return pairs.select("user_a", "user_b", F.coalesce(F.array_intersect("list_a", "list_b"), none).alias("common"))


def _long_members(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, member`` for all other pairs, found by candidates."""
    candidates = wedge_candidates(pairs, index, long_only=True)
    return check_candidates(candidates, index, hot_only=index.rest_is_short)


def _long_members_or_null(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """The same with one more row per pair, whose member is null, so that
    grouping keeps pairs that share nobody without a second join."""
    ends = orient_pairs(pairs, index, long_only=True).unionByName(orient_hot_pairs(pairs, index))
    empty = ends.select(
        F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"), F.lit(None).cast("bigint").alias("member")
    )
    return _long_members(pairs, index).unionByName(empty)


def shared_members(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, member``: one row per ``w`` that both users list.

    ``pairs`` holds ``user_a < user_b`` (any pairs, friends or not, each
    once). Pairs sharing nobody produce no row.
    """
    short = _short_pairs(pairs, index).select("user_a", "user_b", F.explode("common").alias("member"))
    return short.unionByName(_long_members(pairs, index))


def common_friend_lists(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, common``: ascending shared ids, ``[]`` when none."""
    long = _long_members_or_null(pairs, index).groupBy("user_a", "user_b").agg(F.collect_list("member").alias("common"))
    return _short_pairs(pairs, index).unionByName(long).withColumn("common", F.array_sort("common"))


def common_friend_counts_for(pairs: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, n_common`` (bigint, zero included) for given pairs.

    ``count`` of non-null members is combinable, so a pair shared by a hub's
    whole list is pre-counted in each map task.
    """
    long = _long_members_or_null(pairs, index).groupBy("user_a", "user_b").agg(F.count("member").alias("n_common"))
    short = _short_pairs(pairs, index).select("user_a", "user_b", F.size("common").cast("bigint").alias("n_common"))
    return short.unionByName(long)


def common_friends(edges: DataFrame, hot_users: int = DEFAULT_HOT_USERS) -> DataFrame:
    """For every two-way pair of a distinct edge set, the friends both list."""
    index = index_edges(edges, hot_users)
    return common_friend_lists(index.friends, index)


def common_friend_counts(edges: DataFrame, hot_users: int = DEFAULT_HOT_USERS) -> DataFrame:
    """For every two-way pair of a distinct edge set, how many both list."""
    index = index_edges(edges, hot_users)
    return common_friend_counts_for(index.friends, index)


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs sharing the most, ties by ``user_a`` then ``user_b``.

    Exactly ``k`` rows even inside a tie; plans as ``TakeOrderedAndProject``.
    """
    return top_k(
        counts, k, [F.desc("n_common"), F.asc("user_a"), F.asc("user_b")]
    ).select("position", "user_a", "user_b", "n_common")


DETAIL_TYPE = "array<struct<user_id:bigint,name:string,city:string>>"


def profile_details(members: DataFrame, profiles: DataFrame, index: EdgeIndex) -> DataFrame:
    """``user_a, user_b, details`` for every pair that has a member row.

    ``details`` lists ``(user_id, name, city)`` of each member with a current
    profile, ascending by ``user_id``; it is ``[]`` when none has one. Hub
    members (a common friend of most pairs) are looked up map-side.
    """
    looked = lookup_join(
        members, "member", profiles, "user_id", ["name", "city"],
        hot_ids=list(index.hot),
    )
    item = F.when(
        F.col("name").isNotNull(),
        F.struct(F.col("member").alias("user_id"), "name", "city"),
    )
    return looked.groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list(item)).alias("details")
    )


def all_pair_details(index: EdgeIndex, profiles: DataFrame) -> DataFrame:
    """For every two-way pair sharing someone, name and city of each shared
    friend with a current profile."""
    members = shared_members(index.friends, index)
    return profile_details(members, profiles, index)


def pair_friend_details(edges: DataFrame, profiles: DataFrame, user_a: int, user_b: int) -> DataFrame:
    """Details of the friends one pair shares; argument order is irrelevant.

    At most one row: only if each lists the other and they share someone.
    Only the two users' edges are read (the filter reaches the scan), so the
    cost is their two degrees, whatever the size of the graph.
    """
    lo, hi = sorted((int(user_a), int(user_b)))
    two = edges.where(F.col("src").isin(lo, hi)).select("src", "dst")
    # One row per id listed by either user, with who lists it.
    listed = two.groupBy(F.col("dst").alias("user_id")).agg(
        F.bool_or(F.col("src") == lo).alias("by_lo"),
        F.bool_or(F.col("src") == hi).alias("by_hi"),
    )
    shared = F.col("by_lo") & F.col("by_hi")
    link = ((F.col("user_id") == hi) & F.col("by_lo")) | ((F.col("user_id") == lo) & F.col("by_hi"))
    # The semi-join on the profiles' grouping key moves below their
    # deduplication, so only lines of shared friends are deduplicated.
    named = profiles.join(listed.where(shared), "user_id", "left_semi").where(F.col("name").isNotNull())
    item = F.struct("user_id", "name", "city")
    rows = named.select(F.lit(False).alias("link"), F.lit(False).alias("shared"), item.alias("item")).unionByName(
        listed.select(link.alias("link"), shared.alias("shared")), allowMissingColumns=True
    )
    one = rows.agg(
        F.count_if("link").alias("n_links"),
        F.count_if("shared").alias("n_members"),
        F.array_sort(F.collect_list("item")).alias("details"),
    )
    return one.where((F.col("n_links") == 2) & (F.col("n_members") > 0)).select(
        F.lit(lo).alias("user_a"), F.lit(hi).alias("user_b"), "details"
    )


def _request_pairs(requests: DataFrame) -> DataFrame:
    """Requests with ``lo < hi`` for usable requests (non-null, distinct users)."""
    ok = F.col("user_b").isNotNull() & (F.col("user_a") != F.col("user_b"))
    return requests.select(
        "*",
        F.when(ok, F.least("user_a", "user_b")).alias("lo"),
        F.when(ok, F.greatest("user_a", "user_b")).alias("hi"),
    )


def batch_pair_details(requests: DataFrame, index: EdgeIndex, profiles: DataFrame) -> DataFrame:
    """Answer every look-up request whose users list each other and share
    someone: ``request_id, user_a, user_b, details``.

    Each distinct requested pair is answered once, then joined back, so a
    pair asked many times costs one expansion."""
    req = _request_pairs(requests).where(F.col("lo").isNotNull())
    pairs = req.select(F.col("lo").alias("user_a"), F.col("hi").alias("user_b")).distinct()
    friends = pairs.join(index.friends, ["user_a", "user_b"], "left_semi")
    details = profile_details(shared_members(friends, index), profiles, index)
    return req.join(
        details.withColumnRenamed("user_a", "lo").withColumnRenamed("user_b", "hi"), ["lo", "hi"]
    ).select("request_id", F.col("lo").alias("user_a"), F.col("hi").alias("user_b"), "details")


def pair_lookup_counts(requests: DataFrame, index: EdgeIndex) -> DataFrame:
    """For every request: ``request_id, user_a, user_b`` as given,
    ``are_friends`` and ``n_common`` (null for a null or repeated user).

    Strangers are counted too: the expansion takes any pair."""
    req = _request_pairs(requests)
    pairs = (
        req.where(F.col("lo").isNotNull())
        .select(F.col("lo").alias("user_a"), F.col("hi").alias("user_b"))
        .distinct()
    )
    counts = common_friend_counts_for(pairs, index)
    friends = index.friends.withColumn("linked", F.lit(True))
    answers = counts.join(friends, ["user_a", "user_b"], "left").select(
        F.col("user_a").alias("lo"), F.col("user_b").alias("hi"),
        F.coalesce("linked", F.lit(False)).alias("are_friends"), "n_common",
    )
    return req.join(answers, ["lo", "hi"], "left").select(
        "request_id", "user_a", "user_b", "are_friends", "n_common"
    )


def changed_common_friends(
    edges: DataFrame, cutoff: dt.datetime, hot_users: int = DEFAULT_HOT_USERS
) -> DataFrame:
    """``user_a, user_b, common`` for the two-way pairs that are new, or
    whose common friends changed, through edges first loaded at or after
    ``cutoff``.

    ``edges`` is an edge set with ``first_loaded_at``. Edges are only ever
    added, so a pair can differ only if one of its users lists someone new:
    these pairs alone are expanded, once, and kept if they are new or share
    someone over a new edge.
    """
    stored = materialize(
        edges.select("src", "dst", (F.col("first_loaded_at") >= F.lit(cutoff)).alias("is_new")), "edges"
    )
    index = index_edges(stored, hot_users)
    new = stored.where("is_new").select("src", "dst", "is_new")
    listing = new.select(F.col("src").alias("id")).distinct()
    touched = materialize(
        index.friends.join(listing, F.col("user_a") == F.col("id"), "left_semi").unionByName(
            index.friends.join(listing, F.col("user_b") == F.col("id"), "left_semi")
        ).distinct(),
        "touched",
    )
    over = lambda a, b, name: new.select(F.col("src").alias(a), F.col("dst").alias(b), F.col("is_new").alias(name))
    pairs = touched.join(over("user_a", "user_b", "n1"), ["user_a", "user_b"], "left").join(
        over("user_b", "user_a", "n2"), ["user_a", "user_b"], "left"
    ).withColumn("member", F.lit(None).cast("bigint"))
    members = shared_members(touched, index).join(over("user_a", "member", "n1"), ["user_a", "member"], "left").join(
        over("user_b", "member", "n2"), ["user_b", "member"], "left"
    )
    return (
        pairs.unionByName(members)
        .groupBy("user_a", "user_b")
        .agg(F.array_sort(F.collect_list("member")).alias("common"), F.max(F.coalesce("n1", "n2")).alias("changed"))
        .where("changed")
        .drop("changed")
    )
