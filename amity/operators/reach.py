"""Exact two-hop reach without expanding a hub's list per user.

The reach of ``u`` is the union of the closed neighbourhoods ``N[v]`` of its
friends, less ``u``. The friends are split into the ``hot`` users of highest
degree (at most 16) and the rest:

* the union over hot friends depends only on the set of them, held as a
  16-bit mask ``S``; its size is the number of users whose own mask of hot
  users in their closed neighbourhood overlaps ``S``. Users are counted per
  mask (at most 2**16 rows), and one subset-sum transform on that bounded
  table gives the size for every ``S``;
* the cold friends' neighbourhoods are enumerated, and a member counts only
  if it lies outside the hot union, which is a test of two masks. Both masks
  are known on the links, so members inside the hot union are dropped in the
  join and never shuffled; the rest are deduplicated keyed by (user, member).

Enumeration costs the sum of squared cold degrees; hub users appear only as
bits, and their rows are looked up map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.common import EdgeIndex, index_edges
from amity.operators.metrics import link_edges
from amity.operators.skew import lookup_join
from amity.session import materialize

MAX_HOT_BITS = 16


@dataclass
class SplitReach:
    """Reach split into what hot friends cover and what cold ones may add.

    ``users`` has ``user_id, n_friends, hot_union``: the size of the union of
    the hot friends' closed neighbourhoods. ``ways`` has ``v, user_id, s``:
    each user's cold friends ``v`` and the user's mask of hot friends.
    ``members`` has ``v, w, t``: the closed neighbourhood of each cold user
    ``v``; ``w`` lies in the hot union of a user if ``t`` overlaps their ``s``.
    """

    users: DataFrame
    ways: DataFrame
    members: DataFrame


def split_reach(index: EdgeIndex, hot_bits: int = MAX_HOT_BITS) -> SplitReach:
    """Find the masks of hot users and the sizes of their unions."""
    if not 0 <= hot_bits <= MAX_HOT_BITS:
        raise ValueError(f"hot_bits must be between 0 and {MAX_HOT_BITS}")
    links = index_edges(link_edges(index.friends), hot_users=hot_bits)
    spark = links.edges.sparkSession
    hot = list(links.hot)
    bit_of = {h: 1 << i for i, h in enumerate(hot)}
    e = links.edges

    def bit(col: str):
        if not bit_of:
            return F.lit(0).cast("long")
        pairs = []
        for h, b in bit_of.items():
            pairs += [F.lit(h), F.lit(b)]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(col)), F.lit(0)).cast("long")

    # Mask of hot users in each user's closed neighbourhood, and the mask of
    # each user's hot friends.
    friend_bits = e.groupBy(F.col("src").alias("user_id")).agg(
        F.bit_or(bit("dst")).alias("s"), F.count(F.lit(1)).alias("n_friends")
    )
    masks = friend_bits.select("user_id", "n_friends", "s", (F.col("s").bitwiseOR(bit("user_id"))).alias("t"))

    # Size of the hot union for every mask S: users whose t overlaps S.
    size = 1 << len(hot)
    counts = np.zeros(size, dtype=np.int64)
    for r in masks.groupBy("t").count().collect():  # at most 2**16 rows
        counts[r["t"]] += r["count"]
    disjoint = counts.copy()  # disjoint[m] = users whose t is a subset of m
    for i in range(len(hot)):
        step = 1 << i
        idx = np.arange(size)
        has = (idx & step) != 0
        disjoint[has] += disjoint[idx[has] ^ step]
    total = int(counts.sum())
    full = size - 1
    union = [(m, total - int(disjoint[full ^ m])) for m in range(size)]
    union_df = spark.createDataFrame(union, "s long, hot_union long")

    # A link's far end serves as the user who has the cold friend, and as the
    # member reached through it.
    tagged = materialize(
        lookup_join(e.where(~links.is_hot("src")), "dst", masks, "user_id", ["s", "t"], hot), "tagged"
    )
    itself = masks.where(~links.is_hot("user_id")).select(F.col("user_id").alias("v"), F.col("user_id").alias("w"), "t")
    return SplitReach(
        # Bounded by 2**16 rows, so safe to broadcast.
        masks.join(F.broadcast(union_df), "s").select("user_id", "n_friends", "hot_union"),
        tagged.select(F.col("src").alias("v"), F.col("dst").alias("user_id"), "s"),
        tagged.select(F.col("src").alias("v"), F.col("dst").alias("w"), "t").unionByName(itself),
    )


def two_hop_reach(index: EdgeIndex, hot_bits: int = MAX_HOT_BITS) -> DataFrame:
    """``user_id, n_friends, n_reach`` for every user with a two-way friend."""
    split = split_reach(index, hot_bits)
    # v is cold, so no key of this join repeats more than a cold degree.
    outside = split.ways.join(split.members, "v").where(F.col("s").bitwiseAND(F.col("t")) == 0)
    cold_part = outside.select("user_id", "w").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("b"))
    return split.users.join(cold_part, "user_id", "left").select(
        "user_id", "n_friends", (F.col("hot_union") + F.coalesce("b", F.lit(0)) - 1).alias("n_reach")
    )
