"""Friend suggestions: the non-friends with whom a user shares the most
friends.

Users who share a friend are found by enumerating the friends' lists, which a
few accounts with very long lists make impossible: everyone on such a list
shares that friend with everyone else on it. The ``hot`` friends of highest
degree (at most 10) are therefore held as bits of a mask per user:

* users who share a friend outside the mask are enumerated, and the masks
  only add to their count;
* users who share hot friends alone differ, for the one who gets the
  suggestion, in nothing but their mask and id. For every mask a list of the
  first users by (hot friends shared, id) is merged from the lists of all
  masks, bit by bit; a user reads as much of it as they have friends to skip.
  The few users who know nearly everybody on their list are compared with
  all masks instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.common import EdgeIndex
from amity.operators.metrics import link_edges
from amity.operators.ordering import top_k_per_group
from amity.operators.skew import lookup_join
from amity.session import materialize

MAX_HOT_BITS = 10

# Tasks that share the candidates of one hot user.
HOT_SLICES = 64

# Length of the list of each mask.
LISTED = 128


def hub_users(edges: DataFrame, hub_share: float = 0.5) -> list[int]:
    """Accounts that more than ``hub_share`` of all users in ``edges`` list.

    There are at most (edges / users / hub_share) of them.
    """
    n_users = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().count()
    listed = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_share * n_users)
    return sorted(r["dst"] for r in listed.collect())


def first_by_overlap(masks: np.ndarray, ids: np.ndarray, bits: int, length: int) -> dict[int, list[tuple[int, int]]]:
    """For every mask that occurs, the first ``length`` users by (bits shared
    with it descending, id), as (id, bits shared), those sharing none left out.

    ``masks`` and ``ids`` hold the users; of each mask only the ``length``
    smallest ids are needed.
    """
    names, place = np.unique(ids, return_inverse=True)
    step = len(names)  # a key is smaller by this for each bit shared
    none = np.iinfo(np.int64).max
    best = np.full((1 << bits, length), none)
    order = np.lexsort((place, masks))
    masks, place = masks[order], place[order]
    nth = np.arange(len(masks)) - np.searchsorted(masks, masks)
    best[masks[nth < length], nth[nth < length]] = bits * step + place[nth < length]
    # Bit by bit, the lists of users with and without it are merged: as seen
    # from a mask that has the bit, those with it share one more.
    for bit in range(bits):
        pairs = best.reshape(-1, 2, 1 << bit, length)
        without, with_it = pairs[:, 0], pairs[:, 1]
        one_more = np.where(with_it < none, with_it - step, none)
        merged = [np.sort(np.concatenate([without, x], axis=-1), axis=-1)[..., :length] for x in (with_it, one_more)]
        best = np.stack(merged, axis=1).reshape(1 << bits, length)
    lists = {}
    for mask in np.unique(masks).tolist():
        keys = best[mask][best[mask] < bits * step]
        lists[mask] = list(zip(names[keys % step].tolist(), (bits - keys // step).tolist()))
    return lists


def friend_suggestions(
    index: EdgeIndex, k: int = 10, skipped: list[int] = (), hot_bits: int = MAX_HOT_BITS, listed: int = LISTED
) -> DataFrame:
    """``user_id, rank, suggested_id, n_shared``: for every user the first
    ``k`` others, by ``n_shared`` descending and id, of those whom neither
    lists and who share a two-way friend with them.

    Friends in ``skipped`` don't count as shared; such accounts still get
    suggestions and are suggested. Users without a candidate have no row.
    """
    if not 0 <= hot_bits <= MAX_HOT_BITS:
        raise ValueError(f"hot_bits must be between 0 and {MAX_HOT_BITS}")
    links = link_edges(index.friends).where(~F.col("dst").isin(list(skipped)))
    hot = [
        r["dst"]
        for r in links.groupBy("dst").count().orderBy(F.desc("count"), "dst").limit(hot_bits).collect()
    ]
    bit = F.lit(0)
    for i, user in enumerate(hot):
        bit = F.when(F.col("dst") == user, 1 << i).otherwise(bit)
    masks = materialize(links.groupBy(F.col("src").alias("user_id")).agg(F.bit_or(bit).alias("mask")), "masks")
    known = index.pairs.select("user_a", "user_b")

    both_ways = lambda pairs, *more: pairs.select(
        F.explode(F.array(
            F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("suggested_id")),
            F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("suggested_id")),
        )).alias("e"), *more,
    ).select("e.*", *more)

    # Friends outside the mask: pairs on the same list, each once. No list is
    # longer than that of the first friend who has no bit.
    cold = lookup_join(links.where(~F.col("dst").isin(hot)), "src", masks, "user_id", ["mask"], list(index.hot))
    side = lambda user, mask: cold.select("dst", F.col("src").alias(user), F.col("mask").alias(mask))
    met = (
        side("user_a", "mask_a").join(side("user_b", "mask_b"), "dst").where("user_a < user_b")
        .select("user_a", "user_b", F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))).alias("n_hot"))
        .groupBy("user_a", "user_b").agg((F.count(F.lit(1)) + F.max("n_hot")).alias("n_shared"))
        .join(known, ["user_a", "user_b"], "left_anti")
    )
    found = both_ways(met, "n_shared")
    if hot:
        found = found.unionByName(_sharing_hot_friends(masks, both_ways(known), len(hot), k, listed))
    # A pair found both ways counts with all that it shares. Candidates are
    # shuffled once, to their user; only those of hot users are cut in slices.
    part = F.when(index.is_hot("user_id"), F.pmod(F.xxhash64("suggested_id"), F.lit(HOT_SLICES))).otherwise(F.lit(0))
    best = (
        found.withColumn("part", part).repartition("user_id", "part")
        .groupBy("user_id", "part", "suggested_id").agg(F.max("n_shared").alias("n_shared"))
    )
    ranked = top_k_per_group(best, "user_id", [F.desc("n_shared"), F.asc("suggested_id")], k, slices="part")
    return ranked.select("user_id", "rank", "suggested_id", F.col("n_shared").cast("bigint").alias("n_shared"))


def _sharing_hot_friends(masks: DataFrame, known: DataFrame, bits: int, k: int, listed: int) -> DataFrame:
    """``user_id, suggested_id, n_shared`` for the first ``k`` users, at
    least, that each user doesn't know and shares hot friends with; only
    these are counted."""
    spark = masks.sparkSession
    some = masks.where("mask > 0")
    # At most ``listed`` users for each of the masks, 2**bits at most.
    first = top_k_per_group(some, "mask", [F.asc("user_id")], listed, spread_by="user_id").select("mask", "user_id").toArrow()
    lists = first_by_overlap(first.column("mask").to_numpy(), first.column("user_id").to_numpy(), bits, listed)
    listed_rows = spark.createDataFrame(
        list(lists.items()), "mask int, others array<struct<suggested_id: bigint, n_shared: int>>"
    )
    # A user skips themself and whom they know.
    n_known = known.groupBy("user_id").agg((F.count(F.lit(1)) + 1 + k).alias("needed"))
    reading = some.join(n_known, "user_id").join(F.broadcast(listed_rows), "mask")
    read = (
        reading.select("user_id", F.explode(F.slice("others", 1, F.least("needed", F.lit(listed)).cast("int"))).alias("o"))
        .select("user_id", "o.*")
        .where("user_id <> suggested_id")
        .join(known, ["user_id", "suggested_id"], "left_anti")
    )
    read = materialize(read, "listed")

    # Only users with more acquaintances than the list is long may have to
    # read on, and only if they know nearly all on it.
    long_readers = reading.where((F.size("others") == listed) & (F.col("needed") > listed)).select("user_id", "mask")
    n_read = read.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    short = materialize(
        long_readers.join(n_read, "user_id", "left").where(F.coalesce("n", F.lit(0)) < k)
        .select("user_id", F.col("mask").alias("own")),
        "short",
    )
    overlap = F.bit_count(F.col("own").bitwiseAND(F.col("mask")))
    others = some.select(F.col("user_id").alias("suggested_id"), "mask")
    rest = (
        others.join(short, (overlap > 0) & (F.col("user_id") != F.col("suggested_id")))
        .select("user_id", "suggested_id", overlap.alias("n_shared"))
        .join(known, ["user_id", "suggested_id"], "left_anti")
    )
    return read.unionByName(rest)
