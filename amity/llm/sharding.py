"""Even shards that keep linked documents together.

Balanced label propagation: every document starts in a shard chosen by its
hash. In each round, the members of a group of linked documents count the
shards they are in, and all move to the one that most of them share among
those with room for the whole group. This ends when no group that is still
apart fits into any shard. Documents without
links then fill what is left, and a last pass over the shards in order cuts
them to exactly even counts, at places where documents without links lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.ordering import with_position
from amity.session import StoredRounds, materialize

# Units with more than this part of a shard's documents are placed one by one.
LARGE = 64
# Lots per shard in which the other units move.
LOTS = 1024


def _share(*of: Column | str) -> Column:
    """A number in [0, 1) that depends on nothing but ``of``."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 20)) / (1 << 20)


def _placed_units(members: DataFrame, shards: int, capacity: int) -> DataFrame:
    """``_of, _to``: the shard of each unit (``_unit``) of linked documents,
    null for those that no shard has room for."""
    rounds = StoredRounds(members.sparkSession, "units")
    votes = F.array(*(F.count_if(F.col("_shard") == s) for s in range(shards)))
    units = rounds.store(
        members.groupBy(F.col("_unit").alias("_of")).agg(
            F.count(F.lit(1)).alias("_n"), votes.alias("_votes"), F.lit(None).cast("int").alias("_to")
        )
    )
    room = [capacity] * shards
    # Large units, of which there are few, come first, or small ones would
    # leave no shard with room for them.
    chosen = []
    for r in sorted(units.where(F.col("_n") * LARGE > capacity).collect(), key=lambda r: (-r["_n"], r["_of"])):
        fits = [s for s in range(shards) if room[s] >= r["_n"]]
        if fits:
            to = max(fits, key=lambda s: (r["_votes"][s], room[s]))
            room[to] -= r["_n"]
            chosen.append((r["_of"], to))
    if chosen:
        large = members.sparkSession.createDataFrame(chosen, "_of long, _new int")
        units = rounds.store(
            units.join(F.broadcast(large), "_of", "left").select("_of", "_n", "_votes", F.col("_new").alias("_to"))
        )
    turn = 0
    while True:
        offers = F.array_max(
            F.array(
                *(
                    F.struct(
                        F.when(F.col("_n") <= r, F.col("_votes")[s]).alias("votes"),
                        F.xxhash64("_of", F.lit(s)).alias("tie"),
                        F.lit(s).alias("to"),
                    )
                    for s, r in enumerate(room)
                )
            )
        )
        wish = F.when(F.col("_to").isNull() & offers["votes"].isNotNull(), offers["to"])
        asked = units.withColumn("_wish", wish).withColumn("_lot", F.pmod(F.xxhash64("_of", F.lit(turn)), F.lit(LOTS)))
        # A row per shard and lot: whole lots move in while there is room,
        # then single units.
        lots = (
            asked.where("_wish is not null")
            .groupBy("_wish", "_lot")
            .agg(F.sum("_n").alias("n"), F.min(F.struct("_n", "_of")).alias("least"))
            .collect()
        )
        if not lots:
            return units.select("_of", "_to")
        moving = []
        for r in sorted(lots, key=lambda r: (r["_wish"], r["_lot"])):
            n, only = (r["n"], None) if r["n"] <= room[r["_wish"]] else r["least"]
            if n <= room[r["_wish"]]:
                room[r["_wish"]] -= n
                moving.append((r["_wish"], r["_lot"], only))
        let_in = members.sparkSession.createDataFrame(moving, "_wish int, _lot long, _only long")
        moves = F.col("_in.to").isNotNull() & F.coalesce(F.col("_in.only") == F.col("_of"), F.lit(True))
        let_in = let_in.select("_wish", "_lot", F.struct(F.col("_wish").alias("to"), F.col("_only").alias("only")).alias("_in"))
        units = rounds.store(
            asked.join(F.broadcast(let_in), ["_wish", "_lot"], "left").select(
                "_of", "_n", "_votes", F.when(moves, F.col("_in.to")).otherwise(F.col("_to")).alias("_to")
            )
        )
        turn += 1


def even_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless
    from 0 in each shard.

    ``docs`` has a unique ``doc_id`` and ``link``; documents with equal
    ``link`` are linked, null links with nothing. Shard sizes differ by one
    document at most. A group larger than a shard is split into as few parts
    as fit. An empty table gives no rows.
    """
    total = docs.count()
    if not total:
        return docs.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    capacity = -(-total // shards)
    groups = (
        docs.where(F.col("link").isNotNull())
        .groupBy(F.col("link").alias("_group"))
        .agg(F.count(F.lit(1)).alias("_members"))
        .where("_members > 1")
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.col("_members") / capacity))
    start = docs.join(groups, F.col("link") == F.col("_group"), "left").select(
        *docs.columns,
        F.when(F.col("_members") > 1, F.xxhash64("link", part)).alias("_unit"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("_shard"),
    )
    start = materialize(start, "shards")
    placed = _placed_units(start.where(F.col("_unit").isNotNull()), shards, capacity)
    now = start.join(placed, F.col("_unit") == F.col("_of"), "left").select(
        *docs.columns, "_unit", F.coalesce("_to", "_shard").alias("_shard")
    )
    linked = {r["_shard"]: r["n"] for r in now.where("_unit is not null").groupBy("_shard").agg(F.count("*").alias("n")).collect()}
    room = [max(0, capacity - linked.get(s, 0)) for s in range(shards)]
    # Documents without links are dealt to the shards in proportion to room.
    filled, steps = 0, []
    for s in range(shards - 1):
        filled += room[s]
        steps.append(F.when(_share("doc_id", F.lit("fill")) >= filled / max(1, sum(room)), 1).otherwise(0))
    fill = sum(steps, F.lit(0))
    alone = F.col("_unit").isNull()
    placed = now.select(
        *docs.columns,
        F.coalesce("_unit", F.xxhash64("doc_id")).alias("_unit"),
        F.when(alone, fill).otherwise(F.col("_shard")).alias("_shard"),
        F.when(alone, F.pmod(F.xxhash64("doc_id", F.lit("side")), F.lit(2)) * 2).otherwise(1).alias("_side"),
    )
    place = F.col("position") - 1
    shard = F.floor(place * shards / total).cast("int")
    return with_position(placed, [F.col(c) for c in ("_shard", "_side", "_unit", "doc_id")]).select(
        *docs.columns,
        shard.alias("shard"),
        (place - F.ceil(shard.cast("long") * total / shards)).cast("long").alias("slot"),
    )
