"""Near-duplicate vectors by an exact subspace join.

Unit vectors whose cosine reaches a threshold are close, and their squared
distance is the sum of the squared distances in any blocks of coordinates.
At least one block must therefore stay within its share of the allowed
distance. The vectors are rotated, so that the blocks weigh about the same,
and cut into blocks. Each block is range-joined on its
first coordinate, and pairs within the block's share are verified on the
whole vectors in double precision. No link can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.blocks import gathered, paired_blocks, runs, spanning_links
from amity.operators.components import link_components
from amity.session import materialize

# Coordinates of a block. Long blocks are few, so that each vector is compared
# few times, and hardly any vectors are near in one without being near at all.
BLOCK_SIZE = 32
PART_ROWS = 8192
# Vectors compared with a whole part at a time.
CHUNK = 512


def rotation(size: int) -> np.ndarray:
    """The same random rotation of ``size`` coordinates every time."""
    q, r = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _units(rows: pa.ListArray | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Scaled first, so that the squares of very small or large numbers count.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _spans(size: int) -> list[slice]:
    """The blocks' coordinates."""
    return [slice(s, min(s + BLOCK_SIZE, size)) for s in range(0, size, BLOCK_SIZE)]


def _shares(size: int, threshold: float) -> list[float]:
    """The squared distance within which a pair belongs to each block: a
    little more than its part of what the threshold allows, for rounding."""
    return [(2 - 2 * threshold) * (s.stop - s.start) / size + 1e-5 for s in _spans(size)]


def _placed(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """Each vector once per block and cell of the block's first coordinate
    where it may have a partner: its own (``home``) and the next lower one
    if it lies within reach."""
    # A cell is as wide as any pair of its block can be apart, and a little
    # wider, as the distance is taken from rounded coordinates.
    reaches = [np.sqrt(share) + 1e-6 for share in _shares(size, threshold)]
    blocks = len(reaches)

    def placed(batches):
        turn = rotation(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _units(batch.column("vector"), size) @ turn
            for b, reach in enumerate(reaches):
                first = x[:, b * BLOCK_SIZE]
                cell = np.floor(first / reach).astype(np.int64)
                for home in (True, False):
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id"),
                            pa.array(np.full(len(x), b, np.int32)),
                            pa.array((cell - (not home)) * blocks + b),
                            pa.array(np.full(len(x), home)),
                        ],
                        ["id", "subspace", "cell", "home"],
                    )

    return vectors.select("id", "vector").mapInArrow(placed, "id long, subspace int, cell long, home boolean")


def _links(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """``id, other, n_links``: for each block of members, how many vectors
    one is linked with there and the smallest id it is connected with."""
    placed = materialize(_placed(vectors, size, threshold), "places")
    blocks = materialize(paired_blocks(placed, "cell", "id", PART_ROWS).join(vectors, "id"), "cells")
    spans, shares = _spans(size), _shares(size, threshold)

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        column = lambda c: table.column(c).to_numpy()
        ids, copies, block, part, home = map(column, ("id", "copies", "block", "part", "home"))
        across, subspace = column("across"), column("subspace")
        units = _units(table.column("vector"), size)
        turned = (units @ rotation(size)).astype(np.float32)
        out = ([], [], [])

        def near(i: np.ndarray, j: np.ndarray, b: int) -> np.ndarray:
            return ((turned[i, spans[b]] - turned[j, spans[b]]) ** 2).sum(axis=1) <= shares[b]

        for start, end in runs(block):
            b = int(subspace[start])
            own = np.arange(start, end)
            rows = own[home[start:end]]
            x = turned[own, spans[b]]
            squares = (x * x).sum(axis=1)
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for at in range(0, len(rows), CHUNK):
                some = rows[at : at + CHUNK]
                y = turned[some, spans[b]]
                # Rounding differs from that of near(), so this is wider.
                within = (y * y).sum(axis=1)[:, None] + squares - 2 * (y @ x.T) <= shares[b] + 1e-5
                i, j = np.nonzero(within)
                i, j = some[i], own[j]
                # Two vectors at home here are compared once.
                kept = (ids[i] != ids[j]) & (~home[j] | (ids[i] < ids[j]))
                if across[start]:
                    kept &= part[i] != part[j]
                i, j = i[kept], j[kept]
                # The same test decides here and in the later blocks.
                here = near(i, j, b)
                i, j = i[here], j[here]
                # Pairs within the share of an earlier block belong there.
                for earlier in range(b):
                    new = ~near(i, j, earlier)
                    i, j = i[new], j[new]
                linked = (units[i] * units[j]).sum(axis=1) >= threshold
                left.append(i[linked])
                right.append(j[linked])
            pair = np.stack([np.concatenate(left), np.concatenate(right)], axis=1)
            if len(pair):
                names, at = np.unique(ids[pair], return_inverse=True)
                at = at.reshape(-1, 2)
                count = np.bincount(at[:, 0], copies[pair[:, 1]], len(names)) + np.bincount(
                    at[:, 1], copies[pair[:, 0]], len(names)
                )
                out[0].append(names)
                out[1].append(names[spanning_links(len(names), at[:, 0], at[:, 1])])
                out[2].append(count.astype(np.int64))
        return pa.table(
            [pa.array(np.concatenate(c) if c else np.empty(0, np.int64), pa.int64()) for c in out],
            ["id", "other", "n_links"],
        )

    return gathered(blocks, blocks.count(), PART_ROWS).applyInArrow(compared, "id long, other long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector with its group of near-duplicates.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of
    ``threshold`` or more), ``component_id`` (the smallest ``vec_id``
    reachable through links, its own without any) and ``kept`` (whether that
    is itself). ``vectors`` has ``vec_id`` and ``embedding``, an array of
    numbers. Vectors that are null, empty, zero or hold a null or a number
    that is not finite have no links, nor do vectors without an id; vectors
    of different length are never linked. Other columns are ignored.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    numbers = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    v = vectors.select("vec_id", numbers.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors are compared once.
    classes = materialize(
        v.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    sizes = sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect())
    links = None
    for size in sizes:
        some = _links(classes.where(F.size("vector") == size), size, threshold)
        links = some if links is None else links.unionByName(some)
    if links is None:
        own = F.col("vec_id")
        return v.select("vec_id", F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), own.isNotNull().alias("kept"))
    links = materialize(links, "links")
    linked = links.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(
        link_components(links.select("id", "other")), "id"
    )
    known = classes.join(linked, "id", "left").withColumnRenamed("vector", "_vector")
    component = F.coalesce("component_id", "id", "vec_id")
    return v.join(known, usable & (F.col("vector") == F.col("_vector")), "left").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
