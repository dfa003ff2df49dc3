"""Passages that repeat across documents, exactly or nearly.

A document is a sequence of overlapping word n-grams. For one hash function,
every passage is represented by its n-gram with the smallest value, and all
passages that a given n-gram represents lie between the nearest smaller
values to its left and right: a compact window. The windows are the nodes of
the sequence's Cartesian tree. Only windows that can hold a passage of the
wanted length matter; they are a few per cent of all n-grams.

A phrase that many texts use is enough for two documents to have a smallest
n-gram in common, so one hash function says little. The windows of two
functions are therefore joined where their intervals overlap in a passage,
and only passages that agree under both are compared, for several pairs of
functions. Two passages with a similarity of 0.8 agree under one function
with that chance, and under some pair with a chance of 0.92; equal ones always
do, and longer ones in more than one place. The stretches that joined windows
have in common are verified on the n-grams themselves. Windows with equal
surroundings count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.blocks import gathered, paired_blocks, runs
from amity.llm.ngrams import ngram_sequence
from amity.llm.tables import sent_if_small
from amity.session import materialize

HASHES = 4
# The functions under which a passage must agree, two at a time.
JOINED = [(k, (k + 1) % HASHES) for k in range(HASHES)]
N = 5
_odd = np.random.default_rng(9).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
# N-grams looked at together; their place takes the low bits of a value.
PLACE_BITS = 24
PART_ROWS = 2048


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: n - width + 1], from_left[width - 1 : n])


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the smallest value, and first and last place, of each
    compact window that holds ``width`` places or more."""
    if len(values) < width:
        none = np.empty(0, np.int64)
        return none, none, none
    place = np.uint64((1 << PLACE_BITS) - 1)
    marked = (values & ~place) | np.arange(len(values), dtype=np.uint64)
    least = sliding_minima(marked, width)
    centre = (least[np.concatenate([[True], least[1:] != least[:-1]])] & place).astype(np.int64)
    # A smaller value next to a window has a window of its own that holds
    # this one, so the tree's other nodes are not needed.
    first, last, open_ = np.zeros(len(centre), np.int64), np.full(len(centre), len(values) - 1), []
    at, value = centre.tolist(), marked[centre].tolist()
    for k, v in enumerate(value):
        while open_ and value[open_[-1]] > v:
            last[open_.pop()] = at[k] - 1
        first[k] = at[open_[-1]] + 1 if open_ else 0
        open_.append(k)
    return centre, first, last


def joined_windows(
    one: tuple[np.ndarray, np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray, np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The windows of two hash functions that hold a passage of ``width``
    places in common, with the smallest values of both: which of ``one`` and
    which of ``two``, in order.

    Windows are ``compact_windows``. Each represents the passages that start
    in an interval, and the intervals of either function follow one another.
    """
    starts = lambda w: np.maximum(np.maximum(w[1], w[0] - width + 1), 0)
    ends = lambda w: np.minimum(w[0], w[2] - width + 1)
    # At the start of an interval of one function, some interval of the other
    # holds the same passage.
    place = np.unique(np.concatenate([starts(one), starts(two)]))
    which = [np.searchsorted(starts(w), place, side="right") - 1 for w in (one, two)]
    held = (place <= ends(one)[which[0]]) & (place <= ends(two)[which[1]])
    return which[0][held], which[1][held]


class StretchHashes:
    """Hashes of stretches of a sequence, equal wherever their n-grams are."""

    _factor = np.uint64(0x9E3779B97F4A7C15)
    _inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

    def __init__(self, grams: np.ndarray):
        powers = lambda of: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(grams), of)]))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers(self._factor)[:-1])])
        self._back = powers(self._inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch from ``start`` up to ``end``, exclusive."""
        return (self._sums[end] - self._sums[start]) * self._back[start]


def telling_places(centre: np.ndarray, value: np.ndarray, hashes: StretchHashes, least: int) -> np.ndarray:
    """Which windows to keep where the same few words are said over and over.

    All places inside such a stretch look alike. Its first and last one, and
    one in every ``least`` places between, find the same passages.
    """
    kept = np.ones(len(centre), bool)
    if len(centre) > 2:
        same, step = value[1:] == value[:-1], hashes.of(centre[:-1], centre[1:])
        inside = same[1:] & same[:-1] & (step[1:] == step[:-1]) & (np.diff(centre, 2) == 0)
        kept[1:-1] = ~inside | (centre[1:-1] // least != centre[:-2] // least)
    return kept


def common_stretches(one: np.ndarray, two: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Stretches of ``one`` that are similar to a stretch of ``two``, longest
    first and apart from each other: first and last place in both.

    Both have ``least`` places or more and a Jaccard similarity of
    ``similarity`` or more. The sequences are aligned: a shared passage lies
    at about the same places in both. Negative numbers equal nothing.
    """
    places = np.arange(len(one))
    partner, away = places, np.where((one == two) & (one >= 0), 0, len(one))
    rest = np.flatnonzero((away > 0) & (one >= 0) & np.isin(one, two))
    if len(rest):
        apart = np.where(one[rest, None] == two, np.abs(rest[:, None] - places), len(one))
        partner = places.copy()
        partner[rest] = apart.argmin(axis=1)
        away[rest] = apart.min(axis=1)
    # Equally long stretches of this similarity share this part of each.
    part = 2 * similarity / (1 + similarity)
    found, tried, wander = [], set(), len(one) - 1
    free = np.ones(len(one), bool)
    while True:
        # An n-gram that recurs outside the passage is a misleading partner.
        # Such partners drop out as fewer places of wandering are allowed.
        shared = away <= wander
        # Another stretch lies wholly outside those found.
        if np.count_nonzero(shared & free) < part * least:
            return found
        gain = np.concatenate([[0.0], np.cumsum(shared - part)])
        best_after = np.maximum.accumulate(gain[::-1])
        ends = len(gain) - 1 - np.searchsorted(best_after, gain - 1e-9)
        last = np.maximum.accumulate(np.where(shared, places, -1))
        starts = np.flatnonzero(shared)
        stops = last[np.maximum(ends[starts] - 1, 0)]
        long = np.flatnonzero((stops - starts + 1 >= least) & free[starts] & free[stops])
        if not len(long) and not found:
            return found  # fewer partners make no longer stretch
        for k in long[np.argsort((starts - stops)[long], kind="stable")]:
            a, b = int(starts[k]), int(stops[k])
            if not free[a : b + 1].all():
                continue
            there = partner[a : b + 1][shared[a : b + 1]]
            c, d = int(there.min()), int(there.max())
            if d - c + 1 < least or (a, b, c, d) in tried:
                continue
            tried.add((a, b, c, d))
            x, y = set(one[a : b + 1].tolist()), set(two[c : d + 1].tolist())
            common = len(x & y)
            if common >= similarity * (len(x) + len(y) - common):
                found.append((a, b, c, d))
                free[a : b + 1] = False
                if np.count_nonzero(shared & free) < part * least:
                    return found
        if not wander:
            return found
        wander //= 2


def stretches_in_group(
    grams: np.ndarray, low: np.ndarray, high: np.ndarray, part: np.ndarray | None, least: int, similarity: float
) -> list[tuple[int, int, int, int]]:
    """``row, first, last, first_id`` of the stretches that rows of ``grams``
    share with a row of another document.

    Rows are aligned and numbered from 0, with -1 where a document ends.
    ``low`` and ``high`` are the smallest and largest id of the documents with
    a row. With ``part``, only rows of different parts are compared. Pairs are
    left out only if all they can share is known from another pair.
    """
    n, size = grams.shape
    found: list[list[list[int]]] = [[] for _ in range(n)]
    # The longest known stretch of each row.
    start, end, first = np.full(n, size), np.full(n, -1), np.full(n, np.iinfo(np.int64).max)
    needed = 2 * similarity / (1 + similarity) * least
    present = np.zeros(int(grams.max()) + 2, bool)
    lowest, highest = np.full(len(present), size), np.full(len(present), -1)
    order = np.argsort(low, kind="stable")

    def add(row: int, a: int, b: int, of: int) -> None:
        apart = []
        for f in found[row]:
            if f[0] <= b + 1 and a <= f[1] + 1:
                a, b, of = min(a, f[0]), max(b, f[1]), min(of, f[2])
            else:
                apart.append(f)
        found[row] = [*apart, [a, b, of]]
        start[row], end[row], first[row] = max(found[row], key=lambda f: f[1] - f[0])

    def known(rows: np.ndarray, left: np.ndarray, right: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Whether all places from ``left`` to ``right`` lie in a stretch
        known from a document as early as ``of``."""
        return (start[rows] <= left) & (right <= end[rows]) & (first[rows] <= of)

    def span(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shared.argmax(axis=1), size - 1 - shared[:, ::-1].argmax(axis=1)

    # Places that any other row shares; a row is done when all are known.
    once = np.unique(np.stack([np.repeat(np.arange(n), size), grams.ravel()], axis=1), axis=0)[:, 1] if n > 2 else None
    often = np.bincount(once[once >= 0], minlength=len(present)) > 1 if n > 2 else None
    anywhere = span(often[grams] & (grams >= 0)) if n > 2 else None
    done = np.zeros(n, bool)
    for at, i in enumerate(order[:-1]):
        others = order[at + 1 :]
        if n > 2 and done[i]:
            others = others[~done[others]]
        if part is not None:
            others = others[part[others] != part[i]]
        # Repetitions within one document do not count.
        others = others[(low[others] != low[i]) | (high[others] != high[i]) | (low[i] != high[i])]
        if not len(others):
            continue
        present[grams[i]] = True
        present[-1] = False
        shared = present[grams[others]]
        present[grams[i]] = False
        enough = np.count_nonzero(shared, axis=1) >= needed
        others, shared = others[enough], shared[enough]
        if not len(others):
            continue
        # The same span in row i: where it has the n-grams of each other row.
        own = np.flatnonzero(grams[i] >= 0)
        lowest[grams[i, own[::-1]]], highest[grams[i, own]] = own[::-1], own
        left, right = lowest[grams[others]].min(axis=1), highest[grams[others]].max(axis=1)
        lowest[grams[i, own]], highest[grams[i, own]] = size, -1
        there_left, there_right = span(shared)
        of = np.minimum(low[others], low[i])
        new = ~(known(others, there_left, there_right, of) & known(i, left, right, of))
        new &= (right - left + 1 >= least) & (there_right - there_left + 1 >= least)
        for j, a, b, c, d, f in zip(*(x[new].tolist() for x in (others, left, right, there_left, there_right, of))):
            # Row i may have learned more from the pairs before.
            if known(i, a, b, f) and known(j, c, d, f):
                continue
            for a, b, c, d in common_stretches(grams[i], grams[j], least, similarity):
                add(i, a, b, f)
                add(j, c, d, f)
        if n > 2:
            seen = np.append(others, i)
            done[seen] = known(seen, anywhere[0][seen], anywhere[1][seen], low[order[0]])
    return [(row, *f) for row, some in enumerate(found) for f in some]


def _windows(docs: DataFrame, width: int, reach: int) -> DataFrame:
    """``value, id, centre, after, content`` for every two joined windows: a
    hash of their smallest n-grams and where the first one is, how many places
    follow within ``reach``, and a hash of all n-grams within ``reach``. A document with copies has one more
    row without ``value``, with its last place as ``centre``."""
    names = ["value", "id", "centre", "after", "content"]

    def cut(batches):
        step = (1 << PLACE_BITS) - width
        for batch in batches:
            for doc_id, copies, text in zip(*(batch.column(c) for c in ("id", "copies", "text"))):
                grams = ngram_sequence(text.as_py(), N)
                if len(grams) < width:
                    continue
                hashes, out = StretchHashes(grams), []
                for start in range(0, max(1, len(grams) - width + 1), step):
                    stop = start + step + width - 1
                    found = [compact_windows(grams[start:stop] * odd, width) for odd in _odd]
                    for i, j in JOINED:
                        one, two = joined_windows(found[i], found[j], width)
                        c, other = found[i][0][one] + start, found[j][0][two] + start
                        both = (grams[c] ^ np.uint64(i)) * _odd[i] + grams[other]
                        kept = telling_places(c, both, hashes, width)
                        out.append((both[kept].view(np.int64), c[kept]))
                value, c = (np.concatenate(x) for x in zip(*out))
                before, after = np.minimum(c, reach), np.minimum(len(grams) - 1 - c, reach)
                content = hashes.of(c - before, c + after + 1) + before.astype(np.uint64) * _odd[0]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(value),
                        pa.array(np.full(len(c), doc_id.as_py())),
                        pa.array(c.astype(np.int32)),
                        pa.array(after.astype(np.int32)),
                        pa.array(content.view(np.int64)),
                    ],
                    names,
                )
                if copies.as_py() > 1:
                    whole = (None, pa.int64()), (doc_id.as_py(), pa.int64()), (len(grams) - 1, pa.int32()), (0, pa.int32()), (0, pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in whole], names)

    return docs.mapInArrow(cut, "value long, id long, centre int, after int, content long")


def _slices(docs: DataFrame, wanted: DataFrame, reach: int) -> DataFrame:
    """``id, centre, grams``: the n-grams up to ``reach`` places around each
    wanted place, hashed to 32 bits."""
    listed = wanted.groupBy("id").agg(F.collect_set("centre").alias("centres"))

    def sliced(batches):
        for batch in batches:
            for doc_id, text, centres in zip(*(batch.column(c) for c in ("id", "text", "centres"))):
                grams, places = (ngram_sequence(text.as_py(), N) >> np.uint64(32)).astype(np.uint32), centres.as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id.as_py()] * len(places), pa.int64()),
                        pa.array(places, pa.int32()),
                        pa.array([grams[max(0, c - reach) : c + reach + 1].tobytes() for c in places], pa.binary()),
                    ],
                    ["id", "centre", "grams"],
                )

    return docs.join(listed, "id").select("id", "text", "centres").mapInArrow(
        sliced, "id long, centre int, grams binary"
    )


def _hits(windows: DataFrame, least: int) -> DataFrame:
    """The windows whose ``value`` a window of another document has. Where
    several values close together are shared by the same documents at the same
    distances, one of them stands for all."""
    ends = windows.groupBy("value").agg(
        F.min(F.struct("id", "centre")).alias("to"), F.max("id").alias("_most")
    )
    shared = materialize(ends.where("_most > to.id").select("value", "to"), "shared")
    sides = F.bit_xor(F.xxhash64("id", F.col("centre") - F.col("to.centre")))
    alike = (
        windows.join(sent_if_small(shared), "value")
        .groupBy("value", "to")
        .agg(sides.alias("sides"), F.count(F.lit(1)).alias("n"))
        .groupBy("to.id", F.floor(F.col("to.centre") / least), "sides", "n")
        .agg(F.min("value").alias("value"))
    )
    return windows.join(sent_if_small(materialize(alike.select("value"), "values")), "value")


def _stretches(single: DataFrame, classes: DataFrame, least: int, reach: int, similarity: float) -> DataFrame:
    """``value, content, start, end, first_id``: what windows with the same
    smallest n-gram share, in places from that n-gram."""
    blocks = materialize(paired_blocks(classes, "value", "content", PART_ROWS), "blocks")
    slices = _slices(single, blocks.select("id", "centre").distinct(), reach)
    shipped = materialize(blocks.join(slices, ["id", "centre"]), "slices")

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        value, content, low, high, centre, block, part, across = (
            table.column(c).to_numpy() for c in ("value", "content", "id", "most", "centre", "block", "part", "across")
        )
        texts, out = table.column("grams").to_pylist(), []
        for start, end in runs(block):
            parts = [np.frombuffer(g, np.uint32) for g in texts[start:end]]
            numbers = np.unique(np.concatenate(parts), return_inverse=True)[1]
            grams, at = np.full((end - start, 2 * reach + 1), -1), 0
            for row, (p, c) in enumerate(zip(parts, centre[start:end])):
                left = reach - min(int(c), reach)
                grams[row, left : left + len(p)] = numbers[at : at + len(p)]
                at += len(p)
            own = slice(start, end)
            for row, a, b, first in stretches_in_group(
                grams, low[own], high[own], part[own] if across[start] else None, least, similarity
            ):
                out.append((value[start + row], content[start + row], a - reach, b - reach, first))
        columns = zip(*out) if out else [()] * 5
        types = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["value", "content", "start", "end", "first_id"])

    return gathered(shipped, shipped.count(), 2 * PART_ROWS).applyInArrow(
        compared, "value long, content long, start int, end int, first_id long"
    )


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage that another document repeats.

    Returns ``doc_id``, ``start`` and ``end`` (words, from 0, end exclusive)
    and ``first_id``, the smallest id of a document found to share it.
    Passages have ``least_words`` words or more, and their sets of five
    consecutive words a Jaccard similarity of ``similarity`` or more. Copies
    of a document repeat it whole. Overlapping passages of a document are
    one. Documents without an id, and shorter ones, have no rows. ``docs``
    has ``doc_id, text``; other columns are ignored.
    """
    least = least_words - N + 1
    keyed = materialize(
        docs.where("doc_id is not null and text is not null").select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("h1"), F.crc32("text").alias("h2")
        ),
        "texts",
    )
    # Equal texts are looked at once.
    texts = keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"))
    single = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        sent_if_small(materialize(texts.select("id", "copies"), "copies")), "id"
    )
    # Passages reaching further are found from several places and merged.
    reach = 2 * least
    windows = materialize(_windows(single, least, reach), "windows")
    hits = materialize(_hits(windows.where("value is not null"), least), "hits")
    # Windows with equal surroundings are compared once, and share them whole.
    classes = materialize(
        hits.groupBy("value", "content")
        .agg(F.min(F.struct("id", "centre", "after")).alias("first"), F.max("id").alias("most"))
        .select("value", "content", "first.*", "most"),
        "classes",
    )
    equal = classes.where("most > id").select(
        "value", "content", (-F.least("centre", F.lit(reach))).alias("start"), F.col("after").alias("end"), F.col("id").alias("first_id")
    )
    similar = materialize(_stretches(single, classes, least, reach, similarity), "stretches")
    found = hits.join(equal.unionByName(similar), ["value", "content"]).select(
        "id", (F.col("centre") + F.col("start")).alias("start"), (F.col("centre") + F.col("end") + N).alias("end"), "first_id"
    )
    whole = windows.where("value is null").select(
        "id", F.lit(0).alias("start"), (F.col("centre") + N).alias("end"), F.col("id").alias("first_id")
    )
    every = found.unionByName(whole).groupBy("id", "start", "end").agg(F.min("first_id").alias("first_id"))
    order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        every.withColumn("new", F.when(before >= F.col("start"), 0).otherwise(1))
        .withColumn("passage", F.sum("new").over(order))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
    )
    members = keyed.join(texts.select("h1", "h2", "id"), ["h1", "h2"]).select("doc_id", "id").distinct()
    return members.join(merged, "id").select("doc_id", "start", "end", "first_id")
