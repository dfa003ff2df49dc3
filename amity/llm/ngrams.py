"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams are one class and are compared once.
MinHash bands propose pairs of classes. Their MinHash values are then
compared a few at a time; as soon as the probability that the pair still
reaches the threshold, given the matches so far, falls below a tolerance,
the pair is dropped. What remains is verified on the n-gram sets themselves.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from amity.llm.blocks import gathered, paired_blocks, runs, spanning_links
from amity.operators.components import link_components
from amity.session import materialize

BANDS, ROWS_PER_BAND = 20, 4
HASHES = BANDS * ROWS_PER_BAND
# Values compared before each look at a pair's chances.
STEP = 16
PART_ROWS = 512
_words = re.compile(r"\w+").findall
_odd = np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sequence(text: str | None, n: int) -> np.ndarray:
    """Hashes of a text's runs of ``n`` words, in order. A text with fewer
    words has one run, of all its words; one without words has none."""
    words = _words((text or "").lower())
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if not len(h):
        return h
    n = min(n, len(h))
    grams = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(grams)]
    return grams ^ (grams >> np.uint64(29))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``n`` words."""
    return np.unique(ngram_sequence(text, n))


def minhash(grams: np.ndarray) -> np.ndarray:
    """The ``HASHES`` MinHash values (``uint32``) of a non-empty set."""
    low = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 1024):
        np.minimum(low, np.multiply.outer(grams[start : start + 1024], _odd).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` MinHash values that leave a
    pair a chance above ``tolerance`` of reaching ``threshold``.

    With every similarity equally likely beforehand, the chance after m
    matches of n is that of at most m successes in n + 1 trials.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    def signed(batches):
        for batch in batches:
            out = []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                if len(grams):
                    whole = grams.tobytes()
                    out.append((xxh64_intdigest(whole, 1) - 2**63, xxh64_intdigest(whole, 2) - 2**63, minhash(grams).tobytes()))
                else:
                    out.append((None, None, None))
            a, b, s = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.binary())],
                ["doc_id", "set1", "set2", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        signed, "doc_id long, set1 long, set2 long, signature binary"
    )


def _likely_partners(classes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``block, id, partners``: pairs that their MinHash values leave likely,
    each under one of the two. The other has a row there too, maybe without
    partners."""
    width = 4 * ROWS_PER_BAND
    bucket = F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width)))
    # Most buckets hold one class; signatures follow only to the others.
    bands = classes.select(
        "id", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    ).select("id", "band", bucket.alias("bucket"))
    blocks = materialize(
        paired_blocks(bands, "bucket", "id", PART_ROWS).join(classes.select("id", "signature"), "id"), "bands"
    )
    least = {k: least_matches(k, threshold, tolerance) for k in range(STEP, HASHES + 1, STEP)}

    def pruned(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, block, part, band = (table.column(c).to_numpy() for c in ("id", "block", "part", "band"))
        across = table.column("across").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        found = ([], [], [])
        for start, end in runs(block):
            i, j = np.triu_indices(end - start, 1)
            i, j = i + start, j + start
            if across[start]:
                apart = part[i] != part[j]
                i, j = i[apart], j[apart]
            matches = np.zeros(len(i), np.int64)
            for k, needed in least.items():
                matches += (values[i, k - STEP : k] == values[j, k - STEP : k]).sum(axis=1)
                likely = matches >= needed
                i, j, matches = i[likely], j[likely], matches[likely]
            # A pair that shares several bands is kept in the first of them.
            same = (values[i] == values[j]).reshape(-1, BANDS, ROWS_PER_BAND).all(axis=2).argmax(axis=1)
            first = same == band[i]
            i, j = i[first], j[first]
            order = np.argsort(i, kind="stable")
            i, j = i[order], j[order]
            for a, b in runs(i):
                found[0].append(block[start])
                found[1].append(ids[i[a]])
                found[2].append(ids[j[a:b]])
            for k in np.setdiff1d(j, i):
                found[0].append(block[start])
                found[1].append(ids[k])
                found[2].append(ids[:0])
        return pa.table(
            [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.list_(pa.int64()))],
            ["block", "id", "partners"],
        )

    return gathered(blocks, blocks.count()).applyInArrow(pruned, "block long, id long, partners array<long>")


def _verified(docs: DataFrame, classes: DataFrame, likely: DataFrame, n: int, threshold: float) -> DataFrame:
    """``id, other, n_links``: for each block, how many documents a class is
    linked with there, and the smallest class it is connected with."""
    members = likely.select("block", "id").distinct()

    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_set(t.as_py(), n).tobytes() for t in texts], pa.binary())

    needed = classes.select("id", "copies").join(members.select("id").distinct(), "id")
    sets = (
        docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        .join(needed, "id")
        .select("id", "copies", F.arrow_udf(grams, "binary")("text").alias("grams"))
    )
    shipped = materialize(members.join(sets, "id").select("block", "id", "copies", "grams"), "ngrams")

    def checked(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        out = ([], [], [])
        known = {}
        for b, i, c, g in zip(*(sets.column(x).to_pylist() for x in ("block", "id", "copies", "grams"))):
            known[b, i] = (np.frombuffer(g, np.uint64), c)
        pairs = pairs.sort_by("block")
        block = pairs.column("block").to_numpy()
        ids, partners = pairs.column("id").to_pylist(), pairs.column("partners").to_pylist()
        for start, end in runs(block):
            b, links = int(block[start]), []
            for i, others in zip(ids[start:end], partners[start:end]):
                one, _ = known[b, i]
                for j in others:
                    two, _ = known[b, j]
                    if min(len(one), len(two)) < threshold * max(len(one), len(two)):
                        continue
                    shared = len(one) + len(two) - len(np.union1d(one, two))
                    if shared >= threshold * (len(one) + len(two) - shared):
                        links.append((i, j))
            if links:
                pair = np.array(links)
                names, at = np.unique(pair, return_inverse=True)
                at = at.reshape(-1, 2)
                copies = np.array([known[b, int(x)][1] for x in names])
                count = np.bincount(at[:, 0], copies[at[:, 1]], len(names)) + np.bincount(
                    at[:, 1], copies[at[:, 0]], len(names)
                )
                out[0].extend(names.tolist())
                out[1].extend(names[spanning_links(len(names), at[:, 0], at[:, 1])].tolist())
                out[2].extend(count.astype(int).tolist())
        return pa.table([pa.array(c, pa.int64()) for c in out], ["id", "other", "n_links"])

    count = shipped.count()
    return (
        gathered(likely, count, 2000)
        .cogroup(gathered(shipped, count, 2000))
        .applyInArrow(checked, "id long, other long, n_links long")
    )


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` reachable
    through links, its own without any) and ``n_links`` (documents linked
    directly). Two documents are linked when the Jaccard similarity of their
    sets of ``n`` consecutive words is ``threshold`` or more. Documents
    without words, or without an id, have no links. ``docs`` has ``doc_id,
    text``; other columns are ignored.
    """
    signed = materialize(_signatures(docs, n), "signatures")
    classes = materialize(
        signed.where(F.col("set1").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("set1", "set2")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")),
        "classes",
    )
    likely = materialize(_likely_partners(classes, threshold, tolerance), "partners")
    links = materialize(_verified(docs, classes, likely, n, threshold), "links")
    groups = link_components(links.select("id", "other"))
    linked = links.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, "id")
    known = classes.select("set1", "set2", "id", "copies").join(linked, "id", "left")
    return signed.select("doc_id", "set1", "set2").join(known, ["set1", "set2"], "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNull() | F.col("id").isNull(), 0)
        .otherwise(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .cast("long")
        .alias("n_links"),
    )
