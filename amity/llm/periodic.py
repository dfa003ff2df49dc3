"""Runs of words that repeat with a period, such as boilerplate pasted in a
loop.

A text is compared with itself shifted by a lag: each word that equals the
one a lag before it lengthens the match on that lag's diagonal, and a
diagonal that ends with a long enough match is a run with that period.

Comparing each word with all its earlier occurrences takes a time that grows
with the square of a text that repeats one word. Only the nearest occurrence
matters, though, once a word is read together with the next ones: within a
run of period ``q``, any ``q`` words or more occur again after exactly ``q``
words and not before. So the diagonals are followed for groups of 1, 2, 4, 8
and more words, each finding the periods up to its size, and groups that
occur once in a text are left out of the larger ones. Few words of ordinary
prose get past groups of four.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words compared at a time, in whole texts.
WORDS_AT_A_TIME = 500_000

MIN_LENGTH = 6
MIN_PERIODS = 4

_RUN = T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")])


class _TextWords(dict):
    """Numbers a text's words; the numbers are shared with no other text."""

    def __init__(self, fresh):
        self.fresh = fresh

    def __missing__(self, word: bytes) -> int:
        number = self[word] = next(self.fresh)
        return number


def _repeated(groups: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the groups that start ``at`` the given places, in order, those that
    occur more than once: their places, numbers from 0 on, and the lag to the
    nearest earlier occurrence (0 for the first)."""
    order = np.argsort(groups, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = groups[order[1:]] == groups[order[:-1]]
    lag = np.zeros(len(order), np.int64)
    later = np.flatnonzero(same)
    lag[order[later]] = at[order[later]] - at[order[later - 1]]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(~same[:-1]) - 1
    often = np.zeros(len(order), bool)
    often[order] = same[:-1] | same[1:]
    return at[often], number[often], lag[often]


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` rows, by start and then period, of all
    maximal runs in a sequence of word numbers.

    A run has at least ``MIN_LENGTH`` words and ``MIN_PERIODS`` times its
    smallest period.
    """
    found = [np.empty((0, 3), np.int64)]
    size = 1
    at, group, lag = _repeated(words, np.arange(len(words)))
    while len(at):
        # The matches on the diagonals of this size's lags, each from its
        # first place to the one where it ends.
        here = np.flatnonzero((lag <= size) & (2 * lag > size))
        place, period = at[here], lag[here]
        new = np.ones(len(here), bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (period[1:] != period[:-1])
        first = np.flatnonzero(new)
        matched = np.diff(np.append(first, len(here)))
        start, period = place[first] - period[first], period[first]
        length = period + size + matched - 1
        long = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
        found.append(np.column_stack([start, length, period])[long])
        # Twice as many words: this group and the one right after it.
        follows = np.searchsorted(at, at + size)
        pair = np.flatnonzero(at[np.minimum(follows, len(at) - 1)] == at + size)
        at, group, lag = _repeated(group[pair] * (group.max() + 1) + group[follows[pair]], at[pair])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _bundles(texts: pa.Array):
    """The texts' words, in lists of texts with a bounded number of words."""
    held, n = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        held.append(words)
        n += len(words)
        if n >= WORDS_AT_A_TIME:
            yield held
            held, n = [], 0
    if held:
        yield held


def _examined(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each text's number of words, its runs, and the text without repeats."""
    fresh = count()
    parts = []
    for words in texts:
        parts.append(np.fromiter(map(_TextWords(fresh).__getitem__, words), np.int64, len(words)))
        parts.append(np.array([next(fresh)]))  # no run crosses two texts
    runs = find_runs(np.concatenate(parts))
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    cuts = np.searchsorted(runs[:, 0], np.append(begins, begins[-1] + sizes[-1] + 1))

    # A word goes if a run holds it after the run's first period.
    change = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    collapsed = []
    for words, begin, a, b in zip(texts, begins.tolist(), cuts, cuts[1:]):
        if a < b:
            words = [words[i] for i in np.flatnonzero(kept[begin : begin + len(words)]).tolist()]
        collapsed.append(b" ".join(words))

    own = runs[:, 0] - np.repeat(begins, np.diff(cuts))
    fields = [pa.array(own), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    rows = pa.StructArray.from_arrays(fields, fields=[pa.field(n, pa.int64(), False) for n in _RUN.names])
    return (
        pa.array(sizes.astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), rows),
        pa.array(collapsed, pa.binary()).cast(pa.string()),
    )


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, runs, collapsed`` in place of its ``text``.

    ``runs`` lists, by start and then period, every longest stretch of words
    that repeats with a smallest period: ``start`` (word number from 0),
    ``length`` and ``period``, in words. A run has six words at least and four
    periods. ``collapsed`` is the text's words joined by single spaces, each
    run cut to its first period. Words are what ASCII white space separates.
    Null and empty texts have no words and no runs; columns of the same names
    as the new ones are replaced.
    """
    new = {"n_words": T.LongType(), "runs": T.ArrayType(_RUN, False), "collapsed": T.StringType()}
    kept = [f for f in docs.schema if f.name not in {*new, text}]

    def examined(batches):
        for batch in batches:
            start = 0
            for texts in _bundles(batch.column(text).cast(pa.binary())):
                rows = batch.slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in kept), *_examined(texts)], [*(f.name for f in kept), *new]
                )

    schema = T.StructType([*kept, *(T.StructField(n, kind) for n, kind in new.items())])
    return docs.select(text, *(f.name for f in kept)).mapInArrow(examined, schema)


def run_summaries(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id, text``): how many runs it
    has, its longest run (the earliest, then the one with the smallest
    period, on a tie; null without runs) and how often that repeats in
    thousandths, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    )
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.s")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.p")).alias("period"),
        F.expr("(1000 * _longest.length) div -_longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
