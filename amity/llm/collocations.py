"""Phrases of up to four words that occur more often than their parts suggest.

Counting and scoring work on sorted streams of phrase counts, the way n-gram
models too large for memory are estimated. Each task numbers the phrases of a
stretch of text and writes one row per distinct phrase, so a very frequent
phrase costs one row per stretch. The summed counts are then read in two
orders: by the phrase's beginning, which brings every phrase next to its
first words and to the phrases that continue it, and by its end, which does
the same for its last words and for the phrases that lead into it. The
streams are merged in lockstep; no table of counts is held in memory.

Words and pairs are counted first. Longer phrases can be frequent only where
all their pairs are, so a second reading counts them only there. Tasks learn
the frequent pairs from a table of flags whose size is fixed: pairs that
share a flag with a frequent one cause rows that are dropped later, and none
is missed.
"""

from __future__ import annotations

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.ordering import top_k_per_group
from amity.session import materialize

MAX_WORDS = 4

# Words counted at a time; more at a time means fewer rows to shuffle.
WORDS_AT_A_TIME = 500_000

# Text turned into words at a time, in bytes.
BYTES_AT_A_TIME = 1 << 20

# Phrases written at a time.
ROWS_AT_A_TIME = 20_000

# The table of flags has two to this power of them (8 MB).
FLAG_BITS = 26

# Marks the end of a piece of text. The byte occurs in no UTF-8 text.
END = b"\xff"

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_ENDS = bytes.maketrans(_PIECE_ENDS, END * len(_PIECE_ENDS))

_COUNTED = "lang string, phrase string, n_words int, n bigint"


class _Numbers(dict):
    """Numbers the words of one language as they come, in a list that the
    languages share; 0 is the end of a piece."""

    def __init__(self, lang: str, words: list[bytes], langs: list[str]):
        super().__init__({END: 0})
        self.lang, self.words, self.langs = lang, words, langs

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        return number


class _Stretch:
    """Words collected until there are enough of them to count."""

    def __init__(self, known: list[tuple[str, bytes]] = ()):
        self.words, self.langs, self._of = [END], [""], {}
        # Phrases that end within the first places were counted before.
        self.known = len(known)
        self.parts = [np.array([self.numbers(lang)[word] for lang, word in known], np.int32)]
        self.size = self.known

    def numbers(self, lang: str) -> _Numbers:
        if lang not in self._of:
            self._of[lang] = _Numbers(lang, self.words, self.langs)
        return self._of[lang]

    def add(self, lang: str, text: bytes) -> None:
        words = text.lower().translate(_TO_ENDS).replace(END, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.numbers(lang).__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def tail(self) -> list[tuple[str, bytes]]:
        """The last words, which may begin phrases that go on."""
        self.parts = [np.concatenate(self.parts)]
        return [(self.langs[i], self.words[i]) for i in self.parts[0][1 - MAX_WORDS :]]


def _stretches(batches):
    """All texts, a bounded number of words at a time."""
    now = _Stretch()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text, start = text.as_py(), 0
            while start < len(text):
                # A slice ends before a space, or else takes all that is left.
                stop = text.find(b" ", start + BYTES_AT_A_TIME)
                stop = stop if stop >= 0 else len(text)
                now.add(lang, text[start:stop])
                start = stop
                if now.size >= WORDS_AT_A_TIME:
                    tail = now.tail()
                    yield now
                    now = _Stretch(tail)
            now.add(lang, END)
    yield now


def _flag_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place among the flags of each pair of words, given by checksums."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - FLAG_BITS)).astype(np.int64)


def _checksum(lang: str, word: bytes) -> int:
    return crc32(word, crc32(lang.encode()))


def _phrases(batches, lengths: range, flags=None):
    """Rows of distinct phrases of the given ``lengths`` and their counts.
    With ``flags``, only phrases are counted whose pairs all have one."""
    for stretch in _stretches(batches):
        ids = np.concatenate(stretch.parts)
        size = len(stretch.words)
        # joined: places whose word follows on another one of its piece.
        joined = np.zeros(len(ids) + 1, bool)
        joined[1:-1] = (ids[1:] > 0) & (ids[:-1] > 0)
        if flags is not None:
            sums = np.fromiter(map(_checksum, stretch.langs, stretch.words), np.int64, size)
            at = np.flatnonzero(joined)
            place = _flag_places(sums[ids[at - 1]], sums[ids[at]])
            joined[at] = (flags.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
        words, langs = pa.array(stretch.words, pa.binary()), pa.array(stretch.langs)
        del stretch.parts
        # ends: where phrases of the present length end; which: the number of
        # the distinct phrase that ends there; last: where each of these
        # occurs for the first time.
        ends = np.flatnonzero(ids)
        which = ids[ends]
        for n_words in range(1, lengths.stop):
            if n_words > 1:
                more = joined[ends + 1]
                ends = ends[more] + 1
                which = which[more] * size + ids[ends]
            _, last, which = np.unique(which, return_index=True, return_inverse=True)
            if n_words not in lengths:
                continue
            last = ends[last]
            counts = np.bincount(which[ends >= stretch.known], minlength=len(last))
            used = np.flatnonzero(counts)
            for start in range(0, len(used), ROWS_AT_A_TIME):
                some = used[start : start + ROWS_AT_A_TIME]
                parts = [words.take(pa.array(ids[last[some] - back])) for back in reversed(range(n_words))]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(ids[last[some]])),
                        phrase.cast(pa.string()),
                        pa.array(np.full(len(some), n_words, np.int32)),
                        pa.array(counts[some].astype(np.int64)),
                    ],
                    ["lang", "phrase", "n_words", "n"],
                )


def _pair_flags(pairs: DataFrame) -> np.ndarray:
    """The flags of all ``pairs`` (``lang, phrase``), gathered as bytes."""

    def places(batches):
        for b in batches:
            both = [p.encode().split(b" ") for p in b.column("phrase").to_pylist()]
            langs = b.column("lang").to_pylist()
            sums = [np.array([_checksum(l, p[i]) for l, p in zip(langs, both)], np.int64) for i in (0, 1)]
            place = _flag_places(*sums)
            yield pa.RecordBatch.from_arrays([pa.array(place >> 5), pa.array(1 << (place & 31))], ["at", "bits"])

    words = pairs.mapInArrow(places, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    flags = np.zeros(1 << (FLAG_BITS - 5), np.uint32)
    found = words.toArrow()  # one row per 32 flags at most
    flags[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return flags.astype("<u4").view(np.uint8)


def phrase_counts(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """``lang, phrase, n_words, n``: how often each phrase of one to four
    words occurs in the texts of each language, overlaps included. Phrases of
    several words have a row if they occur ``min_count`` times or more.

    ``docs`` has the columns ``lang`` and ``text``. A to Z count as a to z.
    Phrases lie within pieces, which end at ``. , ; : ! ?`` and line breaks;
    words are what spaces and tabs separate. A null language is ``und`` and a
    null text has no words.
    """
    texts = docs.where(F.length("text") > 0).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def summed(lengths: range, flags=None) -> DataFrame:
        rows = texts.mapInArrow(partial(_phrases, lengths=lengths, flags=flags), _COUNTED)
        sums = rows.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
        return materialize(sums.where((F.col("n_words") == 1) | (F.col("n") >= min_count)), "phrases")

    short = summed(range(1, 3))
    flags = docs.sparkSession.sparkContext.broadcast(_pair_flags(short.where("n_words = 2")))
    return short.unionByName(summed(range(3, MAX_WORDS + 1), flags))


def collocations(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by score:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs (``min_count`` at least), ``n`` the
    number of words in the language. Cut in two, a phrase has parts that
    occur ``l`` and ``r`` times and the score ``floor(2000000 a / (l + r))``,
    which is 1,000,000 where neither part occurs without the other. The cut
    with the lowest score counts, the earliest on a tie. A phrase is left out
    if a longer one that contains it occurs at least ``absorbed_percent``
    percent as often. Ranks follow the score, then ``a``, then the phrase in
    byte order. Without documents or frequent phrases there are no rows.
    """
    counts = phrase_counts(docs, min_count)
    totals = counts.where("n_words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    # Every part of a frequent phrase is as frequent, so it is in here.
    frequent = counts.where(F.col("n") >= min_count)
    wide = lambda c: F.col(c).cast("decimal(20,0)")

    cuts = frequent.where("n_words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "n_words",
        F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"),
    ).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("rest"),
    )

    def merged(rows: DataFrame, part: str, count: str) -> DataFrame:
        """``rows`` in the order of ``part``, merged with the counts."""
        counted = frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        return rows.join(counted.hint("merge"), ["lang", part])

    scored = merged(merged(cuts, "first", "l"), "rest", "r").withColumn(
        "score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    # A longer phrase that takes this one's place lies within one word of it
    # or contains such a phrase, which is at least as frequent.
    longer = (
        cuts.where("k = n_words - 1").select("lang", F.col("first").alias("phrase"), "a")
        .unionByName(cuts.where("k = 1").select("lang", F.col("rest").alias("phrase"), "a"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    )
    kept = (
        lowest.join(longer.hint("merge"), ["lang", "phrase"], "left")
        .where(F.col("_longer").isNull() | (100 * wide("_longer") < absorbed_percent * wide("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(kept, "lang", order, top, spread_by="phrase")
    # One row per language on both sides of the lookup's key.
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
