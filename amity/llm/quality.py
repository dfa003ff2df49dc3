"""Quality scores from supervised subword vectors.

Every word has a vector, and so has every run of three characters in it, all
found by hashing. A document is the average of the vectors of its words and
their character runs; a softmax over two classes turns the average into a
probability. The vectors and the softmax are learned together by stochastic
gradient descent.

Averaging and the last layer are both linear. Once fitted, each hashed vector
therefore shrinks to a single number, its pull towards the good class, and
scoring a document is an average of these numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.examples import labelled_features

BUCKETS = 1 << 17
# Words whose pull a task remembers before it starts again from none.
REMEMBERED_WORDS = 300_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, one after another, and where each
    word's features start: all runs of three characters of ``<word>``, as
    many as the word has characters, and the whole word."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 2)
    starts = ends - sizes - 2
    m1, m2, m3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    mixed = np.empty(len(codes), np.uint64)
    mixed[:-2] = (codes[:-2] * m1 + codes[1:-1] * m2 + codes[2:] * m3) * m1
    # The last two places of a word start no run; the first of them takes
    # the whole word's feature, the other none.
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(starts, sizes + 2).astype(np.uint64)
    whole = np.add.reduceat((codes + m3) * (place * m2 + m1) * (codes ^ m2), starts) * m2
    mixed[ends - 2] = whole
    kept = np.ones(len(codes), bool)
    kept[ends - 1] = False
    return (mixed[kept] >> np.uint64(40)) % np.uint64(BUCKETS), starts - np.arange(len(words))


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of a whole text and how often each occurs."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found, times = np.unique(word_features(words)[0].astype(np.int64), return_counts=True)
    return found, times


@dataclass
class Pulls:
    """What a fitted model comes down to: each feature's pull towards the
    good class, and an intercept."""

    by_feature: np.ndarray
    intercept: float


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    size: int = 8,
    passes: int = 6,
    rate: float = 4.0,
    seed: int = 1,
) -> Pulls:
    """Learn the vectors from ``examples`` (features, times, label 0 or 1).

    ``size`` is the vectors' length; the learning rate falls from ``rate`` to
    zero over ``passes``. Without examples every score is one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    classes, offset = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    rows = [(f, (n / n.sum()).astype(np.float32), y) for f, n, y in examples if len(f)]
    step, steps = 0, max(1, passes * len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            f, share, y = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[f]
            logits = classes @ mean + offset
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[y] -= 1
            pull = error @ classes
            classes -= 0.1 * now * np.outer(error, mean)
            offset -= 0.1 * now * 0.1 * error
            vectors[f] -= now * share[:, None] * pull
    return Pulls(vectors @ (classes[1] - classes[0]), float(offset[1] - offset[0]))


def train(
    docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", max_examples: int = 6000
) -> Pulls:
    """Fit on up to ``max_examples`` labelled documents that are not held
    out. ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and
    ``label``."""

    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.stack(text_features(t)).astype(np.int32).tobytes() for t in texts.to_pylist()], pa.binary()
        )

    rows = labelled_features(
        docs, labels, label, F.arrow_udf(counted, "binary")(F.col("text")), held_out, max_examples
    )
    return fit([(*np.frombuffer(f, np.int32).reshape(2, -1), y) for f, y in rows])


def score(spark: SparkSession, text: Column, pulls: Pulls) -> Column:
    """Probability (double) that each whole text is of good quality. Texts
    that are null or hold no word score by the intercept alone."""
    shared = spark.sparkContext.broadcast(pulls)
    known: dict[str, float] = {}

    def probability(texts: pa.Array) -> pa.Array:
        by_feature, intercept = shared.value.by_feature, shared.value.intercept
        logits = []
        for text in texts:
            words = (text.as_py() or "").split()
            if not words:
                logits.append(intercept)
                continue
            if new := list(set(words).difference(known)):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(set(words))
                features, starts = word_features(new)
                known.update(zip(new, np.add.reduceat(by_feature[features.astype(np.int64)], starts).tolist()))
            # A word has one feature more than characters.
            n = sum(map(len, words)) + len(words)
            logits.append(sum(map(known.__getitem__, words)) / n + intercept)
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(np.array(logits, np.float64), -35, 35))))

    return F.arrow_udf(probability, "double")(text)
