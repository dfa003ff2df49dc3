"""Toxicity scores from a sparse logistic regression.

Features are hashed words, neighbouring word pairs and pairs that skip one or
two words, each counted as present or absent. Follow-the-regularised-leader
with proximal steps gives every feature its own learning rate and an exact
zero unless it earns its place, so the fitted model is a short list of
weights that is sent to every task.

Toxic words that few examples hold keep small weights, so raw scores are too
low. The scale and shift that make them probabilities are learnt from
examples that the scoring model did not see.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from amity.llm.examples import labelled_features

# Words between the two of a pair.
SKIPS = (0, 1, 2)
_words = re.compile(r"\w+").findall


def feature_ids(text: str | None) -> np.ndarray:
    """Features of a whole text hashed to 32 bits, repeats included."""
    words = _words((text or "").lower())
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    found = [h >> np.uint64(32)]
    for skip in SKIPS:
        left, right = h[: max(0, len(h) - skip - 1)], h[skip + 1 :]
        mixed = (left * np.uint64(0x9E3779B97F4A7C15) ^ right) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * skip)
        found.append(mixed >> np.uint64(32))
    return np.concatenate(found).astype(np.uint32)


@dataclass
class SparseWeights:
    """The non-zero weights of a fitted model, by ascending feature id, and
    its intercept."""

    ids: np.ndarray
    values: np.ndarray
    intercept: float

    def scaled(self, scale: float, shift: float) -> SparseWeights:
        return SparseWeights(self.ids, self.values * scale, self.intercept * scale + shift)

    def __post_init__(self):
        # Most features have no weight; a small table of the ids' first bits
        # tells so without searching.
        self.first_bits = np.zeros(1 << 20, bool)
        self.first_bits[self.ids >> 12] = True

    def logit(self, ids: np.ndarray) -> float:
        """The logit of a text with the features ``ids``."""
        ids = np.unique(ids[self.first_bits[ids >> 12]])
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return self.intercept + float(self.values[at][self.ids[at] == ids].sum()) if len(ids) else self.intercept


def fit(
    examples: list[tuple[np.ndarray, int]],
    passes: int = 20,
    alpha: float = 4.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.001,
    least_documents: int = 3,
) -> SparseWeights:
    """Fit by follow-the-regularised-leader over ``passes`` of ``examples``
    (distinct feature ids, label).

    Features seen in fewer than ``least_documents`` examples are left out.
    No examples give a score of one half.
    """
    every = np.concatenate([ids for ids, _ in examples] or [np.empty(0, np.uint32)])
    known, seen = np.unique(every, return_counts=True)
    known = known[seen >= least_documents]
    size = len(known) + 1  # the last place is the intercept
    z, root = np.zeros(size), np.zeros(size)  # root: of the summed squared gradients
    free = np.full(size, l1)
    free[-1] = 0.0

    def weights(at) -> np.ndarray:
        zi = z[at]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - free[at], 0.0)
        return -shrunk / ((beta + root[at]) / alpha + l2)

    rows = []
    for ids, y in examples:
        at = np.searchsorted(known, ids)
        ids, at = ids[at < len(known)], at[at < len(known)]
        rows.append((np.append(at[known[at] == ids], size - 1), y))
    for _ in range(passes):
        for at, y in rows:
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            before = root[at]
            grown = np.sqrt(before * before + g * g)
            z[at] += g - (grown - before) / alpha * w
            root[at] = grown
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return SparseWeights(known[kept], w[kept], float(w[-1]))


def probability_scale(logits: np.ndarray, labels: np.ndarray, prior: float = 0.1, steps: int = 100) -> tuple[float, float]:
    """``scale, shift`` that turn ``logits`` into those of a probability,
    by Newton steps on the log loss.

    A weak ``prior`` draws them to 1 and 0, so the answer stays finite where
    a threshold separates all examples.
    """
    x = np.stack([logits, np.ones(len(logits))])
    start = np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        z = at @ x
        return float((np.logaddexp(0, z) - labels * z).sum() + prior / 2 * ((at - start) ** 2).sum())

    now = start
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(now @ x, -35, 35)))
        slope = x @ (p - labels) + prior * (now - start)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + prior * np.eye(2), slope)
        # A full step can overshoot where most examples are certain.
        while loss(now - step) > loss(now) and np.abs(step).max() > 1e-9:
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        now = now - step
    return float(now[0]), float(now[1])


def fit_calibrated(examples: list[tuple[np.ndarray, int]], folds: int = 3) -> SparseWeights:
    """``fit`` on all ``examples``, scaled so that scores are probabilities.

    Each fold is scored by a model of the others. With fewer than ten
    examples of either label, or scores that do not rise with the label, the
    weights stay as they are.
    """
    weights = fit(examples)
    labels = np.array([y for _, y in examples], np.int64)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return weights
    logits = np.empty(len(examples))
    for fold in range(folds):
        others = fit([e for i, e in enumerate(examples) if i % folds != fold])
        logits[fold::folds] = [others.logit(ids) for ids, _ in examples[fold::folds]]
    scale, shift = probability_scale(logits, labels)
    return weights.scaled(scale, shift) if scale > 0 else weights


def train(
    docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic", max_examples: int = 5000
) -> SparseWeights:
    """Fit on up to ``max_examples`` labelled documents that are not held
    out. ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and
    ``label``."""

    def present(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(feature_ids(t)).tobytes() for t in texts.to_pylist()], pa.binary())

    rows = labelled_features(
        docs, labels, label, F.arrow_udf(present, "binary")(F.col("text")), held_out, max_examples
    )
    return fit_calibrated([(np.frombuffer(f, np.uint32), y) for f, y in rows])


def score(spark: SparkSession, text: Column, weights: SparseWeights) -> Column:
    """Probability (double) that each whole text is toxic. Null and empty
    texts score by the intercept alone."""
    shared = spark.sparkContext.broadcast(weights)

    def probability(texts: pa.Array) -> pa.Array:
        logit = shared.value.logit
        x = np.array([logit(feature_ids(t)) for t in texts.to_pylist()], np.float64)
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(x, -35, 35))))

    return F.arrow_udf(probability, "double")(text)
