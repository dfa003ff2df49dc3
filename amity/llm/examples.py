"""Labelled examples for the text classifiers.

A classifier is fitted on at most a given number of labelled documents, the
same ones every time: those whose hashed id comes first. The bound keeps the
fitting in one place; scoring always covers every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in ``fold`` of ``folds`` by the CRC-32 of
    its id as text."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, features: Column, held_out: Column, max_examples: int
) -> list[tuple]:
    """``(features, label)`` of up to ``max_examples`` labelled documents
    that are not held out, in a fixed order.

    Null labels are skipped; an id labelled more than once counts once, with
    its largest label. ``held_out`` reads ``doc_id``.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # At most max_examples rows of two numbers are broadcast.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "_label", features.alias("_features"))
        .collect()
    )
    first = {}
    for r in rows:
        first.setdefault(r["doc_id"], (r["_features"], int(r["_label"])))
    return [first[i] for i in sorted(first, key=lambda i: (i * 0x9E3779B97F4A7C15) % 2**64)]
