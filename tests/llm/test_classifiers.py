"""The classifiers learn planted words and score odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import quality, queries, toxicity
from amity.llm.examples import in_fold, labelled_features

# Invented texts: "vile" and "### " mark the bad class.
CALM = "the river runs past the old mill and the boats wait for rain number"
TEXTS = [(i, f"{CALM} {i}" + (" vile words" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
ODD = [(1000, None, None), (1001, "", None), (1002, "vile words " * 10_000, None), (1003, "@ \n ?", None)]


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in TEXTS + ODD], "doc_id long, text string, label string")
    labels = spark.createDataFrame(
        [(i, y) for i, _, y in TEXTS] + [(0, 1), (None, 1), (5, None), (77_777, 1)], "doc_id long, toxic int"
    )
    return docs, labels


def test_toxic_words_are_learned(spark, tables):
    docs, labels = tables
    w = toxicity.train(docs, labels, in_fold(F.col("doc_id"), 3, 1))
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(spark, F.col("text"), w).alias("s")).collect()}
    assert len(got) == len(TEXTS) + len(ODD)
    assert all((got[i] >= 0.7) == bool(y) for i, _, y in TEXTS)
    assert got[1000] == got[1001] < 0.7 <= got[1002]


def test_logits_are_scaled_to_probabilities():
    rng = np.random.default_rng(7)
    x = rng.normal(0, 3, 20_000)
    y = (rng.random(len(x)) < 1 / (1 + np.exp(-(0.5 * x - 1)))).astype(int)
    assert toxicity.probability_scale(x, y) == pytest.approx((0.5, -1), abs=0.05)
    # Fully separated scores still get a finite scale, with the cut between them.
    scale, shift = toxicity.probability_scale(np.repeat([-8.0, -2.0], 100), np.repeat([0, 1], 100))
    assert 0 < scale < 100 and -8 < -shift / scale < -2


def test_quality_tells_the_classes_apart(spark, tables):
    docs, labels = tables
    good = labels.select("doc_id", (1 - F.col("toxic")).alias("quality"))
    p = quality.train(docs, good, in_fold(F.col("doc_id"), 5, 0))
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(spark, F.col("text"), p).alias("s")).collect()}
    bad = [got[i] for i, _, y in TEXTS if y]
    assert max(bad) < min(got[i] for i, _, y in TEXTS if not y)
    assert all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001]


def test_no_labels_score_one_half(spark, tables):
    docs, labels = tables
    none = labels.limit(0)
    w = toxicity.train(docs, none, F.lit(False))
    p = quality.train(docs, none, F.lit(False), label="toxic")
    row = docs.select(toxicity.score(spark, F.col("text"), w), quality.score(spark, F.col("text"), p)).distinct()
    assert [tuple(r) for r in row.collect()] == [(0.5, 0.5)]


def test_examples_are_bounded_and_never_held_out(tables):
    docs, labels = tables
    rows = labelled_features(docs, labels, "toxic", F.col("doc_id"), in_fold(F.col("doc_id"), 3, 1), 50)
    assert 0 < len(rows) <= 50
    assert not docs.where(F.col("doc_id").isin([r[0] for r in rows]) & in_fold(F.col("doc_id"), 3, 1)).count()


def test_held_out_documents_are_scored_well(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in (
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.95),
    ):
        held = scores(spark, folder).where("held_out").join(labels, "doc_id")
        right = held.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > least
