"""From raw documents to token ids for training.

Toxic documents, near-duplicates and documents with benchmark passages are
removed; personal data is masked; what remains is encoded. Each stage takes
the documents its predecessor kept and returns them with the same columns,
the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import bpe, decontamination, ngrams, personal, toxicity
from amity.llm.examples import in_fold
from amity.llm.tables import read_corpus_table, sent_if_small
from amity.session import StoredRounds, materialize, temporary_tables

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``. A third of the labelled
    documents is never learned from."""
    labels = read_corpus_table(spark, folder, "labels")
    weights = toxicity.train(docs, labels, in_fold(F.col("doc_id"), 3, 1))
    return docs.where(toxicity.score(spark, F.col("text"), weights) < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.
    Of rows with the same id one stays; documents without an id all stay."""
    found = materialize(ngrams.near_duplicates(docs), "groups")
    others = found.where("class_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(sent_if_small(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    found = decontamination.contamination(docs, read_corpus_table(spark, folder, "benchmark"))
    hit = materialize(found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(sent_if_small(hit), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` and ``lossless``, whether the ids
    decode to the very text.

    The ids are stored before they are decoded: a task that did both at once
    would run two Python processes side by side, each with a vocabulary."""
    tokenizer = bpe.read_tokenizer()
    ids = materialize(bpe.encode(docs.select("doc_id", "text"), tokenizer), "token-ids")
    coded = bpe.decode(ids, tokenizer)
    return coded.select(
        "doc_id",
        F.size("token_ids").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. Each stage's result
    is stored before the next one reads it; only the last one stays."""
    docs = read_corpus_table(spark, folder, "documents")
    kept = StoredRounds(spark, "pipeline")
    for _, stage in STAGES:
        with temporary_tables():
            docs = kept.store(stage(spark, docs, folder))
    return docs
