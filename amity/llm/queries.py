"""The text operators applied to a folder of tables.

Each function takes a session and the folder and returns one DataFrame over
the whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import (
    bpe, collocations, decontamination, lengths, ngrams, passages, personal, quality, sharding, toxicity, vectors, warc,
)
from amity.llm.examples import in_fold
from amity.llm.tables import read_corpus_table
from amity.session import materialize, new_scratch_path


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text
    decoded from them, to compare encodings without storing them."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = bpe.read_tokenizer()
    return bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens at, above and cut at every document length."""
    docs = read_corpus_table(spark, folder, "documents")
    n = bpe.count_tokens(spark, F.col("text"), bpe.read_tokenizer())
    # Stored, as the totals read the histogram twice and encoding is slow.
    return lengths.limit_totals(materialize(lengths.length_histogram(docs, n), "lengths"))


# A document scores as toxic from here on, and as good from here on.
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
# Words between an item's rarest terms where they count as close together.
NEAR = 20


def _scored(docs: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. A third of the documents is never
    used for learning."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    weights = toxicity.train(docs, read_corpus_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, toxicity.score(spark, F.col("text"), weights), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. A fifth of the documents is never
    used for learning."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    pulls = quality.train(docs, read_corpus_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, quality.score(spark, F.col("text"), pulls), GOOD_FROM)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that ten-word runs of benchmark items cover,
    and the items whose rarest words it holds close together."""
    found = decontamination.contamination(
        read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"), distance=NEAR
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of even counts, copies together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("link"),
    )
    return sharding.even_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and a digest of what strict
    patterns find, and all spans as ``kind:start:end``."""
    found = personal.find_personal_data(read_corpus_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    of_kind = lambda i: F.size(F.filter(strict, lambda s: s["kind_no"] == i))
    names = F.array(*map(F.lit, personal.KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind_no"]], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *(of_kind(i).cast("long").alias(f"n_{k}") for i, k in enumerate(personal.KINDS)),
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by runs of five words."""
    return ngrams.near_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's group of near-duplicates by cosine."""
    return vectors.near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that other documents repeat."""
    return passages.repeated_passages(read_corpus_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints, read the
    archives back, and say how each page was stored."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(warc.page_records(read_corpus_table(spark, folder, "pages")), path)
    page = lambda record_id: F.expr(f"try_cast(substring_index({record_id}, ':', -1) as bigint)")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 most strongly bound phrases."""
    return collocations.collocations(read_corpus_table(spark, folder, "documents"))
