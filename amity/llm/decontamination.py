"""Finding benchmark passages in a corpus with a positional inverted index.

The index holds one posting (document, position, term) for every word of the
corpus that some benchmark item uses. A window of consecutive item words is
looked up from its two rarest terms: shifting each posting back by the term's
place in the window gives the start the window would have, and only starts on
which both terms agree go on. The remaining terms are then intersected at
those starts, so what is left is exact.

Everything runs on DataFrame functions. Words are runs of letters, digits
and non-ASCII characters; only A to Z are lower-cased.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.tables import sent_if_small
from amity.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of each text, in order; null has none."""
    text = F.coalesce(text, F.lit(""))
    # Without other characters than ASCII the quicker function does the same.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


@dataclass
class ItemWindows:
    """The windows of all items: ``terms`` has a row per window and place,
    ``items`` the items each window belongs to."""

    terms: DataFrame
    items: DataFrame


def item_windows(items: DataFrame, width: int = 10) -> ItemWindows:
    """Every run of ``width`` consecutive words of an item; an item with
    fewer words is one window, one without words has none.

    ``width`` is at most 64: the places found of a window are bits of one
    number.
    """
    if not 1 <= width <= 64:
        raise ValueError(f"a window has 1 to 64 words, not {width}")
    listed = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    runs = listed.select("item_id", "w", F.explode(starts).alias("s")).select(
        "item_id", F.slice("w", F.col("s"), F.lit(width)).alias("run")
    )
    runs = materialize(runs.select("item_id", "run", F.xxhash64("run").alias("win")).distinct(), "windows")
    terms = runs.select("win", F.size("run").alias("n"), F.posexplode("run").alias("place", "word")).distinct()
    return ItemWindows(terms, runs.select("win", "item_id").distinct())


@dataclass
class PositionalIndex:
    """``postings`` (doc, pos, term) and ``sizes`` (doc, doc_id, n_words).

    ``doc`` is a hash of a document's id and text, so documents that share
    an id, or have none, are kept apart.
    """

    postings: DataFrame
    sizes: DataFrame


def build_index(docs: DataFrame, vocabulary: DataFrame) -> PositionalIndex:
    """Store the postings of all words of ``docs`` (``doc_id, text``) that
    are in ``vocabulary`` (``word``)."""
    # An empty word closes each document; its position is the word count.
    end = vocabulary.sparkSession.range(1).select(F.lit("").alias("word"))
    wanted = vocabulary.select("word").distinct().unionByName(end)
    tokens = docs.select(
        F.xxhash64("doc_id", "text").alias("doc"),
        "doc_id",
        F.posexplode(F.concat(words(F.col("text")), F.array(F.lit("")))).alias("pos", "word"),
    )
    stored = materialize(
        tokens.join(sent_if_small(wanted), "word", "left_semi").select(
            "doc", "doc_id", "pos", F.xxhash64("word").alias("term")
        ),
        "postings",
    )
    last = F.col("term") == F.xxhash64(F.lit(""))
    return PositionalIndex(
        stored.where(~last).select("doc", "pos", "term"),
        stored.where(last).select("doc", "doc_id", F.col("pos").alias("n_words")),
    )


def _ranked_terms(index: PositionalIndex, windows: ItemWindows) -> DataFrame:
    """``win, n, place, term, rank``: each window's terms, rarest first.
    Windows with a term that the corpus lacks are left out."""
    found = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    terms = windows.terms.select("win", "n", "place", F.xxhash64("word").alias("term"))
    by_window = Window.partitionBy("win")
    return (
        terms.join(found, "term")
        .withColumn("there", F.count(F.lit(1)).over(by_window))
        .where(F.col("there") == F.col("n"))
        .withColumn("rank", F.row_number().over(by_window.orderBy("times", "place")))
        .select("win", "n", "place", "term", "rank")
    )


def phrase_matches(index: PositionalIndex, windows: ItemWindows) -> DataFrame:
    """``doc, start, n, win``: every place (from 0) where all ``n`` words of
    a window follow each other in a document."""
    ranked = materialize(_ranked_terms(index, windows), "terms")
    first = ranked.where("rank <= 2").select("term", "win", "n", "place", "rank")
    agreed = (
        index.postings.join(sent_if_small(first), "term")
        .where(F.col("pos") >= F.col("place"))
        .groupBy("doc", "win", "n", (F.col("pos") - F.col("place")).alias("start"))
        .agg(F.bit_or(F.col("rank")).alias("ranks"))
        .where(F.col("ranks") == F.when(F.col("n") == 1, 1).otherwise(3))
        .select("doc", "win", "start")
    )
    agreed = materialize(agreed, "starts")
    due = agreed.join(sent_if_small(ranked), "win").select(
        "doc", "win", "start", "n", "place", "term", (F.col("start") + F.col("place")).alias("pos")
    )
    near = index.postings.join(sent_if_small(agreed.select("doc").distinct()), "doc", "left_semi")
    places = F.bit_or(F.expr("shiftleft(1L, place)"))
    return (
        due.join(near, ["doc", "pos", "term"])
        .groupBy("doc", "start", "n", "win")
        .agg(places.alias("places"))
        .where(F.bit_count("places") == F.col("n"))
        .drop("places")
    )


def proximity_matches(index: PositionalIndex, items: DataFrame, distance: int, terms: int = 4) -> DataFrame:
    """``doc, item_id, pos``: places of an item's rarest word with the next
    rarest ones, ``terms`` in all, at most ``distance`` words away.

    It finds passages that were reworded or reordered. Words that the corpus
    lacks are passed over. Items with fewer different words than ``terms``
    need all of them; items with too few words in the corpus match nothing.
    Items without an id can't be named and are left out.
    """
    found = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    by_item = Window.partitionBy("item_id")
    rare = (
        items.where("item_id is not null")
        .select("item_id", F.explode(words(F.col("text"))).alias("word"))
        .select("item_id", F.xxhash64("word").alias("term"))
        .distinct()
        .withColumn("due", F.least(F.count(F.lit(1)).over(by_item), F.lit(terms)))
        .join(found, "term")
        .withColumn("rank", F.row_number().over(by_item.orderBy("times", "term")).cast("int"))
        .where(F.col("rank") <= terms)
        .select("item_id", "term", "rank", "due")
    )
    rare = materialize(rare, "rare-terms")
    # Two places at most ``distance`` apart lie in the same or in adjoining
    # stretches of that length.
    stretch = F.floor(F.col("pos") / max(distance, 1))
    seen = index.postings.join(sent_if_small(rare), "term")
    rarest = seen.where("rank = 1").select(
        "doc", "item_id", "due", F.col("pos").alias("at"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("part")
    )
    others = seen.select("doc", "item_id", "rank", "pos", stretch.alias("part"))
    return (
        rarest.join(others, ["doc", "item_id", "part"])
        .where(F.abs(F.col("pos") - F.col("at")) <= distance)
        .groupBy("doc", "item_id", "due", "at")
        .agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("near"))
        .where(F.bit_count("near") == F.col("due"))
        .select("doc", "item_id", F.col("at").alias("pos"))
    )


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, distance: int | None = None) -> DataFrame:
    """One row per document with the words that windows of ``items`` cover.

    Returns ``doc_id, n_words, n_hit`` (covered words) and ``item_ids``, the
    items found, sorted as text. Null and empty texts have no words; items
    without an id count for ``n_hit`` only. ``docs`` has ``doc_id, text``,
    ``items`` has ``item_id, text``; other columns are ignored.

    With ``distance``, ``near_item_ids`` names the items whose rarest words
    lie at most that many words apart somewhere in the document, in any
    order. They hint at reworded passages and don't count for ``n_hit``.
    """
    windows = item_windows(items, width)
    index = build_index(docs, windows.terms)
    found = materialize(phrase_matches(index, windows), "matches")
    ends = F.col("start") + F.col("n")
    before = Window.partitionBy("doc").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.select("doc", "start", "n")
        .distinct()
        .withColumn("reached", F.coalesce(F.max(ends).over(before), F.lit(0)))
        .groupBy("doc")
        .agg(F.sum(F.greatest(F.lit(0), ends - F.greatest("start", "reached"))).alias("n_hit"))
    )
    named = (
        found.select("doc", "win")
        .distinct()
        .join(sent_if_small(windows.items), "win")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    ids = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    out = index.sizes.join(covered.join(named, "doc"), "doc", "left")
    columns = [
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        ids("item_ids"),
    ]
    if distance is not None:
        near = proximity_matches(index, items, distance).groupBy("doc").agg(
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_item_ids")
        )
        out = out.join(near, "doc", "left")
        columns.append(ids("near_item_ids"))
    return out.select(*columns)
