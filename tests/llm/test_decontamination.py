"""Passages found by the index against a plain search of word lists."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from amity.llm import decontamination as d


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, width=10):
    windows = {}
    for i, t in items:
        w = plain_words(t)
        for s in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[s : s + width]), set()).add(i)
    sizes = {len(w) for w in windows}
    out = []
    for i, t in docs:
        w, hit, ids = plain_words(t), set(), set()
        for s in range(len(w)):
            for n in sizes:
                if (run := tuple(w[s : s + n])) in windows and len(run) == n:
                    hit.update(range(s, s + n))
                    ids |= windows[run]
        out.append((i, len(w), len(hit), sorted(str(x) for x in ids if x is not None)))
    return sorted(out, key=repr)


def found(spark, docs, items, **kw):
    d1 = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, win string, n int")
    i1 = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id int")
    return sorted((tuple(r) for r in d.contamination(d1, i1, **kw).collect()), key=repr)


def test_small_vocabulary_with_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "B", "É", "é", "c3", "the", "the", "of"])
    line = lambda n: rng.choice([" ", "_", ", "]).join(word() for _ in range(n))
    items = [(i, line(rng.choice([0, 1, 2, 5, 6, 9]))) for i in range(30)]
    items += [(7, None), (None, "the the é"), items[3], items[3], (8, "…?")]
    docs = [(i, line(rng.randrange(40))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "the of " * 5000), docs[5], (5, "a b c3 other"), (None, line(20))]
    assert found(spark, docs, items, width=4) == plain(docs, items, 4)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted((tuple(r) for r in d.contamination(docs, items).collect()), key=repr)
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert got == want and any(r[2] for r in got)


def plain_near(docs, items, distance, terms=4):
    """Document ids with the items near in them, from plain word lists."""
    known = {w for _, t in items for w in plain_words(t)}
    times = Counter(w for _, t in docs for w in plain_words(t) if w in known)
    out = []
    for i, t in docs:
        w, near = plain_words(t), set()
        for item, text in items:
            distinct = set(plain_words(text))
            rare = sorted((x for x in distinct if times[x]), key=times.get)[:terms]
            if rare and len(rare) == min(terms, len(distinct)):
                if any(x == rare[0] and set(rare) <= set(w[max(0, p - distance) : p + distance + 1]) for p, x in enumerate(w)):
                    near.add(str(item))
        out.append((i, sorted(near)))
    return sorted(out)


def test_near_items_equal_a_plain_search(spark):
    rng = random.Random(11)
    # Word k occurs 10 + k times, so that no two words are equally rare.
    bag = [f"w{k}" for k in range(24) for _ in range(10 + k)]
    rng.shuffle(bag)
    docs = [(i, " ".join(bag[i * 30 : i * 30 + 30])) for i in range(len(bag) // 30 + 1)] + [(98, None), (99, "")]
    items = [(i, " ".join(f"w{k}" for k in rng.sample(range(24), rng.choice([1, 2, 3, 5, 8])))) for i in range(40)]
    items += [(50, "w3 missing w5 w9 w11 w13"), (51, "missing w4"), (52, None), (53, "absent")]
    got = d.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, (None, "w1")], "item_id long, text string"),
        distance=6,
    )
    want = plain_near(docs, items, 6)
    assert sorted((r.doc_id, r.near_item_ids) for r in got.collect()) == want
    assert any("50" in near for _, near in want)


def test_widths_beyond_a_number_of_bits_are_refused(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for width in (0, 65):
        with pytest.raises(ValueError):
            d.item_windows(items, width)


def test_reworded_passages_are_near(spark):
    docs = spark.createDataFrame(
        [(1, "x zebra y quartz the fjord x"), (2, "zebra " + "the " * 50 + "quartz fjord"), (3, "the the")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(9, "the quartz zebra the fjord")], "item_id long, text string")
    index = d.build_index(docs, items.select(F.explode(d.words(F.col("text"))).alias("word")))
    rows = d.proximity_matches(index, items, 8).join(index.sizes, "doc").select("doc_id", "item_id").distinct()
    assert [tuple(r) for r in rows.collect()] == [(1, 9)]
