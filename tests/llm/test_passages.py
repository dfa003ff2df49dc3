"""Repeated passages against planted ones, and windows against a plain search."""

import random

import numpy as np

from amity.llm import passages


def test_windows_equal_plain_search():
    rng = np.random.default_rng(1)
    for n in (3, 8, 40, 200):
        values = rng.integers(0, 2**63, n, np.uint64) << np.uint64(1)
        got = set(zip(*(x.tolist() for x in passages.compact_windows(values, 8))))
        v, want = values.tolist(), set()
        for c in range(n):
            a = max((i + 1 for i in range(c) if v[i] < v[c]), default=0)
            b = min((i - 1 for i in range(c + 1, n) if v[i] < v[c]), default=n - 1)
            if b - a + 1 >= 8:
                want.add((c, a, b))
        assert got == want


def test_planted_passages_are_found(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    exact, near = words(55), words(120)
    changed = list(near)
    changed[60] = "other"
    short = words(40)
    docs = {
        1: words(30) + exact + words(90), 2: words(70) + exact, 3: exact + words(10),
        4: words(20) + near + words(20), 5: words(90) + changed + words(5),
        6: words(100) + short, 7: short + words(100), 8: words(300), 9: words(60),
    }
    rows = [(i, " ".join(w)) for i, w in docs.items()]
    rows += [(10, rows[8][1]), (11, None), (12, ""), (None, rows[0][1]), (13, "same " * 5000), (8, rows[7][1])]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, first int, value string")
    got = {r.doc_id: (r.start, r.end, r.first_id) for r in passages.repeated_passages(df).collect()}
    assert got == {
        1: (30, 85, 1), 2: (70, 125, 1), 3: (0, 55, 1), 4: (20, 140, 4), 5: (90, 210, 4), 9: (0, 60, 9), 10: (0, 60, 9),
    }
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_passages_are_found_whatever_the_first_document_shares(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART_ROWS", 3)  # so that windows are compared in several blocks
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want = [], {}
    for k in range(0, 60, 6):
        passage = words(60)
        # The first document quotes too little of the passage, in two parts.
        rows.append((k, words(20) + passage[:35] + words(40) + passage[25:] + words(20)))
        for i in range(k + 1, k + 6):
            rows.append((i, words(i) + passage + words(30)))
            want[i] = (i, i + 60, k + 1)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {r.doc_id: (r.start, r.end, r.first_id) for r in passages.repeated_passages(df).collect()} == want


def test_recurring_words_do_not_hide_a_passage(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    once, twice = words(50), words(50)
    docs = {
        1: words(40) + once + words(25) + once[10:15] + words(60), 2: words(30) + once + words(70),
        3: twice + words(12) + twice, 4: words(80) + twice + words(5), 5: twice + words(90),
    }
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.end, r.first_id) for r in passages.repeated_passages(df).collect())
    assert got == [(1, 40, 90, 1), (2, 30, 80, 1), (3, 0, 50, 3), (3, 62, 112, 3), (4, 80, 130, 3), (5, 0, 50, 3)]
