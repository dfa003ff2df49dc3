import random

import numpy as np

from amity.llm.periodic import find_runs, periodic_runs, run_summaries


def _all_runs(words):
    """Every diagonal compared word by word."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            first = i
            while i < n and words[i] == words[i - period]:
                i += 1
            start, length = first - period, i - first + period
            smaller = (all(words[j] == words[j - p] for j in range(start + p, i)) for p in range(1, period))
            if length >= max(6, 4 * period) and not any(smaller):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_comparison_of_all_lags():
    rnd, n_runs = random.Random(5), 0
    for _ in range(3000):
        words = [rnd.randrange(rnd.choice([1, 2, 3])) for _ in range(rnd.randint(0, 60))]
        if words:
            a, p = rnd.randrange(len(words)), rnd.randint(1, 9)
            for i in range(a + p, len(words)):
                words[i] = words[i - p]
        expected = _all_runs(words)
        n_runs += len(expected)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == expected
    assert n_runs > 1000


def _collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_texts_of_every_kind(spark):
    rnd = random.Random(6)
    texts = [
        None, "", " \t\n", "a a a a a", "a a a a a a", "x é a é a é a é a y", "one two " * 5,
        "a b c " * 4 + "a b c", "w " * 300_000, " ".join(map(str, range(300_000))),
        *(" ".join(rnd.choice("ab") for _ in range(50)) for _ in range(200)),
    ]
    texts += texts[:7]  # repeated rows
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = [tuple(r) for r in rows[i].runs]
        assert rows[i].n_words == len(words)
        if len(words) < 1000:
            assert found == _all_runs(words)
        if len(found) < 100:
            assert rows[i].collapsed == _collapsed(words, found)
    assert [tuple(r) for r in rows[8].runs] == [(0, 300_000, 1)] and rows[8].collapsed == "w"


def test_the_longest_run_is_reported_and_ties_go_to_the_earliest(spark):
    text = "a a a a a a x b b b b b b y c d c d c d"
    docs = spark.createDataFrame([(1, text), (2, "b b b b b b " + "a"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_summaries(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == (1, 0, 6, 1, 6000)
    assert tuple(rows[3])[1:6] == (0, None, None, None, None)


def test_no_documents_give_no_rows(spark):
    assert run_summaries(spark.createDataFrame([], "doc_id long, text string")).count() == 0
