"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from amity.llm import ngrams


def plain(rows, n=5, threshold=0.8):
    sets = {}
    for i, t in rows:
        w = re.findall(r"\w+", (t or "").lower())
        k = min(n, len(w))
        sets[i] = {tuple(w[s : s + k]) for s in range(len(w) - k + 1)} if w else set()
    links = {i: set() for i in sets}
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                links[i].add(j)
                links[j].add(i)
    group = {}
    for i in ids:
        if i not in group:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in group:
                    group[j] = i
                    todo += links[j]
    return {i: (group[i], len(links[i])) for i in ids}


def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(60))
    rows = []
    for base in range(25):
        text = [word() for _ in range(rng.choice([3, 12, 80, 150]))]
        for _ in range(rng.choice([1, 2, 6, 14])):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 3, " ".join(copy)))
    return rows + [(5000, None), (5001, ""), (5002, "?!"), (5003, "long " * 30_000), (5004, "Long, " * 20_000), (5005, "one"), (5006, "One")]


def test_groups_and_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "PART_ROWS", 5)  # so that groups are compared in several blocks
    rows = corpus()
    df = spark.createDataFrame([(i, t, "z", 1) for i, t in rows], "doc_id long, text string, id string, copies int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngrams.near_duplicates(df).collect()}
    assert got == plain(rows)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "g"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in ngrams.near_duplicates(df).collect()), key=repr)
    assert got == sorted([(4, 4, 1), (4, 4, 1), (None, None, 0), (9, 9, 0), (None, None, 0)], key=repr)
    assert ngrams.near_duplicates(df.limit(0)).count() == 0


def test_fewer_matches_are_needed_for_lower_thresholds():
    assert ngrams.least_matches(16, 0.5, 1e-6) < ngrams.least_matches(16, 0.9, 1e-6) <= 16
