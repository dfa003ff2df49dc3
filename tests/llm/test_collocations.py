import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from amity.llm import collocations

DOCS = "doc_id long, lang string, text string, phrase string"


def _phrases(docs):
    """All phrases of one to four words of each language, one by one."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def _expected(docs, min_count, top):
    rows = []
    for lang, counts in _phrases(docs).items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        absorbed = {
            q[i : i + m] for q, c in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
            if 100 * c >= 80 * counts[q[i : i + m]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                parts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
                score, _, (l, r) = min((2000000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


def _texts(rnd, n):
    """Made-up texts over few words, some always side by side."""
    words = ["new york", "The", "the", "É", "é", "a b", "x1", "san jose city hall", "of", " ", "Z.", "w,", "q\r\n"]
    return [
        (rnd.choice(["en", "en", "de", None, "und"]), " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 60))))
        for _ in range(n)
    ]


def test_phrases_equal_a_count_one_by_one(spark):
    docs = _texts(random.Random(3), 150)
    docs += docs[:20] + [("en", None), ("en", ""), ("fr", " \t"), ("en", "tab\tsep\t\tarated words " * 40), ("en", "w " * 200_000)]
    df = spark.createDataFrame([(i, *d, "clash") for i, d in enumerate(docs)], DOCS).repartition(5)
    for top in (7, 2000):
        found = collocations.collocations(df, min_count=5, top=top)
        assert sorted(map(tuple, found.collect())) == _expected(docs, 5, top)


def test_phrases_that_cross_stretches_and_slices_count_once(monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_A_TIME", 17)
    monkeypatch.setattr(collocations, "BYTES_AT_A_TIME", 40)
    docs = _texts(random.Random(4), 60)
    batch = pa.RecordBatch.from_pydict({"lang": [l or "und" for l, _ in docs], "text": [t for _, t in docs]})
    found = defaultdict(Counter)
    for b in collocations._phrases([batch, batch], range(1, 5)):
        for row in b.to_pylist():
            found[row["lang"]][tuple(row["phrase"].split(" "))] += row["n"]
    assert found == _phrases(docs + docs)


def test_no_text_gives_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "en", None, "")], DOCS)).count() == 0
