"""Personal data found by the patterns against plain regular expressions.

All names, numbers and addresses are made up for the tests.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from amity.llm import personal, queries


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub(r"\D", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15),
}


def plain(text):
    return [
        f"{k}:{m.start()}:{m.end()}"
        for k, (p, ok) in PLAIN.items()
        for m in re.finditer(p, text or "", re.ASCII)
        if ok(m[0])
    ]


TEXTS = [
    None, "", "x", "mail a.b@c.de_x@d.ef, @q a@b a@b@c.d é\U0001f600 z@y.x.",
    "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255 10.0.0.1", "4111 1111-1111 1111 and 4111111111111112 +1 (017) 555-7713.",
    "+49 30 1234567 8 +1 (2) 3", "9" * 30_000, "a" * 50_000 + "@b.c", "call (030) 555-1234 now", "same +1 222 333 4444",
    "same +1 222 333 4444", "write joe [at] mail [dot] com",
]


def test_strict_spans_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ["a", "b@c", ".de", "@", ".", "1", "22", "4111111111111111", " ", "-", "+", "+1 ", "(0) ", "é", "\U0001f600", "_", "255.", "12."]
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(30))) for _ in range(600)]
    spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        want, r = plain(t), rows[i]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (t[:80], want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k + ":") for w in want) for k in PLAIN]
        assert set(want) <= set(r.spans.split(",") if r.spans else [])


def test_masking_keeps_the_rest(spark):
    rows = [(1, "to a@b.cd or +1 (222) 333-4444!", "en"), (2, None, None), (3, "nothing", "en"), (3, "nothing", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, s string")
    got = sorted((tuple(r) for r in personal.masked(df).collect()), key=repr)
    assert got == sorted([(1, "to [EMAIL] or [PHONE]!", "en"), *rows[1:]], key=repr)
    assert personal.masked(df.limit(0)).count() == 0


def test_a_text_with_very_many_findings(spark):
    mails = [f"a{i}@b.example" for i in range(30_000)]
    texts = [" é\U0001f600 ".join(mails), "; ".join(mails) + " end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal.masked(df).collect()}
    assert found[0] == " é\U0001f600 ".join(["[EMAIL]"] * 30_000)
    assert found[1] == "; ".join(["[EMAIL]"] * 30_000) + " end"


def test_reliable_labelers_weigh_more():
    right, chance = personal.weigh_labelers([((1, 1, 0), 80), ((-1, -1, 0), 80), ((1, 1, -1), 5), ((-1, -1, 1), 5)])
    assert right[0] > right[2]
    assert chance[(1, 1, 0)] > 0.9 > 0.1 > chance[(-1, -1, 0)]
