"""Encoding and decoding against the tokenizer itself, and length totals
against a plain count."""

import os

import pytest
from pyspark.sql import functions as F

from amity.llm import bpe, lengths
from amity.llm.bpe import FragmentEncoder

TEXTS = [
    None,
    "",
    " ",
    "  \n ",
    "It's 3 o'clock.\n\n  Don't  go ",
    "a  é  b  c 　 d",
    "x <|endoftext|> y  <|endoftext|>  z<|endoftext|>",
    "?'s !\x1c's a\x1c b\x85 c",
    "tab\there \t\n mixed \r\n ends\r",
    "  \U0001d54f  \U0001f600 ‍ �",
    "word " * 3000,
    "n" * 20_000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(bpe.read_tokenizer())


def test_ids_and_round_trip(spark, plain):
    tok = bpe.read_tokenizer()
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = (
        bpe.decode(bpe.encode(df, tok), tok)
        .withColumn("n", bpe.count_tokens(spark, F.col("text"), tok))
        .collect()
    )
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want
        assert r.n == len(want)
        assert r.decoded == plain.decode(want, skip_special_tokens=False) == (r.text or "")


def test_random_strings_encode_as_the_whole_text(plain):
    import random

    rng = random.Random(5)
    enc = FragmentEncoder(bpe.read_tokenizer())
    alphabet = [" ", " ", "\n", "\t", "'", "s", "t", "re", "!", "?", "9", "é", " ", "\x1c", "\x85", "the", "中", "."]
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 14)))
        got = memoryview(enc.encode(text)).cast("i").tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("blanks", [" " * 2_000_000, "\n" * 2_000_000, " \n\t\u3000\r\n" * 200_000])
def test_very_long_white_space(plain, blanks):
    enc = FragmentEncoder(bpe.read_tokenizer())
    for text in (blanks, f"one{blanks}two", f"one {blanks}'s {blanks}\x1c"):
        assert memoryview(enc.encode(text)).cast("i").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_incomplete_bytes_decode_as_the_tokenizer_does(spark, plain):
    ids = plain.encode("中\U0001f600", add_special_tokens=False).ids
    df = spark.createDataFrame([(ids[:1],), (ids[1:],), ([],), (None,)], "token_ids array<int>")
    got = [r.decoded for r in bpe.decode(df, bpe.read_tokenizer()).collect()]
    assert got == [plain.decode(ids[:1]), plain.decode(ids[1:]), "", ""]


def test_columns_of_the_same_name_are_replaced(spark):
    df = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id long, text string, decoded string, token_ids int")
    tok = bpe.read_tokenizer()
    (row,) = bpe.decode(bpe.encode(df, tok), tok).collect()
    assert row.decoded == row.text == "a b" and len(row.token_ids) == 2
    assert bpe.decode(bpe.encode(df.limit(0), tok), tok).count() == 0


def test_length_totals(spark):
    sizes = [0, 0, 3, 3, 3, 10, 5000, 5000, 9000, None]
    df = spark.createDataFrame([(s,) for s in sizes], "n_tokens long")
    rows = {r.n_tokens: r for r in lengths.limit_totals(lengths.length_histogram(df, F.col("n_tokens"))).collect()}
    full = [s or 0 for s in sizes]
    assert set(rows) == set(full)
    for limit, r in rows.items():
        assert r.n_docs == full.count(limit)
        assert r.docs_at_least == sum(s >= limit for s in full)
        assert r.tokens_at_least == sum(s for s in full if s >= limit)
        assert r.truncated_tokens == sum(min(s, limit) for s in full)
        assert r["quantile"] == pytest.approx(sum(s <= limit for s in full) / len(full))
    assert lengths.limit_totals(lengths.length_histogram(df.limit(0), F.col("n_tokens"))).count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.basename(bpe.BYTE_BPE_FILE) == bpe.BYTE_BPE_FILE
    assert bpe.read_tokenizer().startswith("{")
