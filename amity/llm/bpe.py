"""Byte-pair encoding and decoding of whole texts.

Merging bytes into tokens never crosses a pair of bytes that no token of the
vocabulary contains side by side. Such pairs mark certain cuts. The text is
split there, every fragment is encoded on its own, and the ids are put back
together; fragments repeat (most are one word with the space before it), so
a task encodes each of them once and looks it up afterwards.

Cuts are made only between a visible character and the white space after it.
The tokenizer's own splitting rules start afresh at these places, so the
fragments' ids joined are the ids of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Texts coded at a time, so a task holds few ids and decoded texts at once.
TEXTS_AT_A_TIME = 200

# Fragments a task remembers; beyond this it starts again from none. The
# result does not depend on it.
REMEMBERED_FRAGMENTS = 120_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text. ``path`` is the file; by default
    ``BYTE_BPE_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, take the letters from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(spec: dict) -> list[bytes]:
    """What each token id decodes to."""
    letters = byte_letters()
    out = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    out |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [out.get(i, b"") for i in range(max(out) + 1)]


def certain_cuts(tokens: list[bytes]) -> str:
    """A pattern that matches one fragment, up to the next certain cut.

    Cuts lie before a space or line break, after a visible character of one
    or two bytes whose last byte no token holds right before that space or
    line break.
    """
    inside = {pair for t in tokens for pair in zip(t, t[1:])}
    short = [c for c in map(chr, range(0x21, 0x800)) if not c.isspace()]
    ends = {c: c.encode()[-1] for c in short}
    blanks = [w for w in " \n" if any((b, ord(w)) not in inside for b in ends.values())]
    if not blanks:
        return "(?s:.+)"
    before = "".join(re.escape(c) for c in short if all((ends[c], ord(w)) not in inside for w in blanks))
    cut = "".join(blanks)
    return rf"(?s:.)(?:[^{cut}]+|(?<![{before}])[{cut}])*+"


# How a byte-level vocabulary of this kind splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space long enough to be cut out. It is a token of the split above but
# for its last character, if something follows, and the split, which goes back
# a character at a time to find out, can do so about a million times at most.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")


def merge_ranks(spec: dict, tokens: list[bytes]) -> dict[bytes, int]:
    """Each ordinary token's id, which must also be its place in the order
    of merging."""
    model = spec["model"]
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made):
        raise ValueError("the vocabulary is not numbered in the order of its merges")
    special = {t["id"] for t in spec["added_tokens"]}
    return {t: i for i, t in enumerate(tokens) if t and i not in special}


class FragmentEncoder:
    """Encodes texts fragment by fragment, remembering the fragments."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        tokens = token_bytes(spec)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = merge_ranks(spec, tokens)
        self.coder = lambda split: tiktoken.Encoding(
            "vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens=special
        )
        self.split_ids = partial(self.coder(SPLIT_PATTERN).encode, allowed_special="all")
        self.fragments = re.compile(certain_cuts(tokens)).findall
        self.known: dict[str, bytes] = {}

    @cached_property
    def unsplit_ids(self):
        """Encodes long white space; few texts need this second coder."""
        return self.coder("(?s:.+)").encode_ordinary

    def ids(self, part: str) -> list[int]:
        found, start = [], 0
        for run in LONG_BLANKS.finditer(part):
            end = run.end() - (run.end() < len(part))
            found += self.split_ids(part[start : run.start()]) + self.unsplit_ids(part[run.start() : end])
            start = end
        return found + self.split_ids(part[start:])

    def pieces(self, text: str) -> list[bytes]:
        """Each fragment's ids as 32-bit integers."""
        parts = self.fragments(text)
        if new := list(set(parts).difference(self.known)):
            if len(self.known) > REMEMBERED_FRAGMENTS:
                self.known = {}
                new = list(set(parts))
            for part in new:
                self.known[part] = array("i", self.ids(part)).tobytes()
        return list(map(self.known.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces(text))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> FragmentEncoder:
    return FragmentEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def _token_bytes(tokenizer_json: str) -> list[bytes]:
    return token_bytes(json.loads(tokenizer_json))


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text as ``array<int>`` in the
    column ``ids``, which replaces any of that name. Null encodes as empty.

    Texts holding a special token's string get that token's id, as the
    tokenizer does by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def coded(batches):
        enc = _encoder(shared.value)
        for part in _slices(batches):
            found = [enc.encode(t) if t else b"" for t in part.column(text).to_pylist()]
            ends = np.cumsum([0, *(len(c) // 4 for c in found)], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield _with_column(part, ids, pa.ListArray.from_arrays(pa.array(ends), flat))

    return docs.mapInArrow(coded, _schema_with(docs, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each ``array<int>`` stands for in the
    column ``text``, which replaces any of that name.

    Special tokens are written out, bytes that are no valid UTF-8 become
    U+FFFD, and null decodes as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def texts(batches):
        look = _token_bytes(shared.value).__getitem__
        for part in _slices(batches):
            lists = part.column(ids)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            found = [b"".join(map(look, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield _with_column(part, text, pa.array(found, pa.string()))

    return docs.mapInArrow(texts, _schema_with(docs, text, T.StringType()))


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            yield batch.slice(start, TEXTS_AT_A_TIME)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), values], [*(batch.schema.names[i] for i in kept), name]
    )


def _schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def count_tokens(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """Number of ids (bigint) of each whole text; null and empty have 0."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def lengths(texts: pa.Array) -> pa.Array:
        enc = _encoder(shared.value)
        return pa.array([len(enc.encode(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return F.arrow_udf(lengths, "bigint")(text)
