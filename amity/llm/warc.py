"""Web archives compressed with Zstandard (``.warc.zst``).

Such an archive is a row of Zstandard frames. The first one may be a
skippable frame with the dictionary that all others are compressed with; each
further frame holds one record, so a reader can start at any of them. Records
have WARC headers and a block: an HTTP response with its payload, or for a
page archived before only the HTTP headers and a reference to that record.

Tasks write archives to a folder and read them from there record by record,
so neither the size of an archive nor their number matters. Reading checks
every record and fails on the first that is damaged.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import sent_if_small

SUFFIX = ".warc.zst"

# Magic numbers of the frame with the dictionary, of a compressed frame and
# of a dictionary, as the formats define them.
DICTIONARY_FRAME = 0x184D2A5D
COMPRESSED_FRAME = 0xFD2FB528

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = (
    "record_id string, record_type string, target_uri string, captured_at timestamp, "
    "payload_digest string, payload_bytes bigint, refers_to string, payload binary"
)

# An archive is closed at this size, and another one begun.
ARCHIVE_BYTES = 1 << 30

# The dictionary is learnt from an archive's first records.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20

ROWS_AT_A_TIME = 100
READ_BYTES = 1 << 17


class DamagedArchive(ValueError):
    """A record that isn't what its headers say."""


def _header(name: str, value: str) -> bytes:
    # A line break would end the header early.
    return f"{name}: {' '.join(value.split())}\r\n".encode()


def _block_headers(n_payload: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % n_payload


def record_bytes(row: dict) -> bytes:
    """The record for a row of ``SCHEMA``."""
    block = _block_headers(row["payload_bytes"])
    head = [
        b"WARC/1.1\r\n",
        _header("WARC-Type", row["record_type"]),
        _header("WARC-Record-ID", f"<{row['record_id']}>"),
        _header("WARC-Date", row["captured_at"].astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        _header("WARC-Target-URI", row["target_uri"] or "about:blank"),
        _header("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()),
        _header("Content-Type", "application/http; msgtype=response"),
    ]
    if row["record_type"] == "revisit":
        head += [_header("WARC-Profile", IDENTICAL_PAYLOAD), _header("WARC-Refers-To", f"<{row['refers_to']}>")]
    else:
        block += row["payload"] or b""
    return b"".join([*head, b"Content-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"])


def _headers(lines: bytes, first: bytes) -> dict[str, str]:
    start, *rest = lines.split(b"\r\n")
    if not start.startswith(first):
        raise DamagedArchive(f"a header starts with {start[:40]!r}")
    pairs = (line.decode("utf-8").partition(":") for line in rest)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(value: str) -> str:
    """A SHA-1 digest, written in base 32 or as hex digits, as hex digits."""
    value = value.rpartition(":")[2]
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(record: bytes) -> tuple:
    """A row of ``SCHEMA`` from one record, after checking its headers, the
    lengths of block and payload, and the payload's digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    try:
        h = _headers(head, b"WARC/1.")
        kind, record_id, n_block = h["warc-type"], h["warc-record-id"], int(h["content-length"])
        captured_at = datetime.strptime(h["warc-date"][:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
        digest = _digest(h["warc-payload-digest"])
        if not found or len(rest) != n_block + 4 or rest[n_block:] != b"\r\n\r\n":
            raise DamagedArchive(f"{record_id} is not as long as its header says")
        http, _, payload = rest[:n_block].partition(b"\r\n\r\n")
        n_payload = int(_headers(http, b"HTTP/")["content-length"])
    except (KeyError, UnicodeDecodeError) as e:
        raise DamagedArchive(f"a header is missing or unreadable: {e}") from e
    if kind == "revisit":
        refers_to, payload = h.get("warc-refers-to", "").strip("<>"), None
        if not refers_to:
            raise DamagedArchive(f"{record_id} refers to no record")
    else:
        refers_to = None
        if len(payload) != n_payload or hashlib.sha1(payload).hexdigest() != digest:
            raise DamagedArchive(f"{record_id} has another payload than its headers say")
    return record_id.strip("<>"), kind, h.get("warc-target-uri"), captured_at, digest, n_payload, refers_to, payload


def learnt_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few."""
    samples = [r[:4096] for r in records]
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_records(records, out, limit: int = ARCHIVE_BYTES) -> bytes | None:
    """Write one archive from an iterator of records to a binary file, until
    it has ``limit`` bytes or the records end. The last record taken is
    returned if it no longer fitted."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    learnt = learnt_dictionary(first)
    if learnt:
        content = zstandard.ZstdCompressor().compress(learnt.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    coder = zstandard.ZstdCompressor(dict_data=learnt, write_checksum=True)
    for record in first:
        out.write(coder.compress(record))
    while out.tell() < limit and (record := next(records, None)) is not None:
        out.write(coder.compress(record))
    return next(records, None)


def read_records(file):
    """The records of an archive, one frame at a time."""
    held = file.read(READ_BYTES)
    dictionary = None
    if len(held) >= 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", held[4:8])[0]
        content = held[8:] + file.read(max(0, size + 8 - len(held)))
        if len(content) < size:
            raise DamagedArchive("the dictionary is cut off")
        content, held = content[:size], content[size:]
        if struct.unpack("<I", content[:4])[0] == COMPRESSED_FRAME:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held or (held := file.read(READ_BYTES)):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                break
            held = file.read(READ_BYTES)
            if not held:
                raise DamagedArchive("the last record is cut off")
        held = frame.unused_data
        yield b"".join(parts)


def page_records(pages: DataFrame, captured_at: Column | None = None, min_bytes: int = 1000) -> DataFrame:
    """A record (a row of ``SCHEMA``) for every row of ``pages``, which has
    ``page_id, url, html``. The payload is the page in UTF-8, empty if null.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    largest ``page_id`` is archived as a ``response`` (all of its rows, if it
    is repeated) and the others as ``revisit`` records that refer to it.
    Shorter pages are all responses. ``captured_at`` is the present by default.
    """
    named = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("unknown")))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")}
    )
    repeated = (
        full.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("_digest", "_first")
    )
    again = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return full.join(sent_if_small(repeated), F.col("payload_digest") == F.col("_digest"), "left").select(
        named(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        (F.current_timestamp() if captured_at is None else captured_at).alias("captured_at"),
        "payload_digest",
        "payload_bytes",
        F.when(again, named(F.col("_first"))).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> int:
    """Add archives with ``records`` (rows of ``SCHEMA``, only ``refers_to``,
    ``target_uri`` and ``payload`` may be null) to the folder ``path``, which
    all executors must reach. Returns how many archives were added.

    Tasks write to a folder of their own inside. Archives are moved to
    ``path`` when all are complete, and those of failed attempts are deleted.
    """
    where, folder = fs.FileSystem.from_uri(path)
    waiting = f"{folder}/_writing-{uuid.uuid4().hex}"

    def written(batches):
        where, _ = fs.FileSystem.from_uri(path)
        slices = (b.slice(i, ROWS_AT_A_TIME) for b in batches for i in range(0, b.num_rows, ROWS_AT_A_TIME))
        records = (record_bytes(row) for some in slices for row in some.to_pylist())
        ahead = next(records, None)
        while ahead is not None:
            name = f"{uuid.uuid4().hex}{SUFFIX}"
            with where.open_output_stream(f"{waiting}/{name}", compression=None) as out:
                ahead = write_records(chain([ahead], records), out)
            yield pa.RecordBatch.from_pydict({"name": [name]})

    where.create_dir(waiting)
    try:
        names = [row["name"] for row in records.mapInArrow(written, "name string").collect()]
        for name in names:
            where.move(f"{waiting}/{name}", f"{folder}/{name}")
    finally:
        where.delete_dir(waiting)
    return len(names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in the folder ``path``, as ``SCHEMA``.
    Any damaged record fails the job that reads it."""

    def parsed(batches):
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for uri in (uri for b in batches for uri in b.column("path").to_pylist()):
            where, file_path = fs.FileSystem.from_uri(uri)
            with where.open_input_stream(file_path, compression=None) as file:
                records = map(parse_record, read_records(file))
                while rows := list(islice(records, ROWS_AT_A_TIME)):
                    yield pa.RecordBatch.from_arrays(list(map(_column, zip(*rows), names)), names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(path)
    return files.select("path").mapInArrow(parsed, SCHEMA)


def _column(values: tuple, name: str) -> pa.Array:
    kinds = {"captured_at": pa.timestamp("us", "UTC"), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.array(values, kinds.get(name, pa.string()))
