import glob
import hashlib
import struct

import pytest
from pyspark.errors import PythonException

from amity.llm import warc

PAGES = "page_id long, url string, html string, record_id string"


def _pages(spark):
    """Made-up pages: copies, a short copy, null fields and repeated rows."""
    long, other = "<p>ä long page</p>" * 100, "<p>another</p>" * 200
    rows = [
        (1, "http://a.example/1", long), (2, "http://a.example/2", long), (7, "http://a.example/7\r\nX: y", long),
        (3, None, "short"), (4, "http://a.example/4", "short"), (5, "http://a.example/5", None), (6, "", ""),
        (8, "http://a.example/8", other), (8, "http://a.example/8", other), (9, "u", "\r\n\r\n" * 400),
        (10, "u", "y" * 3_000_000), (None, "u", long),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], PAGES)


def test_pages_come_back_from_their_archives(spark, scratch):
    path = f"{scratch}/archives"
    pages = _pages(spark)
    assert warc.write_archives(warc.page_records(pages), path) > 0
    found = {}
    for r in warc.read_archives(spark, path).collect():
        found.setdefault(r.record_id.rpartition(":")[2], []).append(r)
    assert sum(map(len, found.values())) == 12
    for page in pages.collect():
        text = (page.html or "").encode()
        for r in found[str(page.page_id) if page.page_id else "unknown"]:
            assert (r.payload_bytes, r.payload_digest) == (len(text), hashlib.sha1(text).hexdigest())
            again = page.page_id in (1, 2, None)
            assert r.record_type == ("revisit" if again else "response")
            assert r.refers_to == ("urn:page:7" if again else None)
            assert (bytes(r.payload) if r.payload is not None else None) == (None if again else text)
    assert found["7"][0].target_uri == "http://a.example/7 X: y"


def test_archives_are_added_and_none_is_left_unfinished(spark, scratch):
    path = f"{scratch}/archives"
    for _ in range(2):
        warc.write_archives(warc.page_records(_pages(spark)), path)
    assert warc.read_archives(spark, path).count() == 24
    assert not glob.glob(f"{path}/_writing*")


def test_no_pages_give_no_records(spark, scratch):
    path = f"{scratch}/archives"
    warc.write_archives(warc.page_records(spark.createDataFrame([], PAGES)), path)
    assert warc.read_archives(spark, path).count() == 0


def _records(n):
    from datetime import datetime, timezone

    for i in range(n):
        payload = b"<p>page %d of a site</p>" % i * 120
        yield warc.record_bytes({
            "record_id": f"urn:page:{i}", "record_type": "response", "target_uri": None,
            "captured_at": datetime(2024, 1, 2, tzinfo=timezone.utc), "payload": payload,
            "payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
        })


def test_a_dictionary_leads_the_archive_and_decodes_every_record(tmp_path):
    path = tmp_path / "one.warc.zst"
    with path.open("wb") as out:
        assert warc.write_records(_records(2000), out) is None
    assert struct.unpack("<I", path.read_bytes()[:4])[0] == warc.DICTIONARY_FRAME
    with path.open("rb") as file:
        assert list(warc.read_records(file)) == list(_records(2000))


def test_an_archive_ends_at_its_limit_and_no_record_is_lost(tmp_path):
    records, ahead, found = _records(2000), None, []
    while True:
        with (tmp_path / "part").open("wb") as out:
            rest = iter([ahead, *records] if ahead else records)
            ahead, records = warc.write_records(rest, out, limit=100_000), rest
        with (tmp_path / "part").open("rb") as file:
            found += warc.read_records(file)
        if ahead is None:
            break
    assert found == list(_records(2000))


@pytest.mark.parametrize("damage", [
    lambda r: r.replace(b"page 0", b"page 1"),
    lambda r: r[:-1],
    lambda r: r.replace(b"WARC-Type", b"WARC-Kind"),
    lambda r: r.replace(b"WARC/1.1", b"WORC/1.1"),
    lambda r: r.replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 1"),
])
def test_damaged_records_are_refused(damage):
    with pytest.raises(warc.DamagedArchive):
        warc.parse_record(damage(next(_records(1))))


def test_reading_a_cut_off_archive_fails(spark, scratch):
    path = f"{scratch}/archives"
    warc.write_archives(warc.page_records(_pages(spark)).coalesce(1), path)
    name = glob.glob(f"{path}/*.warc.zst")[0]
    content = open(name, "rb").read()
    with open(name, "wb") as out:
        out.write(content[:-20])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, path).collect()
