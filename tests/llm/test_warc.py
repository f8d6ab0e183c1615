import gzip
import hashlib
import random

import pytest

from tessera.llm import warc


def test_pages_come_back_from_splits_of_any_size(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    big = rng.randbytes(90_000).hex()
    pages = [(1, "http://a/é x\r\n", "x" * 1000), (5, None, "x" * 1000), (3, "u", "x" * 1000),
             (2, "u", "y" * 999), (4, "u", "y" * 999), (6, "u", None), (7, "u", ""), (8, "u", big), (9, "u", big)]
    # Text that looks like the beginning of records, made up for the test.
    pages += [(i, "u", "WARC/1.0\r\n\r\n\x1f\x8b\x08 é" + rng.randbytes(i * 7).hex()) for i in range(10, 80)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    files = warc.write_archives(table).cache()
    want = {}
    for page, _, html in pages:
        data = (html or "").encode()
        same = max(p for p, _, h in pages if h == html) if len(data) >= 1000 else page
        want[page] = (len(data), hashlib.sha1(data).hexdigest(), "response" if same == page else "revisit",
                      None if same == page else same)
    for size in (777, 50_000, warc.SPLIT_BYTES):
        got = warc.read_archives(files, size).collect()
        assert len(got) == len(pages)
        assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
        assert all(bytes(r.payload).decode() == (dict((p, h) for p, _, h in pages)[r.page_id] or "")
                   for r in got if r.record_type == "response")


def test_damaged_content_is_reported():
    good = warc.record(1, "u", b"abc", hashlib.sha1(b"abd").hexdigest(), None, "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse_record(gzip.decompress(good))


def test_empty_table(spark):
    files = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert warc.read_archives(files).count() == 0
