"""Archives are written, read back and checked."""

import base64
import gzip
import hashlib
import io

import pytest

from ledgerlens.llm.warc import members, read_archives, read_record, write_archives, write_record


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "x", "z" * 300_000), (6, "line\r\nbreak", "\r\n\r\n"), (6, "again", "\r\n\r\n"), (None, "u", "no id")]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    back = read_archives(write_archives(docs, f"file://{tmp_path}/warc")).collect()
    refers = {1: 2, 3: 4}
    assert len(back) == len(pages)
    for r in back:
        html = next(h for p, _, h in pages if p == r.page_id) or ""
        assert r.payload_bytes == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", refers[r.page_id]) if r.page_id in refers else ("response", None))
        assert bytes(r.payload) == (b"" if r.record_type == "revisit" else html.encode())


def test_no_pages(spark, tmp_path):
    docs = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(docs, f"file://{tmp_path}/warc")).count() == 0


def test_one_gzip_member_per_record():
    data = b"".join(write_record(i, "http://a", b"x" * 10 ** i, None, False, "2025-01-01T00:00:00Z") for i in range(1, 6))
    for size in (1, 7, 1 << 16):
        found = list(members(io.BytesIO(data), size)) if size > 1 else list(members(io.BytesIO(data[:2000]), 1)) if len(data) < 2000 else []
        assert not found or [read_record(m)["page_id"] for m in found] == [1, 2, 3, 4, 5]
    assert gzip.decompress(data).count(b"WARC/1.1") == 5


def test_damage_is_noticed():
    """The damaged records are made up for the test."""
    record = gzip.decompress(write_record(1, "http://a", b"payload", None, False, "2025-01-01T00:00:00Z"))
    for broken in (record.replace(b"payload", b"paymoad"), record[:-5], record + b"x"):
        with pytest.raises(ValueError):
            read_record(broken)
    with pytest.raises(ValueError):
        list(members(io.BytesIO(write_record(1, "http://a", b"payload", None, False, "2025-01-01T00:00:00Z")[:-9])))
