"""WARC archives: round trips, revisits, and split reading of awkward bytes."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from bizreg.llm import warc
from bizreg.llm.jobs import archived_pages
from bizreg.llm.warc import parse, read_archives, write_archives


def packed(data: bytes, level: int = 6) -> bytes:
    gzip = zlib.compressobj(level, zlib.DEFLATED, 31)
    return gzip.compress(data) + gzip.flush()


@pytest.mark.parametrize("split", [16 << 20, 700])
def test_round_trip(spark, tmp_path, monkeypatch, split):
    monkeypatch.setattr(warc, "SPLIT_BYTES", split)
    long, noise = "é" * 600, "".join(chr(33 + i * i % 90) for i in range(300_000))
    pages = [(1, "http://a/1", long), (2, "http://a/ b\r\nX: 1", long), (3, None, long), (4, "http://a/4", "short"), (5, "http://a/5", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", noise), (9, "u", "a\r\n\r\nb\r\n\r\n"), (10, "u", noise), (4, "http://a/4", "short")]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    files = write_archives(df, f"{tmp_path}/archives")
    got = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_length"], bytes(r["payload"]).decode()) for r in read_archives(files).collect())
    refers = {1: 3, 2: 3, 8: 10}
    assert got == sorted(
        (f"<urn:page:{i}>", "revisit" if i in refers else "response", f"<urn:page:{refers[i]}>" if i in refers else None,
         len((h or "").encode()), "" if i in refers else h or "") for i, _, h in pages)


def test_damaged_and_foreign_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 1000)
    good = [packed(warc.record(i, "u", bytes([i]) * 3000, "d", 3000, None)) for i in range(5)]
    raw = packed(warc.record(9, "u", b"\x1f\x8b\x08 no record " * 300, "d", 4800, None), level=0)  # holds gzip's first bytes as they are
    data = b"\x1f\x8b\x08" + good[0] + packed(b"not a record") + good[1] + raw + good[2] + good[3][:-20]
    (tmp_path / "x.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(f"{tmp_path}/x.warc.gz", len(data)), (f"{tmp_path}/none", 0)], "path string, bytes long")
    got = {(r["record_id"], r["complete"]) for r in read_archives(files).collect()}
    assert got == {("<urn:page:0>", True), ("<urn:page:1>", True), ("<urn:page:9>", True), ("<urn:page:2>", True), ("<urn:page:3>", False)}
    assert read_archives(files.limit(0)).count() == 0
    assert parse(b"WARC/1.1\r\nA: b\r\n\r\nxyz")["payload"] == b"xyz"


def test_all_pages(spark, sf001):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    last = defaultdict(int)
    for i, html in pages:
        last[html] = max(last[html], i)
    got = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, sf001).collect()}
    assert got == {
        i: (len(h), hashlib.sha1(h).hexdigest(), *(("revisit", last[h]) if len(h) >= 1000 and last[h] != i else ("response", None))) for i, h in pages}


def test_pages_without_an_id(spark, tmp_path):
    long = "x" * 2000
    rows = [(None, "u", long), (None, "u", long), (None, None, None), (1, "u", long), (2, "u", long)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2000, "response", None)] * 2 + [(None, 0, "response", None), (1, 2000, "revisit", 2), (2, 2000, "response", None)], key=str)
