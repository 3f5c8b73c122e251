"""Archives of web pages: what is written is read back, whole or in part. The pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from newsgauge.llm import web_archive

LONG = "<html>" + "long page é " * 20 + "</html>"
PAGES = [(7, "http://a.example/1", LONG), (3, "http://a.example/ü x", LONG), (9, None, LONG), (4, "http://b.example/", "short"),
         (5, "http://b.example/2", "short"), (6, "http://c.example/\r\nX: y", None), (8, "", ""), (-2, "http://d.example/", "d\r\n\r\n" * 40),
         (11, "u", "z" * 100), (10, "u", "z" * 100), (12, "u", "y" * 99), (13, "u", "y" * 99), (14, "http://e.example/", "日本" * 300_000)]


def pages_of(spark, rows=PAGES):
    return spark.createDataFrame([(*row, "x", 5) for row in rows], "page_id long, url string, html string, digest string, offset int").repartition(4)


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        if len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, _, html in rows:
        payload = (html or "").encode()
        other = first.get(html, page_id)
        yield (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *(("response", None) if other == page_id else ("revisit", other)))


def test_pages_read_back_from_their_archives(spark):
    found = {tuple(r) for r in web_archive.archive_report(pages_of(spark)).collect()}
    assert found == set(expected(PAGES))
    assert web_archive.archive_report(pages_of(spark, PAGES[:1]).limit(0)).count() == 0


def test_any_selection_is_read_through_the_index(spark, tmp_path):
    index = web_archive.write_archives(pages_of(spark), f"file://{tmp_path}/archive", date="2024-01-01T00:00:00Z")
    chosen = web_archive.read_records(index.where("page_id IN (7, 3, -2, 6)"), f"file://{tmp_path}/archive")
    found = {r["page_id"]: r for r in chosen.collect()}
    assert set(found) == {7, 3, -2, 6}
    assert bytes(found[3]["payload"]).decode() == LONG and found[7]["payload"] is None and found[7]["refers_to"] == 3
    assert found[6]["url"] == "http://c.example/\r\nX: y" and found[6]["payload"] == b""
    # Each file is a plain gzip file of WARC records, and the index names every byte of it.
    for name, size in index.groupBy("file").agg(F.sum("length")).collect():
        data = (tmp_path / "archive" / name).read_bytes()
        assert len(data) == size and gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_copies_beyond_the_largest_groups_are_found(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "_HOT_GROUPS", 2)
    rows = [(i, "u", f"{i % 7:0200d}") for i in range(60)] + [(100, "u", "w" * 150), (100, "u", "w" * 150), (None, "u", "w" * 150)]
    found = web_archive.with_first_copies(pages_of(spark, rows)).collect()
    assert {(r["page_id"], r["refers_to"]) for r in found} == {(i, i % 7 if i >= 7 else None) for i in range(60)} | {(100, None), (None, None)}
    assert len(found) == 63
