"""Web pages as WARC archives that are read through an index.

Writers put one gzip member per record into WARC 1.1 files and return an index
row for it: file, offset, length, URL and digest.  The index is what counts: a
file that a lost task left behind is named nowhere in it.  Readers take any
selection of index rows, sort it by file and offset, and fetch neighbouring
records with one read.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.session import materialize, new_run_dir

INDEX_SCHEMA = "page_id long, url string, digest string, file string, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, digest string, "
                 "payload_bytes long, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_MARKS = "%/:?#[]@!$&'()*+,;=~-._"
_HOT_GROUPS = 1000
_READ_BYTES = 8 << 20
_GAP_BYTES = 64 << 10
_FILE_BYTES = 1 << 30
_TASK_BYTES = 32 << 20
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def with_first_copies(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload) and ``refers_to``: the smallest ``page_id`` with an equal payload.

    ``refers_to`` is null for that page itself, and for payloads under
    ``least_bytes``.  The largest groups of copies, of which there are a bounded
    number, are broadcast; any other group is small enough to meet in one task.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                        F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("html") >= least_bytes
    groups = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    groups = materialize(groups.where("copies > 1"), "page_copies")
    hot = groups.orderBy(F.desc("copies"), "digest").limit(_HOT_GROUPS)
    hot = hot.select("digest", F.col("first").alias("hot_first"))
    rows = rows.join(F.broadcast(hot), "digest", "left")
    # Pages that look for nothing get a key of their own, which spreads them.
    own = F.concat_ws("/", "digest", "page_id", "url")
    rows = rows.withColumn("key", F.when(large & F.col("hot_first").isNull(), F.col("digest")).otherwise(own))
    rows = rows.join(groups.select(F.col("digest").alias("key"), "first"), "key", "left")
    first = F.when(large, F.coalesce("hot_first", "first"))
    return rows.select("page_id", "url", "html", "digest", F.when(first != F.col("page_id"), first).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of the page, but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=_URL_MARKS)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, date: str | None = None) -> DataFrame:
    """Write a record for every page into archives under ``folder`` and return their index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null ``html`` is an empty payload.  A payload of ``least_bytes``
    or more is stored once, with the smallest ``page_id`` that has it; the other
    pages get a ``revisit`` record.  Rows that share that smallest id all store
    it.  ``date`` is the capture time in UTC, now by default.  No pages give an
    empty index.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None or at >= _FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.compress(_record(page_id, url, html, digest, refers_to, date), 6, mtime=0)
                    out.write(member)
                    rows.append((page_id, url, digest, name, at, len(member)))
                    at += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _INDEX.types, strict=True)],
                                                     schema=_INDEX)
        finally:
            if out is not None:
                out.close()

    rows = with_first_copies(pages, least_bytes).withColumn("html", F.col("html").cast("binary"))
    return materialize(rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, INDEX_SCHEMA), "archive_index")


_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()),
                    ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder's URI or path, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _parse(record: bytes, url: str | None) -> tuple:
    """A record's row of ``RECORD_SCHEMA``."""
    head, block = record.split(b"\r\n\r\n", 1)
    found = {k.lower(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    http, payload = block[:int(found[b"content-length"])].split(b"\r\n\r\n", 1)
    size = int(dict(_HEADER.findall(http + b"\r\n"))[b"Content-Length"])
    page = [re.fullmatch(r"<urn:page:(-?\d*)>", found.get(k, "<urn:page:>"))[1] for k in (b"warc-record-id", b"warc-refers-to")]
    own, other = (int(p) if p else None for p in page)
    kind = found[b"warc-type"]
    return (own, url, kind, other, found[b"warc-payload-digest"].removeprefix("sha256:"), size,
            payload if kind == "response" else None)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows, all or any selection, from the archives under ``folder``.

    Returns per record ``page_id``, ``url``, ``record_type``, ``refers_to``,
    the ``digest`` and ``payload_bytes`` of its full payload, and ``payload``,
    which is null for a revisit.  Records that lie at most 64 KB apart are
    fetched together, up to 8 MB at a time.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        name, source = None, None

        def read(run: list[dict]) -> pa.RecordBatch:
            nonlocal name, source
            if run[0]["file"] != name:
                name = run[0]["file"]
                source = files.open_input_file(f"{root}/{name}")
            start = run[0]["offset"]
            data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            rows = [_parse(gzip.decompress(data[r["offset"] - start:r["offset"] - start + r["length"]]), r["url"]) for r in run]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RECORDS.types, strict=True)],
                                              schema=_RECORDS)

        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if run and (row["file"] != run[0]["file"] or row["offset"] + row["length"] - run[0]["offset"] > _READ_BYTES
                            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > _GAP_BYTES):
                    yield read(run)
                    run = []
                run.append(row)
        if run:
            yield read(run)

    size = index.agg(F.sum("length")).first()[0] or 0
    places = index.select("url", "file", "offset", "length")
    places = places.repartitionByRange(1 + size // _TASK_BYTES, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(fetch, RECORD_SCHEMA)


def archive_report(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives, read them back, and tell per page what its record holds.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, also for
    a revisit, whose ``refers_to`` is the page that stores it.
    """
    folder = folder or new_run_dir(pages.sparkSession, "web_archive")
    records = read_records(write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
                          "record_type", "refers_to")
