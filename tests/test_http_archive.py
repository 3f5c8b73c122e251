"""Fetching the archive with made-up services in place of the real one (no server)."""

from __future__ import annotations

import json
import time

import pytest

from newsgauge.functions.months import month_frame
from newsgauge.plans.archive_jobs import backfill_messages
from newsgauge.sources.archive import response_status
from newsgauge.sources.http_archive import ArchiveRequest, answer, archive_source, fetch_archive, month_requests


def make_stub():
    """A stub fetcher, built in a function so it ships to the workers by value."""
    def stub_fetch(request, timeout):
        # Made-up archive responses: December is rate-limited, the rest hold one doc.
        month = request.month
        if request.path == "/2021/12.json" and request.key == "k":
            return 429, '{"fault": {"faultstring": "Too many requests"}}'
        doc = {"_id": f"urn:test:{month}", "abstract": "war", "keywords": [{"value": "NATO"}],
               "pub_date": "2022-01-05T10:00:00+0000"}
        return 200, json.dumps({"status": "OK", "response": {"docs": [doc], "meta": {"hits": 1}}})
    return stub_fetch


def test_batch_read_one_partition_per_month(spark):
    spark.dataSource.register(archive_source(make_stub()))
    df = (spark.read.format("news_archive").option("url", "https://archive.example/svc")
          .option("api.secret", "k").option("first", "2021-11").option("last", "2022-02").load())
    secret_plan = (spark.read.format("news_archive").option("url", "https://archive.example/svc")
                   .option("api.secret", "made-up-key-7731").option("first", "2021-11").option("last", "2021-11")
                   .load()._jdf.queryExecution().toString())
    assert "made-up-key-7731" not in secret_plan
    assert df.rdd.getNumPartitions() == 4
    status = {(r["year"], r["month"]): (r["good"], r["n_docs"]) for r in response_status(df).collect()}
    assert status == {(2021, 11): (True, 1), (2021, 12): (False, None), (2022, 1): (True, 1), (2022, 2): (True, 1)}
    msgs = backfill_messages(df, (2021, 11), (2022, 2))
    assert sorted(r["_id"] for r in msgs.collect()) == ["urn:test:1", "urn:test:11", "urn:test:2"]
    plan = df._jdf.queryExecution().toString()
    assert "api-key=k" not in plan and "'k'" not in plan


def test_months_are_validated(spark):
    import pytest
    spark.dataSource.register(archive_source(make_stub()))
    with pytest.raises(Exception):
        (spark.read.format("news_archive").option("url", "https://archive.example/svc")
         .option("first", "2022-05").option("last", "2022-02").load().count())


def make_fresh_stub():
    """A stub whose one document is published now, so it passes recency."""
    def stub_fetch(request, timeout):
        import datetime as dt
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+0000")
        # Made-up live document.
        doc = {"_id": "urn:test:live", "abstract": "war", "keywords": [{"value": "NATO"}], "pub_date": now}
        return 200, json.dumps({"status": "OK", "response": {"docs": [doc], "meta": {"hits": 1}}})
    return stub_fetch


def make_faulty(log, fail_in=None):
    """A service that fails in a different way each month and notes every request in the folder ``log``."""
    def service(request, timeout):
        import http.client
        import uuid
        from pathlib import Path

        # Made-up answers and faults.
        assert request.key == "k"
        Path(log, f"{request.year}-{request.month}-{uuid.uuid4().hex}").touch()
        if fail_in == (request.year, request.month):
            import os
            os._exit(1)  # the executor's Python process is lost
        if request.month == 1:
            raise http.client.IncompleteRead(b"cut")
        if request.month == 2:
            time.sleep(60)
        if request.month == 3:
            return 502, "<html>bad gateway</html>"
        if request.month == 4:
            raise RuntimeError("https://archive.example/2022/4.json?api-key=k")
        doc = {"_id": f"urn:test:{request.month}", "abstract": "war", "keywords": [{"value": "NATO"}, {"value": None}], "pub_date": None}
        return 200, json.dumps({"response": {"docs": [doc] * request.number}})
    return service


def test_every_failure_is_a_row(spark, tmp_path):
    requests = month_requests(month_frame(spark, (2022, 1), (2022, 5)))
    began = time.monotonic()
    found = {r["month"]: r for r in fetch_archive(requests, make_faulty(str(tmp_path)), "k", timeout=3).collect()}
    assert time.monotonic() - began < 40
    assert {m: r["status"] for m, r in found.items()} == {1: None, 2: None, 3: 502, 4: None, 5: 200}
    assert all("api-key" not in str(r) for r in found.values()) and found[5]["path"] == "/2022/5.json"


def test_the_deadline_covers_the_whole_request():
    began = time.monotonic()
    assert answer(lambda request, timeout: time.sleep(5), ArchiveRequest(2022, 1), 0.2) == (None, None)
    assert time.monotonic() - began < 2
    assert "made-up" not in repr(ArchiveRequest(2022, 1, key="made-up"))


def test_a_recovered_poll_returns_the_same_responses(spark, tmp_path):
    source = archive_source(lambda request, timeout: (200, str(time.time_ns())))
    reader = source({"url": "u", "log": str(tmp_path / "polls"), "horizon": "1800"}).streamReader(None)
    start, end = reader.initialOffset(), reader.latestOffset()
    read = lambda: [row for part in reader.partitions(start, end) for row in reader.read(part)]
    first = read()
    assert first and read() == first
    assert reader.partitions(end, end) == []
    with pytest.raises(ValueError, match="log"):
        source({"url": "u"}).streamReader(None)
