"""Store maintenance and archive jobs against brute-force versions and
round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from newsgauge.functions.articles import ARTICLE_FIELDS, with_article
from newsgauge.plans import archive_jobs, pipeline, store_jobs, topic_jobs
from newsgauge.session import new_run_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


FIELDS = ("abstract", "lead_paragraph", "head_main", "pub_date", "timestamp", "keywords", "relativity")


def fold_changes(events):
    """Apply change events one by one per document, in (clusterTime, token) order."""
    seen, docs = set(), {}
    for e in sorted(events, key=lambda e: (e["clusterTime"], e["token"])):
        if e["token"] in seen:
            continue
        seen.add(e["token"])
        key, op = e["documentKey"]["_id"], e["operationType"]
        if op in ("insert", "replace"):
            docs[key] = {f: e["fullDocument"][f] for f in FIELDS}
        elif op == "delete":
            docs.pop(key, None)
        elif op == "update" and key in docs:
            upd = e["updateDescription"]
            for f, v in json.loads(upd["updatedFields"] or "{}").items():
                if f in FIELDS:
                    docs[key][f] = v
            for f in upd["removedFields"] or []:
                if f in FIELDS:
                    docs[key][f] = None
    return docs


def test_changes_apply_equals_sequential_fold(spark, tables):
    events = [r.asDict(recursive=True) for r in spark.read.parquet(f"{tables}/store_changes.parquet").collect()]
    want = fold_changes(events)
    got = {r["_id"]: r.asDict(recursive=True) for r in store_jobs.store_changes_apply(spark, tables).collect()}
    assert set(got) == set(want)
    for k, doc in want.items():
        for f in FIELDS:
            assert got[k][f] == doc[f], (k, f)


def test_compaction_keeps_one_row_per_id(spark, tables):
    got = store_jobs.store_compaction(spark, tables)
    store = spark.read.parquet(f"{tables}/result_store.parquet")
    assert got.count() == store.select("_id").distinct().count() == got.select("_id").distinct().count()


def test_upsert_prefers_incoming_and_is_repeatable(spark, tables):
    a = store_jobs.store_upsert_scores(spark, tables)
    b = store_jobs.store_upsert_scores(spark, tables)
    assert spark_rows(a) == spark_rows(b)
    inc = store_jobs.incoming_scores(spark, tables).select("_id").distinct().count()
    assert a.where(F.col("origin") == "incoming").count() == inc
    old = spark.read.parquet(f"{tables}/result_store.parquet").select("_id")
    ids = old.union(store_jobs.incoming_scores(spark, tables).select("_id")).distinct().count()
    assert a.count() == ids == a.select("_id").distinct().count()


def test_backfill_messages_parse_back_to_the_documents(spark, tables):
    out = archive_jobs.archive_backfill_publish(spark, tables)
    for r in out.limit(50).collect():
        doc = json.loads(r["value"])
        assert doc.get("_id") == r["_id"]
    with pytest.raises(ValueError):
        archive_jobs.archive_backfill_publish(spark, tables, (2022, 5), (2022, 2))


def test_archive_to_topic_round_trips_the_rows(spark, tables):
    msgs = archive_jobs.archive_to_topic(spark, tables)
    back = with_article(msgs.select(F.col("value").cast("string").alias("t")), "t")
    rows = archive_jobs.archive_month_select(spark, tables).select(*ARTICLE_FIELDS)
    assert spark_rows(back) == spark_rows(rows)


def test_archive_landing_rerun_replaces_months(spark, tables):
    from newsgauge.sources.tables import read_table
    run = new_run_dir(spark, "landing_test")
    responses = read_table(spark, tables, "archive_responses")
    table = archive_jobs.land_archive(responses, run)
    first = archive_jobs.landed_archive(spark, table).count()
    archive_jobs.land_archive(responses, run)
    assert archive_jobs.landed_archive(spark, table).count() == first
    docs = archive_jobs.archive_docs_unnest(spark, tables).where(F.col("request_kind") == "archive")
    assert first == docs.count()
    failed = archive_jobs.archive_response_status(spark, tables).where(
        (F.col("request_kind") == "archive") & ~F.col("good"))
    got = sorted(tuple(r) for r in archive_jobs.landed_failures(spark, table).select("response_id", "status").collect())
    assert got == sorted(tuple(r) for r in failed.select("response_id", "status").collect())


def test_archive_landing_replaces_what_a_month_held_before(spark):
    # Made-up responses: a good month, then one that fails, then one without documents.
    bodies = ['{"response": {"docs": [{"_id": "a"}, {"_id": "b"}]}}', '{"fault": "quota"}', '{"response": {"docs": []}}',
              '{"response": {"docs": [{"_id": "c"}]}}']
    run, seen = new_run_dir(spark, "landing_changes"), []
    for body in bodies:
        responses = spark.createDataFrame(
            [(1, "archive", 2021, 11, 200, body)], "response_id long, request_kind string, year int, month int, status int, body string")
        table = archive_jobs.land_archive(responses, run)
        seen.append((archive_jobs.landed_archive(spark, table).count(), archive_jobs.landed_failures(spark, table).count()))
    assert seen == [(2, 0), (0, 1), (0, 0), (1, 0)]


def test_archive_landing_types_documents_like_the_parser(spark, tables):
    landed = archive_jobs.archive_landing(spark, tables)
    docs = archive_jobs.archive_docs_unnest(spark, tables).where(F.col("request_kind") == "archive")
    want = with_article(docs, "doc", keep=("response_id", "doc_index"))
    assert spark_rows(landed.select("response_id", "doc_index", *ARTICLE_FIELDS)) == spark_rows(want)


def test_topic_landing_splits_every_message_once(spark, tables):
    run = new_run_dir(spark, "topic_landing_test")
    msgs = spark.read.parquet(f"{tables}/topic_messages.parquet")
    table = topic_jobs.land_topic(msgs, run)
    a, q = topic_jobs.landed_articles(spark, table), topic_jobs.landed_quarantine(spark, table)
    assert a.count() + q.count() == msgs.count()
    assert a.join(q, ["partition", "offset"]).count() == 0
    fails = topic_jobs.message_parse_failures(spark, tables)
    assert spark_rows(q.select("partition", "offset", "reason")) == spark_rows(fails.select("partition", "offset", "reason"))
    raw = msgs.select("partition", "offset", F.col("value").alias("raw"))
    assert q.join(raw, ["partition", "offset"]).where(~F.col("value").eqNullSafe(F.col("raw"))).count() == 0


def test_pipeline_without_flags_leaves_the_store_empty(spark, tables):
    assert pipeline.news_run_end_to_end(spark, tables, archive=False, live=False).count() == 0
