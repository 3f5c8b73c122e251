"""Streaming jobs: their stores against the batch results they must equal."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from newsgauge.operators.relevance import RESULT_COLUMNS
from newsgauge.plans import relevance_jobs, stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_watermark_stream_emits_groups_behind_the_watermark(spark, tables):
    batch = relevance_jobs.topic_relevance_messages(spark, tables)
    dated = batch.where(F.col("pub_date").isNotNull())
    m = dated.agg(F.max("timestamp")).first()[0]
    cutoff = m - dt.timedelta(seconds=60)
    emitted = stream_jobs.stream_watermark_relevance(spark, tables)
    want = dated.where(F.col("timestamp") <= F.lit(cutoff))
    assert spark_rows(emitted) == spark_rows(want.select(*RESULT_COLUMNS))
    tail = stream_jobs.stream_tail_flush(spark, tables)
    assert spark_rows(tail) == spark_rows(dated.where(F.col("timestamp") > F.lit(cutoff)).select(*RESULT_COLUMNS))
    stored = stream_jobs.relevance_stream_to_store(spark, tables)
    assert spark_rows(stored) == spark_rows(want.select(*RESULT_COLUMNS))


def test_stateless_stream_equals_array_form_of_the_log(spark, tables):
    from newsgauge.operators.relevance import relevance_rows
    from newsgauge.sources.topic import article_messages, topic_messages
    want = relevance_rows(article_messages(topic_messages(spark, tables), keep=("partition", "offset")),
                          keep=("partition", "offset"))
    got = stream_jobs.stream_stateless_relevance(spark, tables)
    assert spark_rows(got) == spark_rows(want)
    stored = stream_jobs.stream_foreach_batch_store(spark, tables)
    assert spark_rows(stored.drop("batch_id")) == spark_rows(want)


def test_topic_read_delivers_every_message_once(spark, tables):
    got = stream_jobs.stream_topic_read(spark, tables)
    msgs = spark.read.parquet(f"{tables}/topic_messages.parquet")
    assert got.count() == msgs.count() == got.select("partition", "offset").distinct().count()


def test_insert_feed_is_each_insert_token_once(spark, tables):
    got = stream_jobs.store_insert_feed(spark, tables)
    ch = spark.read.parquet(f"{tables}/store_changes.parquet").where(F.col("operationType") == "insert")
    assert got.count() == ch.select("token").distinct().count() == got.select("token").distinct().count()
    alerts = stream_jobs.relevant_insert_alerts(spark, tables)
    assert spark_rows(alerts) == spark_rows(got.where(F.col("relativity") >= 0.4).select(
        "token", "clusterTime", "_id", "head_main", "relativity"))


def test_multi_list_stream_equals_batch_per_list(spark, tables):
    got = stream_jobs.stream_multi_topic_relevance(spark, tables)
    from newsgauge.operators.terms import normalized_lists
    lists = normalized_lists(spark.read.parquet(f"{tables}/topic_terms.parquet")).where("valid").collect()
    want = []
    from newsgauge.operators.relevance import relevance_rows
    from newsgauge.sources.topic import article_messages, topic_messages
    arts = article_messages(topic_messages(spark, tables), keep=("partition", "offset"))
    for lst in lists:
        for r in relevance_rows(arts, lst["terms"], lst["threshold"], keep=("partition", "offset")).collect():
            want.append((lst["list_id"], r["partition"], r["offset"], r["relativity"]))
    assert sorted((r["list_id"], r["partition"], r["offset"], r["relativity"]) for r in got.collect()) == sorted(want)


def test_month_range_is_checked_before_reading(spark):
    from newsgauge.plans import archive_jobs, pipeline
    missing = "/nonexistent/tables"
    for job in (archive_jobs.archive_month_select, archive_jobs.archive_to_topic,
                archive_jobs.archive_backfill_publish, archive_jobs.failed_archive_months,
                pipeline.relevance_backfill_to_store, pipeline.news_run_end_to_end):
        with pytest.raises(ValueError):
            job(spark, missing, (2022, 5), (2022, 2))
