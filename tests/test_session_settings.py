"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from newsgauge.plans import archive_jobs, relevance_jobs, topic_jobs

CASES = [
    (relevance_jobs.topic_relevance, relevance_jobs.TOPIC_RELEVANCE_SQL),
    (relevance_jobs.topic_relevance_messages, relevance_jobs.TOPIC_RELEVANCE_MESSAGES_SQL),
    (topic_jobs.pub_date_parse, topic_jobs.PUB_DATE_PARSE_SQL),
    (topic_jobs.recency_filter, topic_jobs.RECENCY_FILTER_SQL),
    (archive_jobs.month_article_counts, archive_jobs.MONTH_ARTICLE_COUNTS_SQL),
    (relevance_jobs.event_time_truncate, relevance_jobs.EVENT_TIME_TRUNCATE_SQL),
]


@pytest.fixture
def other_settings(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_without_ansi_in_another_time_zone(other_settings, job, sql):
    tables = os.path.join(data_root(), "odd")
    assert_same(job(other_settings, tables), duck(tables), sql)
