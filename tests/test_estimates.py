"""Approximate queries against exact answers computed from the same rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from newsgauge.functions.articles import utc_date
from newsgauge.plans import relevance_jobs, topic_jobs
from newsgauge.sources.topic import parsed_articles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def rank_ok(values, q, v, tol):
    """``v`` is one of the values and its rank lies within tol*N of q*N."""
    xs = np.sort(np.asarray(values, dtype=float))
    n = len(xs)
    lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right")
    return v in set(xs.tolist()) and (lo - tol * n) <= q * n <= (hi + tol * n)


def test_delivery_lag_quantiles(spark, tables):
    arts = parsed_articles(spark.read.parquet(f"{tables}/topic_messages.parquet"), keep=("broker_ts",),
                           fields=("pub_date",)).where(F.col("pub_date").isNotNull())
    lags = [r[0] for r in arts.select(((F.unix_micros("broker_ts") - F.unix_micros("pub_date")) / 1e6)).collect()]
    for r in topic_jobs.delivery_lag_quantiles(spark, tables).collect():
        assert rank_ok(lags, r["quantile"], r["lag_seconds"], 0.001), r


def test_relevance_score_quantiles(spark, tables):
    rel = [r[0] for r in relevance_jobs.topic_relevance_messages(spark, tables).select("relativity").collect()]
    got = topic_jobs.relevance_score_quantiles(spark, tables).collect()
    assert sorted(r["quantile"] for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert rank_ok(rel, r["quantile"], r["relativity"], 0.01), r


def test_distinct_articles_per_month_within_five_percent(spark, tables):
    arts = parsed_articles(spark.read.parquet(f"{tables}/topic_messages.parquet"), keep=(),
                           fields=("_id", "pub_date")).where(F.col("_id").isNotNull() & F.col("pub_date").isNotNull())
    day = utc_date(F.col("pub_date"))
    exact = {(r[0], r[1]): r[2] for r in arts.groupBy(F.year(day), F.month(day)).agg(F.count_distinct("_id")).collect()}
    got = {(r["year"], r["month"]): r["approx_ids"] for r in topic_jobs.distinct_articles_per_month_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_custom_udf_scorer_matches_python(spark, tables):
    from newsgauge.functions.scoring import DEFAULT_TARGETS
    rows = spark.read.parquet(f"{tables}/article_archive.parquet").select("lead_paragraph").collect()
    got = sorted((r["custom_score"] is None, r["custom_score"] or 0.0)
                 for r in relevance_jobs.custom_udf_scorer(spark, tables).collect())
    want = []
    for r in rows:
        lead = r["lead_paragraph"]
        if lead is None:
            want.append((True, 0.0))
            continue
        toks = set(re.split(r"[ \t\n\x0b\f\r]", lead.lower()))
        want.append((False, sum(1 for w in DEFAULT_TARGETS if w in toks) / len(DEFAULT_TARGETS)))
    assert got == sorted(want)
