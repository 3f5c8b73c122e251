"""Estimates for articles without keywords, and surges and suggestions on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from newsgauge.operators.coverage import daily_surges, estimated_relevance, suggested_terms
from newsgauge.operators.relevance import GROUP_KEYS
from newsgauge.plans import coverage_jobs, relevance_jobs

ARTICLE = "_id string, abstract string, lead_paragraph string, head_main string, pub_date timestamp, keywords array<struct<value string>>"


def article(name, abstract, day=1, keywords=("nato",)):
    return name, abstract, None, None, dt.datetime(2022, 3, day, 12), [(k,) for k in keywords]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_cover_all_groups_and_keep_the_known_scores(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = coverage_jobs.untagged_article_relevance(spark, tables).cache()
    archive = spark.read.parquet(f"{tables}/article_archive.parquet").withColumn("head_main", F.col("headline")["main"])
    assert got.count() == archive.select(*GROUP_KEYS).distinct().count()
    assert got.where("estimate IS NULL OR estimate < body_score OR estimate > 1").isEmpty()
    known = relevance_jobs.topic_relevance(spark, tables)
    assert (sorted(r[0] for r in got.where("relativity IS NOT NULL").select("relativity").collect())
            == sorted(r[0] for r in known.select("relativity").collect()))


def test_estimates_are_nearer_than_the_body_score(spark):
    got = coverage_jobs.untagged_article_relevance(spark, os.path.join(data_root(), "sf0.1"))
    model, body = got.where("relativity IS NOT NULL").agg(
        F.sqrt(F.avg((F.col("relativity") - F.col("estimate")) ** 2)),
        F.sqrt(F.avg((F.col("relativity") - F.col("body_score")) ** 2))).first()
    assert model <= 0.9 * body


def test_an_estimate_does_not_see_the_articles_own_keywords(spark):
    rows = [article("a", "war", keywords=("x",)), article("b", "war", keywords=("nato",)), article("c", "war", keywords=())]
    changed = [article("a", "war", keywords=("nato", "putin")), *rows[1:]]
    one, other = ({r["_id"]: r["estimate"] for r in estimated_relevance(spark.createDataFrame(x, ARTICLE)).collect()}
                  for x in (rows, changed))
    assert one["a"] == other["a"] and one["c"] != other["c"]


def test_surges_count_an_article_once_a_day_and_four_weeks_back(spark):
    lists = spark.createDataFrame([(1, ["war"], 1, 0.0)], "list_id long, terms array<string>, n_terms int, threshold double")
    rows = [article("a", "war"), article("a", "war again"), article("b", "war", 29), article("c", "war", 30), article("d", "peace", 30)]
    got = daily_surges(spark.createDataFrame(rows, ARTICLE), lists).orderBy("day").collect()
    assert [(r["day"].day, r["articles"], r["usual"]) for r in got] == [(1, 1, 0.0), (29, 1, 1 / 28), (30, 1, 1 / 28)]


def test_suggestions_without_a_contrast_are_empty(spark):
    for rows in ([], [article("a", "tanks war nato putin russia ukraine")]):
        assert suggested_terms(spark.createDataFrame(rows, ARTICLE)).isEmpty()
