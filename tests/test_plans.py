"""Physical plans: the flagship stays in the JVM, the array form does not
shuffle, and month selections reach the Parquet scan."""

from __future__ import annotations

import os

from conftest import data_root
from newsgauge.plans import archive_jobs, relevance_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_stage(spark):
    tables = os.path.join(data_root(), "sf0.01")
    plan = plan_text(relevance_jobs.topic_relevance(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_array_form_has_no_hash_shuffle(spark):
    tables = os.path.join(data_root(), "sf0.01")
    plan = plan_text(relevance_jobs.topic_relevance_array_form(spark, tables))
    assert "hashpartitioning" not in plan


def test_month_select_pushes_filters_and_prunes_columns(spark):
    tables = os.path.join(data_root(), "sf0.01")
    df = archive_jobs.archive_month_select(spark, tables).select("_id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(archive_year)" in plan or "PushedFilters: [Or(" in plan
    assert "ReadSchema: struct<_id:string,archive_year:int,archive_month:int>" in plan


def test_month_select_prunes_partitions_of_a_landed_archive(spark):
    from pyspark.sql import functions as F

    from newsgauge.functions.months import in_month_range
    from newsgauge.session import new_run_dir
    from newsgauge.sources.tables import read_table
    tables = os.path.join(data_root(), "sf0.01")
    table = archive_jobs.land_archive(read_table(spark, tables, "archive_responses"), new_run_dir(spark, "prune"))
    df = spark.read.parquet(table).where(in_month_range(F.col("archive_year"), F.col("archive_month"),
                                                        (2021, 11), (2022, 2)))
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "archive_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_per_id_picks_combine_before_the_shuffle(spark):
    from newsgauge.operators.store import newest_per_id
    from newsgauge.plans import store_jobs, topic_jobs
    from newsgauge.sources.tables import read_table
    tables = os.path.join(data_root(), "sf0.01")
    compacted = newest_per_id(read_table(spark, tables, "result_store"))
    for df in (topic_jobs.article_latest_version(spark, tables), topic_jobs.exact_retry_dedupe(spark, tables),
               compacted, store_jobs.incoming_scores(spark, tables)):
        plan = plan_text(df)
        assert "partial_max" in plan or "partial_min" in plan, plan[:500]


def test_flagship_groups_combine_keyword_lists_map_side(spark):
    tables = os.path.join(data_root(), "sf0.01")
    plan = plan_text(relevance_jobs.topic_relevance_messages(spark, tables))
    assert "partial_collect_list" in plan
