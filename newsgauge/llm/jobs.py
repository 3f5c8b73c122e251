"""Whole jobs over a folder of tables: each reads its tables and applies one operator to all their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.llm import (decontamination, html_text, language_model, near_duplicates, packing, quality_rules, secrets,
                           substring_dedup, token_alignment, token_index, url_filter, vector_clusters, web_archive)
from newsgauge.llm.tokens import vocabulary_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    return substring_dedup.removal_report(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is under models of the other texts."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels"))


def token_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as it reads back from the written token index."""
    shards = token_index.write_token_index(_table(spark, tables_dir, "documents"), vocabulary_path())
    return token_index.read_token_index(shards)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of each document and whether it is kept."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies' tokens align in each document."""
    return token_alignment.alignment_report(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as it reads back from the written web archives."""
    return web_archive.archive_report(_table(spark, tables_dir, "pages"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding and its distance to the centroid."""
    return vector_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))
