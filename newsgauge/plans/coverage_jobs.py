"""Jobs for editors: surges in coverage, the daily digest, candidates for target
words, and estimates for articles without keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coverage
from ..operators.store import newest_per_id
from ..operators.terms import normalized_lists, valid_lists
from ..sources.tables import ARTICLE_ARCHIVE, RESULT_STORE, TOPIC_TERMS, read_table
from . import sqltext as q
from .relevance_jobs import MULTI_TOPIC_RELEVANCE_SQL, TOPIC_RELEVANCE_SQL
from .store_jobs import STORE_COMPACTION_SQL


def topic_coverage_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's relevant articles per target list, next to the usual number of the four weeks before."""
    lists, empty_rule = valid_lists(normalized_lists(read_table(spark, tables_dir, TOPIC_TERMS)))
    return coverage.daily_surges(read_table(spark, tables_dir, ARTICLE_ARCHIVE), lists, empty_rule)


TOPIC_COVERAGE_SURGES_SQL = f"""
WITH days AS (
  SELECT list_id, (pub_date AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT _id) AS articles
  FROM ({MULTI_TOPIC_RELEVANCE_SQL}) WHERE relativity > 0 AND pub_date IS NOT NULL GROUP BY ALL
)
SELECT d.list_id, d.day, d.articles,
       coalesce((SELECT sum(b.articles) FROM days b
                 WHERE b.list_id = d.list_id AND b.day >= d.day - 28 AND b.day < d.day), 0)::DOUBLE / 28 AS usual
FROM days d
"""


def daily_relevance_digest(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 0.0) -> DataFrame:
    """The ten most relevant stored articles of each publication day, each in its newest version."""
    store = read_table(spark, tables_dir, RESULT_STORE)
    columns = ("_id", "stored_at", "batch_id", "relativity", "abstract", "head_main", "timestamp")
    return coverage.daily_digest(newest_per_id(store, columns), k, threshold)


DAILY_RELEVANCE_DIGEST_SQL = f"""
WITH ranked AS (
  SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, _id, head_main, "timestamp", relativity,
         row_number() OVER (PARTITION BY ("timestamp" AT TIME ZONE 'UTC')::DATE
                            ORDER BY relativity DESC, "timestamp" DESC, _id)::INTEGER AS rank
  FROM ({STORE_COMPACTION_SQL})
)
SELECT day, rank, _id, head_main, "timestamp", relativity FROM ranked WHERE rank <= 10
"""


def target_term_suggestions(spark: SparkSession, tables_dir: str, cut: float = 0.4) -> DataFrame:
    """Words that set relevant archived articles apart from the rest."""
    return coverage.suggested_terms(read_table(spark, tables_dir, ARTICLE_ARCHIVE), cut=cut)


TARGET_TERM_SUGGESTIONS_SQL = f"""
WITH g AS (
  SELECT relativity >= 0.4 AS relevant,
         list_distinct(list_filter({q.clean_tokens("lower(concat_ws(' ', abstract, lead_paragraph, head_main))")},
                                   lambda x: x <> '')) AS words
  FROM ({TOPIC_RELEVANCE_SQL})
),
m AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE relevant)::DOUBLE AS r FROM g),
t AS (SELECT term, count(*) AS groups, count(*) FILTER (WHERE relevant) AS relevant_groups
      FROM (SELECT relevant, unnest(words) AS term FROM g) GROUP BY term),
c AS (SELECT t.*, n, r, [relevant_groups, groups - relevant_groups, r - relevant_groups,
                         n - r - groups + relevant_groups]::DOUBLE[] AS o,
             [groups * r / n, groups * (n - r) / n, (n - groups) * r / n, (n - groups) * (n - r) / n]::DOUBLE[] AS e
      FROM t, m WHERE relevant_groups * n > groups * r AND NOT list_contains({q.DEFAULT_TARGET_LIST}, term))
SELECT term, groups, relevant_groups,
       2 * list_sum(list_transform(range(1, 5), lambda i: CASE WHEN o[i] > 0 THEN o[i] * ln(o[i] / e[i]) ELSE 0 END)) AS keyness
FROM c
"""


def untagged_article_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of every archived article's relevance, also of those that carry no keywords."""
    return coverage.estimated_relevance(read_table(spark, tables_dir, ARTICLE_ARCHIVE))
