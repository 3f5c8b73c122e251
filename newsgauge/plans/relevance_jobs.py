"""Relevance jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare job and SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.articles import event_time, head_main, utc_date
from ..functions.scoring import DEFAULT_TARGETS, DEFAULT_THRESHOLD, check_targets, with_pattern_hits
from ..functions.text import ENGLISH_STOP_WORDS, remove_stopwords, tokenize_pattern, tokenize_whitespace
from ..operators import relevance as rel
from ..operators.columns import project_once
from ..operators.terms import normalized_lists, valid_lists
from ..sources.tables import ARTICLE_ARCHIVE, TOPIC_TERMS, read_table
from ..sources.topic import parsed_articles, topic_messages
from . import sqltext as q


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARTICLE_ARCHIVE)


def topic_relevance(spark: SparkSession, tables_dir: str, targets: Sequence[str] = DEFAULT_TARGETS,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score every archived article group for relevance to the target words
    and keep those at or above the threshold (the flagship query)."""
    return rel.relevance_groups(_archive(spark, tables_dir), targets, threshold)


TOPIC_RELEVANCE_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date,
       date_trunc('second', pub_date) AS "timestamp",
       coalesce(list(kv ORDER BY rid, pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored
GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
HAVING {q.rounded("sum(hits)", "count(*)", "5")} >= 0.0
"""


def topic_relevance_array_form(spark: SparkSession, tables_dir: str,
                               targets: Sequence[str] = DEFAULT_TARGETS,
                               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score every archived row with keywords on its own: no merging, no
    shuffle, one output row per such input row."""
    return rel.relevance_rows(_archive(spark, tables_dir), targets, threshold)


TOPIC_RELEVANCE_ARRAY_FORM_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date,
       date_trunc('second', pub_date) AS "timestamp",
       coalesce(list(kv ORDER BY pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored
GROUP BY rid, _id, abstract, lead_paragraph, head_main, pub_date
"""


def topic_relevance_messages(spark: SparkSession, tables_dir: str,
                             targets: Sequence[str] = DEFAULT_TARGETS,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Parse the whole topic log in one batch and score its articles, merging
    repeat deliveries of a version; merged keyword lists follow the log."""
    arts = parsed_articles(topic_messages(spark, tables_dir), keep=("partition", "offset"))
    return rel.relevance_groups(arts, targets, threshold, order=("partition", "offset"))


TOPIC_RELEVANCE_MESSAGES_SQL = f"""
WITH {q.topic_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date,
       date_trunc('second', pub_date) AS "timestamp",
       coalesce(list(kv ORDER BY "partition", "offset", pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored
GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
"""


def relevance_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.4,
                        targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Archived article groups whose rounded relevance reaches the threshold
    (inclusive; the reporting cut is 0.4)."""
    return rel.threshold_filter(rel.relevance_groups(_archive(spark, tables_dir), targets, None), threshold)


RELEVANCE_THRESHOLD_SQL = f"SELECT * FROM ({TOPIC_RELEVANCE_SQL}) WHERE relativity >= 0.4"


def keyword_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived article group, its keyword values (repeats kept, nulls
    skipped) and the number of entries."""
    return rel.keyword_collect(_archive(spark, tables_dir))


KEYWORD_COLLECT_SQL = f"""
WITH {q.archive_entries()}
SELECT _id, abstract, lead_paragraph, head_main, pub_date,
       coalesce(list(kv ORDER BY rid, pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       count(*) AS n_entries
FROM entries GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
"""


def relevance_avg(spark: SparkSession, tables_dir: str,
                  targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per archived article group, the unrounded mean keyword score."""
    return rel.relevance_avg(_archive(spark, tables_dir), targets)


RELEVANCE_AVG_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date, avg(hits / 5.0)::DOUBLE AS mean_score
FROM scored GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
"""


def score_round(spark: SparkSession, tables_dir: str,
                targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per archived article group: summed hits, entries and the score rounded
    half up exactly."""
    return rel.score_rounding(_archive(spark, tables_dir), targets)


SCORE_ROUND_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date, sum(hits)::BIGINT AS hits, count(*) AS n,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
"""


def keyword_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword entry of every archived row, with position and value."""
    return rel.keyword_entries(_archive(spark, tables_dir), keep=("_id", "archive_year", "archive_month"))


KEYWORD_EXPLODE_SQL = """
SELECT _id, archive_year, archive_month, unnest(range(len(keywords)))::INTEGER AS pos,
       unnest(keywords).value AS keyw_value, unnest(keywords).rank AS rank
FROM article_archive WHERE len(keywords) > 0
"""


def keyword_text_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword entry, the lower-cased joined text it is scored on."""
    return rel.keyword_text(_archive(spark, tables_dir))


KEYWORD_TEXT_CONCAT_SQL = f"""
WITH {q.archive_entries()}
SELECT _id, pos::INTEGER AS pos, lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv)) AS concat_text
FROM entries
"""


def keyword_scores(spark: SparkSession, tables_dir: str,
                   targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Each keyword entry scored on its own."""
    return rel.keyword_scores(_archive(spark, tables_dir), targets)


KEYWORD_SCORES_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT _id, pos::INTEGER AS pos, kv AS keyw_value, hits::INTEGER AS hits, hits / 5.0 AS score FROM scored
"""


def event_time_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived row's event time: pub_date cut to whole seconds."""
    return _archive(spark, tables_dir).select("_id", "pub_date", event_time(F.col("pub_date")).alias("timestamp"))


EVENT_TIME_TRUNCATE_SQL = """
SELECT _id, pub_date, date_trunc('second', pub_date) AS "timestamp" FROM article_archive
"""


def headline_main_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main headline of every archived row."""
    return _archive(spark, tables_dir).select("_id", head_main(F.col("headline")).alias("head_main"))


HEADLINE_MAIN_LOOKUP_SQL = "SELECT _id, headline['main'] AS head_main FROM article_archive"


def tokenize_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens of each archived lead paragraph."""
    return _archive(spark, tables_dir).select("_id", tokenize_whitespace(F.col("lead_paragraph")).alias("tokens"))


TOKENIZE_WHITESPACE_SQL = f"SELECT _id, {q.tokens('lower(lead_paragraph)')} AS tokens FROM article_archive"


def tokenize_regex_job(spark: SparkSession, tables_dir: str, pattern: str = r"\s+") -> DataFrame:
    """Pattern tokens of each archived lead paragraph, empty tokens dropped."""
    return _archive(spark, tables_dir).select("_id", tokenize_pattern(F.col("lead_paragraph"), pattern).alias("tokens"))


TOKENIZE_REGEX_SQL = f"""
SELECT _id, list_filter(regexp_split_to_array(lower(lead_paragraph), '{q.WS}+'), lambda t: length(t) >= 1) AS tokens
FROM article_archive
"""


def remove_stopwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens of each archived lead paragraph without stop words."""
    toks = tokenize_whitespace(F.col("lead_paragraph"))
    return _archive(spark, tables_dir).select("_id", remove_stopwords(toks).alias("tokens"))


REMOVE_STOPWORDS_SQL = f"SELECT _id, {q.clean_tokens('lower(lead_paragraph)')} AS tokens FROM article_archive"


def article_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived row, the non-empty body tokens left after stop-word
    removal, and how many of them are distinct."""
    df = rel.with_head_main(_archive(spark, tables_dir))
    toks = remove_stopwords(tokenize_whitespace(F.concat_ws(" ", "abstract", "lead_paragraph", "head_main")))
    kept = df.select("_id", F.filter(toks, lambda t: t != "").alias("_t"))
    return kept.select("_id", F.size("_t").cast("bigint").alias("n_tokens"),
                       F.size(F.array_distinct("_t")).cast("bigint").alias("n_distinct"))


ARTICLE_TOKEN_COUNTS_SQL = f"""
WITH t AS (
  SELECT _id, list_filter({q.clean_tokens("lower(concat_ws(' ', abstract, lead_paragraph, headline['main']))")}, lambda x: x <> '') AS toks
  FROM article_archive
)
SELECT _id, len(toks)::BIGINT AS n_tokens, len(list_distinct(toks))::BIGINT AS n_distinct FROM t
"""


def target_term_article_counts(spark: SparkSession, tables_dir: str,
                               targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """For each distinct target word, the archived article groups in which it
    occurs as a token of some keyword entry's text."""
    return rel.target_term_groups(_archive(spark, tables_dir), targets)


TARGET_TERM_ARTICLE_COUNTS_SQL = f"""
WITH {q.archive_entries()},
  toks AS (SELECT *, {q.clean_tokens("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS t FROM entries),
  terms AS (SELECT unnest({q.DEFAULT_TARGET_LIST}) AS term),
  hit AS (
    SELECT DISTINCT term, _id, abstract, lead_paragraph, head_main, pub_date
    FROM toks JOIN terms ON list_contains(t, term)
  )
SELECT terms.term, count(hit.term)::BIGINT AS groups
FROM terms LEFT JOIN hit ON hit.term = terms.term
GROUP BY terms.term
"""


def regex_topic_relevance(spark: SparkSession, tables_dir: str, pattern: str = r"\s+",
                          targets: Sequence[str] = DEFAULT_TARGETS,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The flagship score with the opt-in pattern tokenizer, so punctuation
    no longer hides target words."""
    targets = check_targets(targets)
    rows = rel.scored_rows(_archive(spark, tables_dir), lambda df: with_pattern_hits(df, targets, pattern))
    return rel.rated_versions(rel.merged_versions(rows), len(targets), threshold)


def regex_topic_relevance_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pattern-tokenized score split at non-word characters (``\\W+``)."""
    return regex_topic_relevance(spark, tables_dir, pattern=r"\W+")


REGEX_TOPIC_RELEVANCE_SQL = f"""
WITH {q.archive_entries()},
  scored AS (
    SELECT *, len(list_filter({q.DEFAULT_TARGET_LIST}, lambda w: list_contains(
        list_filter(regexp_split_to_array(lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv)), '[^A-Za-z0-9_]+'),
                    lambda x: length(x) >= 1 AND NOT list_contains({q.STOP_LIST}, lower(x))), w))) AS hits
    FROM entries
  )
SELECT _id, abstract, lead_paragraph, head_main, pub_date,
       date_trunc('second', pub_date) AS "timestamp",
       coalesce(list(kv ORDER BY rid, pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored
GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
"""


def target_terms_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target word list validated and normalized."""
    return normalized_lists(read_table(spark, tables_dir, TOPIC_TERMS))


TARGET_TERMS_NORMALIZE_SQL = """
WITH t AS (
  SELECT list_id, name, threshold,
         list_filter(list_transform(terms, lambda x: lower(x)), lambda x: x IS NOT NULL) AS lowered
  FROM topic_terms
), d AS (
  SELECT list_id, name, threshold,
         list_filter(lowered, lambda x, i: list_position(lowered, x) = i) AS dedup
  FROM t
)
SELECT list_id, name,
       CASE WHEN len(dedup) > 0 THEN dedup END AS terms,
       CASE WHEN len(dedup) > 0 THEN len(dedup)::INTEGER END AS n_terms,
       coalesce(len(dedup) > 0, FALSE) AS valid,
       coalesce(threshold, 0.0) AS threshold
FROM d
"""


MULTI_TOPIC_RELEVANCE_SQL = f"""
WITH {q.archive_entries()},
  lists AS (SELECT list_id, terms, n_terms, threshold FROM ({TARGET_TERMS_NORMALIZE_SQL}) WHERE valid),
  toks AS (SELECT *, {q.clean_tokens("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS t
           FROM entries),
  scored AS (
    SELECT l.list_id, l.n_terms, l.threshold, e._id, e.abstract, e.lead_paragraph, e.head_main, e.pub_date,
           len(list_filter(l.terms, lambda w: list_contains(e.t, w))) AS hits
    FROM toks e CROSS JOIN lists l
  ),
  g AS (
    SELECT list_id, _id, abstract, lead_paragraph, head_main, pub_date, threshold,
           {q.rounded("sum(hits)", "count(*)", "n_terms")} AS relativity
    FROM scored GROUP BY list_id, n_terms, threshold, _id, abstract, lead_paragraph, head_main, pub_date
  )
SELECT list_id, _id, abstract, lead_paragraph, head_main, pub_date, relativity FROM g WHERE relativity >= threshold
"""


def multi_topic_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived article group scored against every valid target list,
    keeping per list the groups at or above that list's threshold."""
    lists, empty_rule = valid_lists(normalized_lists(read_table(spark, tables_dir, TOPIC_TERMS)))
    groups = rel.with_token_columns(rel.keyword_groups(_archive(spark, tables_dir)))
    return rel.relevance_for_lists(groups, lists, keep=rel.GROUP_KEYS, empty_rule=empty_rule)


def custom_udf_scorer(spark: SparkSession, tables_dir: str,
                      targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """A caller-style custom scorer applied as an Arrow-batched UDF: the
    share of target words present anywhere in an archived row's lower-cased
    lead paragraph, as a double."""
    words = tuple(check_targets(targets))

    @F.udf(returnType="double", useArrow=True)
    def lead_share(tokens):
        if tokens is None:
            return None
        present = set(tokens)
        return float(sum(1 for w in words if w in present)) / len(words)

    df = _archive(spark, tables_dir)
    return df.select("_id", lead_share(tokenize_whitespace(F.col("lead_paragraph"))).alias("custom_score"))


def section_relevance_trend(spark: SparkSession, tables_dir: str, threshold: float = 0.4,
                            targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Which desks cover the topic, month by month: per section and UTC
    publication month, the archived rows with keywords, their mean relevance
    and the share at or above ``threshold``.  Rows without a pub_date are
    left out."""
    scored = rel.relevance_rows(_archive(spark, tables_dir), targets, None, keep=("section_name",))
    dated = scored.where(F.col("pub_date").isNotNull())
    day = utc_date(F.col("pub_date"))
    g = dated.groupBy("section_name", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("relativity").alias("mean_relativity"),
        F.avg((F.col("relativity") >= F.lit(float(threshold))).cast("double")).alias("relevant_share"))
    return g.select("section_name", F.col("year").cast("int"), F.col("month").cast("int"),
                    "articles", "mean_relativity", "relevant_share")


SECTION_RELEVANCE_TREND_SQL = f"""
WITH src AS (
    SELECT row_number() OVER () AS rid, section_name, abstract, lead_paragraph, headline['main'] AS head_main,
           pub_date, keywords
    FROM article_archive WHERE len(keywords) > 0 AND pub_date IS NOT NULL
  ),
  entries AS (
    SELECT rid, section_name, abstract, lead_paragraph, head_main, pub_date, unnest(keywords).value AS kv FROM src
  ),
  rows AS (
    SELECT rid, section_name, pub_date,
           {q.rounded("sum(" + q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))") + ")",
                      "count(*)", "5")} AS relativity
    FROM entries GROUP BY rid, section_name, pub_date
  )
SELECT section_name, year(pub_date AT TIME ZONE 'UTC')::INTEGER AS year, month(pub_date AT TIME ZONE 'UTC')::INTEGER AS month, count(*) AS articles,
       avg(relativity) AS mean_relativity, avg(CASE WHEN relativity >= 0.4 THEN 1.0 ELSE 0.0 END) AS relevant_share
FROM rows GROUP BY section_name, year(pub_date AT TIME ZONE 'UTC'), month(pub_date AT TIME ZONE 'UTC')
"""
