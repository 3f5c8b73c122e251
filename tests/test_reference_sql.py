"""Each job against the DuckDB statement of its result, on sf0.01 and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from newsgauge.plans import archive_jobs, coverage_jobs, pipeline, relevance_jobs, store_jobs, stream_jobs, topic_jobs

R, T, A, S, ST, P, C = relevance_jobs, topic_jobs, archive_jobs, store_jobs, stream_jobs, pipeline, coverage_jobs

CASES = [
    (R.topic_relevance, R.TOPIC_RELEVANCE_SQL, None),
    (R.topic_relevance_array_form, R.TOPIC_RELEVANCE_ARRAY_FORM_SQL, None),
    (R.topic_relevance_messages, R.TOPIC_RELEVANCE_MESSAGES_SQL, None),
    (R.relevance_threshold, R.RELEVANCE_THRESHOLD_SQL, None),
    (R.keyword_collect, R.KEYWORD_COLLECT_SQL, None),
    (R.relevance_avg, R.RELEVANCE_AVG_SQL, None),
    (R.score_round, R.SCORE_ROUND_SQL, None),
    (R.keyword_explode, R.KEYWORD_EXPLODE_SQL, None),
    (R.keyword_text_concat, R.KEYWORD_TEXT_CONCAT_SQL, None),
    (R.keyword_scores, R.KEYWORD_SCORES_SQL, None),
    (R.event_time_truncate, R.EVENT_TIME_TRUNCATE_SQL, None),
    (R.headline_main_lookup, R.HEADLINE_MAIN_LOOKUP_SQL, None),
    (R.tokenize_whitespace_job, R.TOKENIZE_WHITESPACE_SQL, None),
    (R.tokenize_regex_job, R.TOKENIZE_REGEX_SQL, None),
    (R.remove_stopwords_job, R.REMOVE_STOPWORDS_SQL, None),
    (R.article_token_counts, R.ARTICLE_TOKEN_COUNTS_SQL, None),
    (R.target_term_article_counts, R.TARGET_TERM_ARTICLE_COUNTS_SQL, None),
    (R.regex_topic_relevance_words, R.REGEX_TOPIC_RELEVANCE_SQL, None),
    (R.target_terms_normalize, R.TARGET_TERMS_NORMALIZE_SQL, None),
    (T.message_value_decode, T.MESSAGE_VALUE_DECODE_SQL, None),
    (T.pub_date_parse, T.PUB_DATE_PARSE_SQL, None),
    (T.message_parse_failures, T.MESSAGE_PARSE_FAILURES_SQL, None),
    (T.recency_filter, T.RECENCY_FILTER_SQL, None),
    (T.topic_offset_audit, T.TOPIC_OFFSET_AUDIT_SQL, None),
    (T.exact_retry_dedupe, T.EXACT_RETRY_DEDUPE_SQL, None),
    (T.article_version_history, T.ARTICLE_VERSION_HISTORY_SQL, None),
    (T.article_latest_version, T.ARTICLE_LATEST_VERSION_SQL, None),
    (T.article_json_parse, T.ARTICLE_JSON_PARSE_SQL, None),
    (T.article_project, T.ARTICLE_PROJECT_SQL, None),
    (T.topic_landing, T.TOPIC_LANDING_SQL, None),
    (A.archive_landing, A.ARCHIVE_LANDING_SQL, None),
    (ST.stream_multi_topic_relevance, ST.STREAM_MULTI_TOPIC_RELEVANCE_SQL, None),
    (T.duplicate_delivery_report, T.DUPLICATE_DELIVERY_REPORT_SQL, None),
    (T.doc_field_inventory, T.DOC_FIELD_INVENTORY_SQL, None),
    (A.archive_response_status, A.ARCHIVE_RESPONSE_STATUS_SQL, None),
    (A.archive_docs_unnest, A.ARCHIVE_DOCS_UNNEST_SQL, None),
    (A.failed_archive_months, A.FAILED_ARCHIVE_MONTHS_SQL, None),
    (A.archive_month_select, A.ARCHIVE_MONTH_SELECT_SQL, None),
    (A.month_article_counts, A.MONTH_ARTICLE_COUNTS_SQL, None),
    (A.archive_backfill_publish, A.ARCHIVE_BACKFILL_PUBLISH_SQL, None),
    (A.live_poll_publish, A.LIVE_POLL_PUBLISH_SQL, None),
    (S.store_compaction, S.STORE_COMPACTION_SQL, None),
    (S.store_rescore_audit, S.STORE_RESCORE_AUDIT_SQL, None),
    (S.store_upsert_scores, S.STORE_UPSERT_SCORES_SQL, None),
    (S.store_changes_apply, S.STORE_CHANGES_APPLY_SQL, None),
    (R.multi_topic_relevance, R.MULTI_TOPIC_RELEVANCE_SQL, None),
    (R.section_relevance_trend, R.SECTION_RELEVANCE_TREND_SQL, None),
    (ST.stream_topic_read, ST.STREAM_TOPIC_READ_SQL, None),
    (ST.stream_stateless_relevance, ST.STREAM_STATELESS_RELEVANCE_SQL, None),
    (ST.stream_watermark_relevance, ST.STREAM_WATERMARK_RELEVANCE_SQL, None),
    (ST.stream_tail_flush, ST.STREAM_TAIL_FLUSH_SQL, None),
    (ST.store_insert_feed, ST.STORE_INSERT_FEED_SQL, None),
    (ST.relevant_insert_alerts, ST.RELEVANT_INSERT_ALERTS_SQL, None),
    (ST.stream_live_poll_recency, ST.STREAM_LIVE_POLL_RECENCY_SQL, None),
    (P.relevance_backfill_to_store, P.RELEVANCE_BACKFILL_TO_STORE_SQL, None),
    (P.news_run_end_to_end, P.NEWS_RUN_END_TO_END_SQL, None),
    (P.live_news_feed, P.LIVE_NEWS_FEED_SQL, None),
    (C.topic_coverage_surges, C.TOPIC_COVERAGE_SURGES_SQL, None),
    (C.daily_relevance_digest, C.DAILY_RELEVANCE_DIGEST_SQL, None),
    (C.target_term_suggestions, C.TARGET_TERM_SUGGESTIONS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, columns):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables), sql, columns)
