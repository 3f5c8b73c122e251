"""Streaming jobs over the landed tables, run to the end of their input.

Each job follows a table folder as a stream with a checkpoint in a fresh run
folder under the shared root, runs until the input available now is consumed
(``availableNow``, which also runs the final no-data batch that advances the
watermark), and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.articles import decode_value
from ..operators.relevance import GROUP_KEYS, RESULT_COLUMNS
from ..operators.terms import normalized_lists, valid_lists
from ..session import new_run_dir
from ..sources.store import read_store
from ..sources.tables import ARCHIVE_RESPONSES, STORE_CHANGES, TOPIC_TERMS, read_table, read_table_stream
from ..sources.topic import topic_stream
from ..streaming import feeds, polls
from ..streaming.relevance import multi_list_relevance, stateless_relevance, watermarked_relevance
from ..streaming.sinks import run_to_end, to_files, to_store
from . import sqltext as q
from .archive_jobs import GOOD_DOCS_SQL
from .relevance_jobs import TARGET_TERMS_NORMALIZE_SQL, topic_relevance_messages


def _files(spark: SparkSession, stream: DataFrame, job: str, mode: str = "append") -> DataFrame:
    run = new_run_dir(spark, job)
    run_to_end(to_files(stream, f"{run}/out", f"{run}/checkpoint", mode))
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def stream_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic from its earliest message; every message once,
    with position, broker time and decoded value."""
    s = topic_stream(spark, tables_dir).select("partition", "offset", "broker_ts",
                                               decode_value(F.col("value")).alias("value_text"))
    return _files(spark, s, "stream_topic_read")


def stream_watermark_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic scored with state per article group, each group emitted once
    when the one-minute watermark passes it (append mode)."""
    return _files(spark, watermarked_relevance(topic_stream(spark, tables_dir)), "stream_watermark")


def stream_stateless_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message scored as it arrives, holding no state."""
    return _files(spark, stateless_relevance(topic_stream(spark, tables_dir)), "stream_stateless")


def stream_foreach_batch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateless relevance stream written to the store batch by batch;
    replays and restarts never duplicate rows."""
    run = new_run_dir(spark, "stream_store")
    s = stateless_relevance(topic_stream(spark, tables_dir))
    run_to_end(to_store(s, f"{run}/store", f"{run}/checkpoint"))
    return read_store(spark, f"{run}/store", s.schema).select("partition", "offset", *RESULT_COLUMNS, "batch_id")


def relevance_stream_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermarked relevance stream appended to the store under batch ids."""
    run = new_run_dir(spark, "relevance_stream")
    s = watermarked_relevance(topic_stream(spark, tables_dir))
    run_to_end(to_store(s, f"{run}/store", f"{run}/checkpoint"))
    return read_store(spark, f"{run}/store", s.schema).select(*RESULT_COLUMNS)


def stream_tail_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the watermarked stream still holds at the end of its input:
    every scored group with a pub_date that the stream did not emit."""
    emitted = stream_watermark_relevance(spark, tables_dir)
    groups = topic_relevance_messages(spark, tables_dir).where(F.col("pub_date").isNotNull())
    cond = [groups[k].eqNullSafe(emitted[k]) for k in GROUP_KEYS]
    return groups.join(emitted, cond, "left_anti")


def stream_live_poll_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll responses as a stream; each document recent at its poll is
    forwarded, once per poll.  Live runs start the same plan with
    :func:`newsgauge.streaming.polls.start_live_polls` on the 1,800-second
    trigger; this bounded run consumes the landed responses and stops."""
    s = polls.recent_poll_docs(read_table_stream(spark, tables_dir, ARCHIVE_RESPONSES))
    return _files(spark, s, "stream_live_poll")


def stream_multi_topic_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic message scored against every valid target list as it
    arrives, kept per list at or above its threshold."""
    lists, empty_rule = valid_lists(normalized_lists(read_table(spark, tables_dir, TOPIC_TERMS)))
    s = multi_list_relevance(topic_stream(spark, tables_dir), lists, empty_rule)
    return _files(spark, s, "stream_multi_topic")


def store_insert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's insert events as a stream, each token once, resumable."""
    s = feeds.insert_feed(read_table_stream(spark, tables_dir, STORE_CHANGES))
    return _files(spark, s, "store_insert_feed")


def relevant_insert_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.4) -> DataFrame:
    """Alerts on newly inserted documents whose relevance reaches the threshold."""
    s = feeds.relevance_alerts(feeds.insert_feed(read_table_stream(spark, tables_dir, STORE_CHANGES)), threshold)
    return _files(spark, s, "insert_alerts")


STREAM_TOPIC_READ_SQL = 'SELECT "partition", "offset", broker_ts, decode(value) AS value_text FROM topic_messages'

STREAM_STATELESS_RELEVANCE_SQL = f"""
WITH {q.topic_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  )
SELECT "partition", "offset", _id, abstract, lead_paragraph, head_main, pub_date,
       date_trunc('second', pub_date) AS "timestamp",
       coalesce(list(kv ORDER BY pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
       {q.rounded("sum(hits)", "count(*)", "5")} AS relativity
FROM scored GROUP BY "partition", "offset", _id, abstract, lead_paragraph, head_main, pub_date
"""

STREAM_WATERMARK_RELEVANCE_SQL = f"""
WITH {q.topic_entries()},{q.scored_groups('"partition", "offset", pos')}
{q.watermark_cut("<=")}"""

RELEVANCE_STREAM_TO_STORE_SQL = STREAM_WATERMARK_RELEVANCE_SQL

STREAM_TAIL_FLUSH_SQL = f"""
WITH {q.topic_entries()},{q.scored_groups('"partition", "offset", pos')}
{q.watermark_cut(">")}"""

INSERTS_SQL = """
SELECT DISTINCT ON (token) token, clusterTime, fullDocument._id AS _id, fullDocument.abstract AS abstract,
       fullDocument.lead_paragraph AS lead_paragraph, fullDocument.head_main AS head_main,
       fullDocument.pub_date AS pub_date, fullDocument."timestamp" AS "timestamp",
       fullDocument.keywords AS keywords, fullDocument.relativity AS relativity
FROM store_changes WHERE operationType = 'insert'
"""

STORE_INSERT_FEED_SQL = INSERTS_SQL

RELEVANT_INSERT_ALERTS_SQL = f"""
SELECT token, clusterTime, _id, head_main, relativity FROM ({INSERTS_SQL}) WHERE relativity >= 0.4
"""

STREAM_LIVE_POLL_RECENCY_SQL = f"""
WITH {GOOD_DOCS_SQL},
c AS (
  SELECT response_id, doc_index, doc->>'$._id' AS _id, requested_at,
         {q.pub_date("(CASE WHEN json_type(doc, '$.pub_date') = 'VARCHAR' THEN doc->>'$.pub_date' END)")} AS pub_date
  FROM d WHERE request_kind = 'poll'
)
SELECT * FROM c WHERE pub_date >= requested_at - INTERVAL 1800 SECOND
"""

STREAM_MULTI_TOPIC_RELEVANCE_SQL = f"""
WITH {q.topic_entries()},
  lists AS (SELECT list_id, terms, n_terms, threshold FROM ({TARGET_TERMS_NORMALIZE_SQL}) WHERE valid),
  toks AS (SELECT *, {q.clean_tokens("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS t
           FROM entries),
  scored AS (
    SELECT l.list_id, l.n_terms, l.threshold, e."partition", e."offset", e._id, e.pub_date,
           len(list_filter(l.terms, lambda w: list_contains(e.t, w))) AS hits
    FROM toks e CROSS JOIN lists l
  ),
  g AS (
    SELECT list_id, "partition", "offset", _id, pub_date, threshold,
           {q.rounded("sum(hits)", "count(*)", "n_terms")} AS relativity
    FROM scored GROUP BY list_id, n_terms, threshold, "partition", "offset", _id, pub_date
  )
SELECT list_id, "partition", "offset", _id, pub_date, relativity FROM g WHERE relativity >= threshold
"""
