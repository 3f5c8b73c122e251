"""The whole news pipeline: archive backfill and live polls into one topic,
the topic streamed through the relevance query into the store.

:func:`run_pipeline` is the library's single entry point for a run; the
``(spark, tables_dir)`` jobs below run it over landed archive responses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.months import Month, validate_month_range
from ..functions.scoring import DEFAULT_TARGETS, DEFAULT_THRESHOLD
from ..operators.relevance import RESULT_COLUMNS, relevance_groups, relevance_rows
from ..session import new_run_dir
from ..sources.archive import select_archive_months, unnest_docs
from ..sources.http_archive import Service, landed_answers
from ..sources.store import DOCUMENT_SCHEMA, commits, follow_batches, read_store, replace_table, write_batch
from ..sources.tables import ARCHIVE_RESPONSES, ARTICLE_ARCHIVE, RESULT_STORE, read_table, read_table_stream
from ..sources.topic import parsed_articles, write_messages
from ..streaming.polls import POLL_TRIGGER, start_live_polls
from ..streaming.relevance import READ_FIELDS, topic_articles, watermarked_relevance
from ..streaming.sinks import run_to_end, to_store
from . import sqltext as q
from .archive_jobs import (
    BACKFILL_PARTITION,
    FIRST_MONTH,
    GOOD_DOCS_SQL,
    LAST_MONTH,
    LIVE_PARTITION,
    LIVE_POLL_PUBLISH_SQL,
    backfill_messages,
    failed_months,
    fetch_months,
    live_poll_messages,
    topic_rows,
)

log = logging.getLogger(__name__)

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
])
MONTH_STRIDE = 1_000_000


def _publish_once(messages: DataFrame, path: str) -> None:
    """Write a producer's messages unless an earlier start of this run has finished that."""
    spark = messages.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        write_messages(messages, path, mode="overwrite")


def range_batch_id(first: Month, last: Month) -> int:
    """A store batch id naming a backfill range, so re-running it replaces it."""
    return (first[0] * 12 + first[1] - 1) * MONTH_STRIDE + (last[0] * 12 + last[1] - 1)


def relevance_backfill(spark: SparkSession, archive: DataFrame, first: Month, last: Month, store_path: str,
                       targets=DEFAULT_TARGETS, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score the archive rows filed in the month range in one batch (no
    watermark, nothing lost) and write them to the store under the range's
    batch id; a re-run of the range replaces its rows."""
    first, last = validate_month_range(first, last)
    scored = relevance_groups(select_archive_months(archive, first, last), targets, threshold)
    write_batch(scored, range_batch_id(first, last), store_path)
    return read_store(spark, store_path, scored.schema).where(F.col("batch_id") == range_batch_id(first, last))


def relevance_backfill_to_store(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                                last: Month = LAST_MONTH) -> DataFrame:
    """Score all archived articles of the month range in one batch and write
    them to a result store; returns the stored rows."""
    first, last = validate_month_range(first, last)
    run = new_run_dir(spark, "backfill_store")
    stored = relevance_backfill(spark, read_table(spark, tables_dir, ARTICLE_ARCHIVE), first, last, f"{run}/store")
    return stored.select(*RESULT_COLUMNS)


def run_pipeline(spark: SparkSession, responses: DataFrame, run_dir: str, first: Month = FIRST_MONTH,
                 last: Month = LAST_MONTH, archive: bool = False, live: bool = False,
                 targets=DEFAULT_TARGETS, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Publish the backfill (``archive``) and live polls (``live``) to one
    topic, stream it through the watermarked relevance query into the store
    with a checkpoint, and return the store path.  With neither flag nothing
    is published and the store stays empty.  A run that stopped can be started
    again with the same ``run_dir``: what it had published stays as it is."""
    first, last = validate_month_range(first, last)
    topic, store, checkpoint = f"{run_dir}/topic", f"{run_dir}/store", f"{run_dir}/checkpoint"
    published = False
    if archive:
        _publish_once(topic_rows(backfill_messages(responses, first, last), BACKFILL_PARTITION), f"{topic}/backfill")
        failed_months(spark, responses, first, last).write.mode("overwrite").parquet(f"{run_dir}/failed_months")
        published = True
    if live:
        _publish_once(topic_rows(live_poll_messages(responses), LIVE_PARTITION), f"{topic}/live")
        published = True
    if not published:
        return store
    stream = watermarked_relevance(spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(topic), targets, threshold)
    run_to_end(to_store(stream, store, checkpoint))
    return store


def http_backfill(requests: DataFrame, first: Month, last: Month, service: Service, run_dir: str, key: str | None = None,
                  targets=DEFAULT_TARGETS, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Fetch a month range from the archive service, publish its articles, score them and store the result.

    ``requests`` (``year, month, request_no``) are those of the range; see
    :func:`newsgauge.sources.http_archive.month_requests`.  Every answer is
    landed once in ``responses``; ``topic`` and ``store`` and ``failed_months``
    under ``run_dir`` come from there.  A run that stopped anywhere can be started
    again with the same folder, and so can one that ended: the store holds the
    same rows.  Returns the store's path.
    """
    first, last = validate_month_range(first, last)
    spark, topic, store = requests.sparkSession, f"{run_dir}/topic", f"{run_dir}/store"
    fetch_months(requests, first, last, service, run_dir, key)
    answers = landed_answers(spark, f"{run_dir}/responses")
    place = ("year", "month", "request_no", "doc_index")
    docs = unnest_docs(answers, keep=place[:3])
    _publish_once(docs.select(*place, F.encode("doc", "UTF-8").alias("value")), topic)
    messages = spark.read.schema("year int, month int, request_no int, doc_index int, value binary").parquet(topic)
    scored = relevance_groups(parsed_articles(messages, keep=place, fields=READ_FIELDS), targets, threshold, order=place)
    write_batch(scored, range_batch_id(first, last), store)
    return store


def news_run_end_to_end(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                        last: Month = LAST_MONTH, archive: bool = True, live: bool = True) -> DataFrame:
    """The whole run over the landed archive responses, with backfill and
    live polling on; returns the final store."""
    first, last = validate_month_range(first, last)
    run = new_run_dir(spark, "news_run")
    store = run_pipeline(spark, read_table(spark, tables_dir, ARCHIVE_RESPONSES), run, first, last, archive, live)
    return read_store(spark, store, DOCUMENT_SCHEMA).select(*RESULT_COLUMNS)


def start_live_news(polls: DataFrame, run_dir: str, targets=DEFAULT_TARGETS, threshold: float = DEFAULT_THRESHOLD,
                    bounded: bool = False, stored_before: DataFrame | None = None) -> list[StreamingQuery]:
    """Publish live polls to a topic, score its articles into a store, and deliver what is stored.

    ``polls`` is a stream of poll responses.  Three streams run side by side,
    the first on the 1,800-second poll cycle: ``topic``, ``store`` and
    ``delivered`` (a store as well) under ``run_dir`` each receive every article
    once, also when the run is stopped anywhere and started again with the same
    folder.  No watermark drops or holds back an article.  ``bounded`` takes the
    polls available now and returns when all are delivered.  A new store starts
    with the rows of ``stored_before``, which are not delivered.
    """
    spark, store = polls.sparkSession, f"{run_dir}/store"
    if stored_before is not None and not commits(spark, store):
        replace_table(stored_before, store, [])

    # A stream can only follow a folder that exists.  The file sink's log names the committed files in
    # the topic, so a batch that is written again is read once.
    topic = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run_dir}/topic")
    topic.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(topic)
    messages = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{run_dir}/topic")
    scored = relevance_rows(topic_articles(messages), targets, threshold)
    once = {"availableNow": True}
    always = once if bounded else {"processingTime": "10 seconds"}

    def deliver(batch: str, batch_id: int) -> None:
        write_batch(spark.read.schema(scored.schema).parquet(batch), batch_id, f"{run_dir}/delivered")

    starts = [
        lambda: start_live_polls(polls, f"{run_dir}/topic", f"{run_dir}/checkpoints/topic", trigger=once if bounded else POLL_TRIGGER),
        lambda: to_store(scored, store, f"{run_dir}/checkpoints/store", trigger=always),
        lambda: follow_batches(spark, store, deliver, f"{run_dir}/checkpoints/delivered", trigger=always),
    ]
    return [run_to_end(start()) if bounded else start() for start in starts]


def live_news_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed polls run through the live feed: what a follower of the store receives.

    The store starts with the documents of earlier runs; the follower gets only what this run appends.
    """
    run = new_run_dir(spark, "live_news")
    start_live_news(read_table_stream(spark, tables_dir, ARCHIVE_RESPONSES), run, bounded=True,
                    stored_before=read_table(spark, tables_dir, RESULT_STORE))
    return read_store(spark, f"{run}/delivered", DOCUMENT_SCHEMA).select(*RESULT_COLUMNS)


LIVE_NEWS_FEED_SQL = f"""
WITH published AS (
    SELECT response_id, CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM ({LIVE_POLL_PUBLISH_SQL})
  ),{q.json_articles("published", "response_id")},
{q.scored_groups("response_id, pos")}
SELECT * FROM groups
"""

RELEVANCE_BACKFILL_TO_STORE_SQL = f"""
WITH {q.archive_entries("(archive_year * 12 + archive_month) BETWEEN (2021 * 12 + 11) AND (2022 * 12 + 2)")},
{q.scored_groups("rid, pos")}
SELECT * FROM groups
"""

NEWS_RUN_END_TO_END_SQL = f"""
WITH {GOOD_DOCS_SQL},
  backfill AS (
    SELECT 0 AS src, response_id, doc_index, doc::VARCHAR AS j FROM d
    WHERE request_kind = 'archive' AND (year * 12 + month) BETWEEN (2021 * 12 + 11) AND (2022 * 12 + 2)
  ),
  live AS (SELECT 1 AS src, response_id, NULL::INTEGER AS doc_index, value AS j FROM ({LIVE_POLL_PUBLISH_SQL})),
  published AS (
    SELECT src, response_id, doc_index, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j
    FROM (SELECT * FROM backfill UNION ALL SELECT * FROM live)
  ),{q.json_articles("published", "src, response_id, doc_index")},
{q.scored_groups("src, response_id, doc_index, pos")}
{q.watermark_cut("<=")}"""
