"""Jobs over the monthly archive: response checks, landing and publishing.

Publishing jobs write topic messages (a Parquet folder standing in for the
topic, or Kafka with ``fmt='kafka'``) under the shared work folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.articles import ARTICLE_FIELDS, article_json, parse_pub_date
from ..functions.months import Month, horizon_months, month_frame, validate_month_range
from ..operators.profiles import month_profile
from ..session import new_run_dir
from ..sources.archive import (
    archive_requests,
    classify_responses,
    judged_answers,
    response_status,
    select_archive_months,
    typed_docs,
    unnest_docs,
)
from ..sources.http_archive import Service, fetch_once
from ..sources.tables import ARCHIVE_RESPONSES, ARTICLE_ARCHIVE, read_table
from ..sources.topic import write_messages
from . import sqltext as q
from .topic_jobs import recent

log = logging.getLogger(__name__)

# The month range the backfill jobs are run for by default (inclusive).
FIRST_MONTH: Month = (2021, 11)
LAST_MONTH: Month = (2022, 2)
# The live poll cycle and recency horizon, in seconds.
POLL_INTERVAL_S = 1800


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_RESPONSES)


def archive_response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive and poll response classified good or failed, with its
    number of documents when good."""
    return response_status(_responses(spark, tables_dir))


GOOD_SQL = ("(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.response') = 'OBJECT' "
            "AND json_type(body, '$.response.docs') = 'ARRAY')")

ARCHIVE_RESPONSE_STATUS_SQL = f"""
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM archive_responses),
g AS (SELECT *, coalesce(json_type(vb) = 'OBJECT' AND json_type(vb, '$.response') = 'OBJECT'
                         AND json_type(vb, '$.response.docs') = 'ARRAY', FALSE) AS good FROM v)
SELECT response_id, request_kind, year, month, status, good,
       CASE WHEN good THEN json_array_length(vb, '$.response.docs')::INTEGER END AS n_docs
FROM g
"""

GOOD_DOCS_SQL = """
  v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM archive_responses),
  g AS (SELECT * FROM v WHERE coalesce(json_type(vb) = 'OBJECT' AND json_type(vb, '$.response') = 'OBJECT'
                                       AND json_type(vb, '$.response.docs') = 'ARRAY', FALSE)),
  d AS (SELECT response_id, request_kind, year, month, requested_at,
               unnest(range(json_array_length(vb, '$.response.docs')::BIGINT))::INTEGER AS doc_index,
               unnest(json_extract(vb, '$.response.docs')::JSON[]) AS doc
        FROM g)"""


def archive_docs_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document of every good response, as raw JSON text."""
    return unnest_docs(_responses(spark, tables_dir))


ARCHIVE_DOCS_UNNEST_SQL = f"""
WITH {GOOD_DOCS_SQL}
SELECT response_id, request_kind, doc_index, doc->>'$._id' AS _id, doc::VARCHAR AS doc FROM d
"""


def failed_archive_months(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                          last: Month = LAST_MONTH) -> DataFrame:
    """Per month of the range: archive requests, good responses, and whether
    the month failed (no good response), including months never requested."""
    first, last = validate_month_range(first, last)
    status = classify_responses(archive_requests(_responses(spark, tables_dir), first, last))
    counts = status.groupBy("year", "month").agg(F.count(F.lit(1)).alias("requests"),
                                                 F.count_if("good").alias("good"))
    months = month_frame(spark, first, last)
    out = months.join(counts, ["year", "month"], "left")
    return out.select("year", "month", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
                      (F.coalesce("good", F.lit(0)) == 0).alias("failed"))


FAILED_ARCHIVE_MONTHS_SQL = f"""
WITH m AS (SELECT (i // 12)::INTEGER AS year, (i % 12 + 1)::INTEGER AS month
           FROM range({2021 * 12 + 10}, {2022 * 12 + 1} + 1) t(i)),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM archive_responses WHERE request_kind = 'archive'),
c AS (SELECT year, month, count(*) AS requests,
             count(*) FILTER (WHERE coalesce(json_type(vb) = 'OBJECT' AND json_type(vb, '$.response') = 'OBJECT'
                                             AND json_type(vb, '$.response.docs') = 'ARRAY', FALSE)) AS good
      FROM v GROUP BY year, month)
SELECT m.year, m.month, coalesce(requests, 0)::BIGINT AS requests, coalesce(good, 0)::BIGINT AS good,
       coalesce(good, 0) = 0 AS failed
FROM m LEFT JOIN c USING (year, month)
"""


def archive_month_select(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                         last: Month = LAST_MONTH) -> DataFrame:
    """Typed archive rows filed under a month of the inclusive range."""
    first, last = validate_month_range(first, last)
    return select_archive_months(read_table(spark, tables_dir, ARTICLE_ARCHIVE), first, last)


ARCHIVE_MONTH_SELECT_SQL = """
SELECT * FROM article_archive
WHERE (archive_year * 12 + archive_month) BETWEEN (2021 * 12 + 11) AND (2022 * 12 + 2)
"""


def month_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive month: rows, distinct ids, null pub_dates and rows filed
    under a month other than their publication month."""
    return month_profile(read_table(spark, tables_dir, ARTICLE_ARCHIVE))


MONTH_ARTICLE_COUNTS_SQL = """
SELECT archive_year, archive_month, count(*) AS rows, count(DISTINCT _id) AS distinct_ids,
       count(*) FILTER (WHERE pub_date IS NULL) AS null_pub_date,
       count(*) FILTER (WHERE pub_date IS NOT NULL AND (year(pub_date AT TIME ZONE 'UTC') <> archive_year OR month(pub_date AT TIME ZONE 'UTC') <> archive_month)) AS filed_elsewhere
FROM article_archive GROUP BY archive_year, archive_month
"""


def land_archive(responses: DataFrame, out_dir: str) -> str:
    """Land archive responses in one pass as one table partitioned by archive
    month.  By ``landing``, ``article`` rows are the typed documents of good
    responses, ``failed`` rows record each failed response with its status,
    and an ``empty`` row stands for a good response without documents.
    Re-running replaces every month that the responses name, whatever was
    landed for it before.  Returns the table path."""
    archive = classify_responses(responses.where(F.col("request_kind") == "archive"))
    # A response without documents yields one row with no document, any other one row per document.
    full = F.coalesce(F.col("good") & (F.size("_docs") > 0), F.lit(False))
    docs = F.when(full, F.col("_docs")).otherwise(F.array(F.lit(None).cast("string")))
    landing = F.when(full, "article").when(F.col("good"), "empty").otherwise("failed")
    rows = archive.select("response_id", "status", landing.alias("landing"), F.col("year").alias("archive_year"),
                          F.col("month").alias("archive_month"), F.posexplode(docs).alias("doc_index", "doc"))
    typed = typed_docs(rows, keep=("response_id", "doc_index", "status", "landing", "archive_year", "archive_month"))
    landed = typed.select(
        "response_id", F.col("doc_index").cast("int"), "archive_year", "archive_month", *ARTICLE_FIELDS,
        F.when(F.col("landing") == "failed", F.col("status")).alias("status"), "landing")
    table = f"{out_dir}/archive"
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_year", "archive_month").parquet(table))
    return table


def landed_archive(spark: SparkSession, table: str) -> DataFrame:
    """The typed article rows of a landed archive table."""
    return spark.read.parquet(table).where(F.col("landing") == "article").select(
        "response_id", "doc_index", "archive_year", "archive_month", *ARTICLE_FIELDS)


def landed_failures(spark: SparkSession, table: str) -> DataFrame:
    """The failed responses recorded in a landed archive table."""
    return spark.read.parquet(table).where(F.col("landing") == "failed").select(
        "response_id", F.col("archive_year").alias("year"), F.col("archive_month").alias("month"), "status")


def archive_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the archive responses as a typed article table partitioned by
    archive month, and return the landed rows."""
    return landed_archive(spark, land_archive(_responses(spark, tables_dir), new_run_dir(spark, "archive_landing")))


# The topic partition of each producer.
BACKFILL_PARTITION, LIVE_PARTITION = 0, 1


def topic_rows(msgs: DataFrame, partition: int) -> DataFrame:
    """Messages with a topic position: the producer's partition and an offset
    that is unique in it (a digest of the response id and document index, as
    response ids may use all 63 bits)."""
    return msgs.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(partition).cast("int").alias("partition"),
        F.xxhash64("response_id", "doc_index").bitwiseAND(F.lit((1 << 63) - 1)).alias("offset"))


def backfill_messages(responses: DataFrame, first: Month, last: Month) -> DataFrame:
    """Documents of good archive responses in the month range, as messages."""
    docs = unnest_docs(archive_requests(responses, first, last), keep=("response_id",))
    return docs.select("response_id", "doc_index", "_id", F.col("doc").alias("value"))


def failed_months(spark: SparkSession, responses: DataFrame, first: Month, last: Month) -> DataFrame:
    """Months of the range without a good archive response."""
    status = classify_responses(archive_requests(responses, first, last))
    good = status.where("good").select("year", "month").distinct()
    return month_frame(spark, first, last).join(good, ["year", "month"], "left_anti")


def fetch_months(requests: DataFrame, first: Month, last: Month, service: Service, run_dir: str,
                 key: str | None = None) -> DataFrame:
    """Fetch the requests for a month range from the archive service and return every answer, judged.

    Answers are landed once under ``run_dir``, so a second start asks only for
    what is missing; ``failed_months`` beside them lists the months without a
    good answer.
    """
    first, last = validate_month_range(first, last)
    answers = fetch_once(requests, first, last, service, f"{run_dir}/responses", key)
    failed_months(requests.sparkSession, answers, first, last).write.mode("overwrite").parquet(f"{run_dir}/failed_months")
    log.info("months without a good answer are listed in %s/failed_months", run_dir)
    return judged_answers(answers)


def archive_backfill_publish(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                             last: Month = LAST_MONTH, topic_dir: str | None = None,
                             fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish every document of the range's good archive responses to the
    topic, one JSON message each, and report the months that failed."""
    first, last = validate_month_range(first, last)
    run = new_run_dir(spark, "archive_backfill")
    topic_dir = topic_dir or f"{run}/topic"
    responses = _responses(spark, tables_dir)
    msgs = backfill_messages(responses, first, last)
    write_messages(msgs.withColumn("value", F.encode("value", "UTF-8")), topic_dir, fmt, options=options)
    bad = failed_months(spark, responses, first, last)
    bad.write.mode("overwrite").parquet(f"{run}/failed_months")
    log.info("backfill months without a good response are listed in %s/failed_months", run)
    if fmt != "parquet":
        return msgs
    out = spark.read.parquet(topic_dir)
    return out.select("response_id", "doc_index", "_id", F.col("value").cast("string").alias("value"))


ARCHIVE_BACKFILL_PUBLISH_SQL = f"""
WITH {GOOD_DOCS_SQL}
SELECT response_id, doc_index, doc->>'$._id' AS _id, doc::VARCHAR AS value FROM d
WHERE request_kind = 'archive' AND (year * 12 + month) BETWEEN (2021 * 12 + 11) AND (2022 * 12 + 2)
"""


def archive_to_topic(spark: SparkSession, tables_dir: str, first: Month = FIRST_MONTH,
                     last: Month = LAST_MONTH, topic_dir: str | None = None,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish typed archive rows of the month range as UTF-8 JSON messages
    with nulls kept, and return the published messages."""
    first, last = validate_month_range(first, last)
    rows = select_archive_months(read_table(spark, tables_dir, ARTICLE_ARCHIVE), first, last)
    msgs = rows.select("_id", F.encode(article_json(), "UTF-8").alias("value"))
    topic_dir = topic_dir or f"{new_run_dir(spark, 'archive_to_topic')}/topic"
    write_messages(msgs, topic_dir, fmt, options=options)
    if fmt != "parquet":
        return msgs
    return spark.read.parquet(topic_dir).select("_id", "value")


def poll_candidates(responses: DataFrame) -> DataFrame:
    """Documents of good poll responses with their poll time and pub_date."""
    polls = responses.where(F.col("request_kind") == "poll")
    docs = unnest_docs(polls, keep=("response_id", "requested_at"))
    pub = parse_pub_date(F.from_json("doc", "pub_date string")["pub_date"])
    return docs.select("response_id", "doc_index", "_id", "requested_at", pub.alias("pub_date"),
                       F.col("doc").alias("value"))


def recent_at_poll(candidates: DataFrame, horizon_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Candidates at most ``horizon_s`` old at their poll (future dates pass)."""
    return candidates.where(recent(F.col("pub_date"), F.col("requested_at"), horizon_s))


def live_poll_messages(responses: DataFrame, horizon_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Each article id once, from its earliest passing poll."""
    passing = recent_at_poll(poll_candidates(responses), horizon_s).where(F.col("_id").isNotNull())
    first = F.min(F.struct("requested_at", "response_id", "doc_index", "pub_date", "value")).alias("_f")
    g = passing.groupBy("_id").agg(first)
    return g.select("_id", "_f.response_id", "_f.doc_index", "_f.requested_at", "_f.pub_date", "_f.value")


def live_poll_publish(spark: SparkSession, tables_dir: str, horizon_s: int = POLL_INTERVAL_S,
                      topic_dir: str | None = None, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Forward articles from live polls that are recent at poll time to the
    topic, each article id once across overlapping polls."""
    msgs = live_poll_messages(_responses(spark, tables_dir), horizon_s)
    topic_dir = topic_dir or f"{new_run_dir(spark, 'live_poll')}/topic"
    write_messages(msgs.withColumn("value", F.encode("value", "UTF-8")), topic_dir, fmt, options=options)
    if fmt != "parquet":
        return msgs
    out = spark.read.parquet(topic_dir)
    return out.select("_id", "response_id", "requested_at", "pub_date", F.col("value").cast("string").alias("value"))


def poll_months(as_of: dt.datetime | None = None, horizon_s: int = POLL_INTERVAL_S) -> list[Month]:
    """The months a live poll at ``as_of`` must request: every month the
    recency horizon touches, so the first minutes of a month still see the
    end of the previous one."""
    return horizon_months(as_of or dt.datetime.now(dt.timezone.utc), horizon_s)


LIVE_POLL_PUBLISH_SQL = f"""
WITH {GOOD_DOCS_SQL},
c AS (
  SELECT response_id, doc_index, requested_at, doc->>'$._id' AS _id, doc::VARCHAR AS value,
         {q.pub_date("(CASE WHEN json_type(doc, '$.pub_date') = 'VARCHAR' THEN doc->>'$.pub_date' END)")} AS pub_date
  FROM d WHERE request_kind = 'poll'
),
p AS (SELECT * FROM c WHERE _id IS NOT NULL AND pub_date >= requested_at - INTERVAL 1800 SECOND)
SELECT _id, arg_min(response_id, (requested_at, response_id, doc_index)) AS response_id,
       min(requested_at) AS requested_at,
       arg_min(pub_date, (requested_at, response_id, doc_index)) AS pub_date,
       arg_min(value, (requested_at, response_id, doc_index)) AS value
FROM p GROUP BY _id
"""


ARCHIVE_LANDING_SQL = f"""
WITH {GOOD_DOCS_SQL}
SELECT response_id, doc_index, year AS archive_year, month AS archive_month,
       {q.typed_article("(CASE WHEN json_type(doc) = 'OBJECT' THEN doc END)")}
FROM d WHERE request_kind = 'archive'
"""
