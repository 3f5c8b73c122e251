"""Jobs over the topic log: decoding, parsing, audits and delivery reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.articles import (
    ARTICLE_FIELDS,
    decode_value,
    head_main,
    is_json_object,
    json_value_kind,
    parse_pub_date,
    with_article,
)
from ..operators import deliveries, profiles
from ..operators.relevance import score_rounding, with_head_main
from ..session import new_run_dir
from ..sources.topic import parsed_articles, topic_messages
from ..streaming.relevance import topic_articles
from . import sqltext as q


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_messages(spark, tables_dir)


def message_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message value decoded from UTF-8 to text, unchanged."""
    return _topic(spark, tables_dir).select("partition", "offset", decode_value(F.col("value")).alias("value_text"))


MESSAGE_VALUE_DECODE_SQL = 'SELECT "partition", "offset", decode(value) AS value_text FROM topic_messages'


def article_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed permissively into the eleven article fields."""
    return parsed_articles(_topic(spark, tables_dir), keep=("partition", "offset"))


def article_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed, keeping the six fields the relevance query reads."""
    arts = parsed_articles(_topic(spark, tables_dir), keep=("partition", "offset"),
                           fields=("_id", "abstract", "lead_paragraph", "headline", "keywords", "pub_date"))
    return arts.select("partition", "offset", "_id", "abstract", "lead_paragraph",
                       head_main(F.col("headline")).alias("head_main"), "keywords", "pub_date")


def pub_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For messages that are JSON objects: pub_date as written and as an instant."""
    text = _topic(spark, tables_dir).select("partition", "offset", decode_value(F.col("value")).alias("_t"))
    objs = text.where(is_json_object(F.col("_t")))
    wire = objs.select("partition", "offset", F.from_json("_t", "pub_date string").alias("_w"))
    return wire.select("partition", "offset", F.col("_w.pub_date").alias("pub_date_text"),
                       parse_pub_date(F.col("_w.pub_date")).alias("pub_date"))


PUB_DATE_PARSE_SQL = f"""
WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj FROM topic_messages),
o AS (SELECT "partition", "offset", vj FROM m WHERE json_type(vj) = 'OBJECT'),
t AS (SELECT "partition", "offset",
             CASE WHEN json_type(vj, '$.pub_date') IN ('OBJECT', 'ARRAY') THEN json_extract(vj, '$.pub_date')::VARCHAR
                  ELSE vj->>'$.pub_date' END AS pub_date_text FROM o)
SELECT "partition", "offset", pub_date_text, {q.pub_date('pub_date_text')} AS pub_date FROM t
"""


def message_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is not a JSON object, with the reason."""
    text = _topic(spark, tables_dir).select("partition", "offset", "broker_ts",
                                            decode_value(F.col("value")).alias("_t"))
    kinds = text.select("partition", "offset", "broker_ts", json_value_kind(F.col("_t")).alias("reason"))
    return kinds.where(F.col("reason").isNotNull())


MESSAGE_PARSE_FAILURES_SQL = """
WITH m AS (SELECT "partition", "offset", broker_ts, value,
                  CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value) END AS vj
           FROM topic_messages),
k AS (SELECT "partition", "offset", broker_ts,
             CASE WHEN value IS NULL THEN 'null'
                  WHEN octet_length(value) = 0 THEN 'empty'
                  WHEN vj IS NULL THEN 'not_json'
                  WHEN json_type(vj) <> 'OBJECT' THEN 'not_object' END AS reason
      FROM m)
SELECT * FROM k WHERE reason IS NOT NULL
"""

# The instant recency is tested at, and the default horizon in seconds.
RECENCY_AS_OF = dt.datetime(2022, 6, 15, 12, 0, 0, tzinfo=dt.timezone.utc)
RECENCY_HORIZON_S = 1800


def recency_filter(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RECENCY_AS_OF,
                   horizon_s: int = RECENCY_HORIZON_S) -> DataFrame:
    """Topic articles published at most ``horizon_s`` seconds before ``as_of``
    (inclusive); future-dated ones pass, unreadable dates fail."""
    arts = parsed_articles(_topic(spark, tables_dir), keep=("partition", "offset"), fields=("_id", "pub_date"))
    return arts.where(recent(F.col("pub_date"), F.lit(as_of), horizon_s))


def recent(pub_date, as_of, horizon_s: int):
    """``as_of - pub_date <= horizon`` on instants; null dates fail."""
    return F.unix_micros(pub_date) >= F.unix_micros(as_of) - F.lit(horizon_s * 1_000_000)


RECENCY_FILTER_SQL = f"""
WITH {q.topic_entries()}
SELECT "partition", "offset", _id, pub_date FROM arts
WHERE pub_date >= TIMESTAMPTZ '2022-06-15 12:00:00+00' - INTERVAL 1800 SECOND
"""


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: first and last offsets, count and missing offsets."""
    return profiles.offset_audit(_topic(spark, tables_dir))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM topic_messages GROUP BY "partition"
"""


def exact_retry_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct payload, at its first copy, with its copy count."""
    return deliveries.exact_retry_dedupe(_topic(spark, tables_dir))


EXACT_RETRY_DEDUPE_SQL = """
SELECT arg_min("partition", (broker_ts, "partition", "offset")) AS "partition",
       arg_min("offset", (broker_ts, "partition", "offset")) AS "offset",
       min(broker_ts) AS broker_ts, count(*) AS copies
FROM topic_messages WHERE value IS NOT NULL GROUP BY value
"""

LATEST_FIELDS = ("abstract", "lead_paragraph", "head_main", "pub_date", "keywords")


def article_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last delivered version of every article id on the topic."""
    arts = with_head_main(parsed_articles(_topic(spark, tables_dir)))
    return deliveries.latest_versions(arts, LATEST_FIELDS)


def _parsed_with_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = ("_id", "abstract", "lead_paragraph", "headline", "pub_date")
    arts = parsed_articles(_topic(spark, tables_dir), keep=("partition", "offset", "broker_ts"), fields=fields)
    return with_head_main(arts)


def article_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article id's distinct versions in order of first delivery."""
    return deliveries.version_history(_parsed_with_head(spark, tables_dir))


ARTICLE_VERSION_HISTORY_SQL = f"""
WITH {q.topic_entries()},
v AS (
  SELECT _id, abstract, lead_paragraph, head_main, pub_date, count(*) AS deliveries,
         min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
         min((broker_ts, "partition", "offset")) AS firstpos
  FROM arts WHERE _id IS NOT NULL
  GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY firstpos)::INTEGER AS version_no,
       abstract, lead_paragraph, head_main, pub_date, deliveries, first_broker_ts, last_broker_ts
FROM v
"""


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article id: deliveries, distinct payloads, versions and times."""
    msgs = _topic(spark, tables_dir)
    text = msgs.select("broker_ts", "value", decode_value(F.col("value")).alias("_t"))
    fields = ("_id", "abstract", "lead_paragraph", "headline", "pub_date")
    arts = with_head_main(with_article(text, "_t", keep=("broker_ts", "value"), fields=fields))
    return deliveries.delivery_report(arts)


DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH {q.topic_entries()},
a AS (SELECT arts.*, t.value FROM arts JOIN topic_messages t USING ("partition", "offset"))
SELECT _id, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       count(DISTINCT (abstract, lead_paragraph, head_main, pub_date)) AS versions,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM a WHERE _id IS NOT NULL GROUP BY _id
"""


def doc_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level members of the topic's article objects: presence and nulls."""
    text = _topic(spark, tables_dir).select(decode_value(F.col("value")).alias("_text"))
    return profiles.field_inventory(text.where(is_json_object(F.col("_text"))))


# Lag percentiles used to pick watermark and recency settings.
LAG_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of broker time minus publication time, in seconds."""
    arts = parsed_articles(_topic(spark, tables_dir), keep=("broker_ts",), fields=("pub_date",))
    lag = ((F.unix_micros("broker_ts") - F.unix_micros("pub_date")) / F.lit(1e6)).alias("lag")
    lags = arts.where(F.col("pub_date").isNotNull()).select(lag)
    return profiles.quantiles(lags, "lag", LAG_QUANTILES, accuracy, "lag_seconds")


def distinct_articles_per_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct article ids per UTC publication month."""
    arts = parsed_articles(_topic(spark, tables_dir), keep=(), fields=("_id", "pub_date"))
    return profiles.distinct_ids_per_month(arts)


def relevance_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of topic relevance.  Only numbers are
    summed per article version, so copies of one version build no long keyword list."""
    scores = score_rounding(topic_articles(topic_messages(spark, tables_dir)))
    return profiles.quantiles(scores, "relativity", (0.5, 0.9, 0.99), accuracy, "relativity")


LANDED = "landing"


def land_topic(messages: DataFrame, out_dir: str) -> str:
    """Land the log in one pass as one table partitioned by ``landing``:
    ``article`` rows hold the typed fields of JSON objects, ``quarantine``
    rows hold the raw value and the reason it is not an article.  Each
    message lands in exactly one partition.  Returns the table path."""
    text = messages.select("partition", "offset", "broker_ts", "value",
                           decode_value(F.col("value")).alias("_text"))
    kinded = text.withColumn("reason", json_value_kind(F.col("_text")))
    typed = with_article(kinded, "_text", keep=("partition", "offset", "broker_ts", "value", "reason"))
    landed = typed.select(
        "partition", "offset", "broker_ts",
        *[F.when(F.col("reason").isNull(), F.col(f)).alias(f) for f in ARTICLE_FIELDS],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
        F.when(F.col("reason").isNull(), F.lit("article")).otherwise(F.lit("quarantine")).alias(LANDED))
    table = f"{out_dir}/topic"
    landed.write.mode("overwrite").partitionBy(LANDED).parquet(table)
    return table


def landed_articles(spark: SparkSession, table: str) -> DataFrame:
    """The typed article side of a landed topic table."""
    return spark.read.parquet(table).where(F.col(LANDED) == "article") \
        .select("partition", "offset", "broker_ts", *ARTICLE_FIELDS)


def landed_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined messages of a landed topic table."""
    return spark.read.parquet(table).where(F.col(LANDED) == "quarantine") \
        .select("partition", "offset", "broker_ts", "value", "reason")


def topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic log as a typed article table (non-article values go to
    quarantine) and return the landed articles."""
    return landed_articles(spark, land_topic(_topic(spark, tables_dir), new_run_dir(spark, "topic_landing")))


ARTICLE_LATEST_VERSION_SQL = f"""
WITH {q.topic_objects()},
  typed AS (SELECT "partition", "offset", broker_ts, {q.typed_article("j")} FROM msgs),
  r AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM typed WHERE _id IS NOT NULL)
SELECT _id, "partition", "offset", broker_ts, abstract, lead_paragraph, headline['main'] AS head_main, pub_date, keywords
FROM r WHERE rn = 1
"""

ARTICLE_JSON_PARSE_SQL = f"""
WITH {q.topic_objects()}
SELECT "partition", "offset", {q.typed_article("j")} FROM msgs
"""

ARTICLE_PROJECT_SQL = f"""
WITH {q.topic_objects()},
  typed AS (SELECT "partition", "offset", {q.typed_article("j")} FROM msgs)
SELECT "partition", "offset", _id, abstract, lead_paragraph, headline['main'] AS head_main, keywords, pub_date
FROM typed
"""

TOPIC_LANDING_SQL = f"""
WITH {q.topic_objects()}
SELECT "partition", "offset", broker_ts, {q.typed_article("j")} FROM msgs WHERE j IS NOT NULL
"""

DOC_FIELD_INVENTORY_SQL = """
WITH m AS (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj FROM topic_messages),
o AS (SELECT vj FROM m WHERE json_type(vj) = 'OBJECT'),
k AS (SELECT unnest(json_keys(vj)) AS field, vj FROM o)
SELECT field, count(*) AS messages, count(*) FILTER (WHERE json_type(vj, '$."' || field || '"') = 'NULL') AS null_values,
       field IN ('_id', 'abstract', 'web_url', 'lead_paragraph', 'source', 'headline', 'keywords', 'pub_date',
                 'section_name', 'subsection_name', 'type_of_material') AS in_schema
FROM k GROUP BY field
"""
