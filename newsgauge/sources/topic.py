"""The news topic: an append-only log of one JSON article per message.

A message has ``partition, offset`` (its position), ``broker_ts`` (the
broker's append time), a null ``key`` and the article bytes in ``value``.
The topic is read from Kafka when the connector is on the classpath, or from
a landed Parquet copy of the log; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.articles import ARTICLE_FIELDS, decode_value, is_json_object, with_article
from .tables import TOPIC_MESSAGES, read_table, read_table_stream

POSITION = ("partition", "offset")


def kafka_messages(df: DataFrame) -> DataFrame:
    """Kafka source rows in the topic's column names."""
    return df.select("partition", "offset", F.col("timestamp").alias("broker_ts"),
                     "key", "value", "topic")


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                     stream: bool = True, options: dict | None = None,
                     min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector).  Streams start
    at the earliest offset unless told otherwise; progress lives in the
    query's checkpoint.  ``min_partitions`` splits topic partitions into more
    Spark tasks when the topic has fewer partitions than the cluster has cores."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    df = reader.options(**(options or {})).load()
    return kafka_messages(df)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic log as a batch DataFrame."""
    return read_table(spark, tables_dir, TOPIC_MESSAGES)


def topic_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic log as a stream, from its earliest message."""
    return read_table_stream(spark, tables_dir, TOPIC_MESSAGES, max_files_per_trigger)


def decoded(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Message values decoded from UTF-8 as ``value_text``."""
    return messages.select(*keep, decode_value(F.col("value")).alias("value_text"))


def parsed_articles(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "broker_ts"),
                    fields: tuple[str, ...] = ARTICLE_FIELDS) -> DataFrame:
    """Every message parsed into typed article fields; values that are not
    JSON objects give nulls."""
    text = messages.select(*keep, decode_value(F.col("value")).alias("_text"))
    return with_article(text, "_text", keep=keep, fields=fields)


def article_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "broker_ts"),
                     fields: tuple[str, ...] = ARTICLE_FIELDS) -> DataFrame:
    """Only the messages whose value is a JSON object, parsed."""
    text = messages.select(*keep, decode_value(F.col("value")).alias("_text"))
    return with_article(text.where(is_json_object(F.col("_text"))), "_text", keep=keep, fields=fields)


def write_messages(values: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                   options: dict | None = None) -> None:
    """Publish messages (a ``value`` column, optional ``key``) to the topic:
    a Kafka topic with ``fmt='kafka'`` (options name servers and topic), or a
    folder of Parquet messages."""
    out = values if "key" in values.columns else values.withColumn("key", F.lit(None).cast("binary"))
    if fmt == "kafka":
        out.select("key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        out.write.mode(mode).format(fmt).options(**(options or {})).save(path)
