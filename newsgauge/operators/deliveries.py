"""Operators on repeated deliveries of articles on the topic.

Producers retry (same bytes, later offset), editors re-deliver (same ``_id``,
new text) and copies get re-serialized.  These operators collapse, count and
order those deliveries with aggregations that combine map-side, so a hot
article id costs one partial row per task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbering import number_within

VERSION_FIELDS = ("abstract", "lead_paragraph", "head_main", "pub_date")


def payload_digest(value: Column) -> Column:
    """A fixed-size key for a message payload (SHA-256 of the bytes plus the
    length), so grouping shuffles 40 bytes instead of the article."""
    return F.concat(F.unhex(F.sha2(value, 256)), F.unhex(F.lpad(F.hex(F.length(value)), 16, "0")))


def version_digest(*cols: str) -> Column:
    """A fixed-size key for a version: nulls match nulls, and the JSON form
    keeps ``(a, null)`` apart from ``(null, a)``."""
    parts = [F.unix_micros(F.col(c)).alias(c) if c == "pub_date" else F.col(c) for c in cols]
    return F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256))


def exact_retry_dedupe(messages: DataFrame) -> DataFrame:
    """One row per distinct payload at its first copy (least broker_ts,
    partition, offset), with the number of copies."""
    df = messages.where(F.col("value").isNotNull()).select(
        payload_digest(F.col("value")).alias("_d"),
        F.struct("broker_ts", "partition", "offset").alias("_at"))
    g = df.groupBy("_d").agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("copies"))
    return g.select("_at.partition", "_at.offset", "_at.broker_ts", "copies")


def latest_versions(articles: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per ``_id``, the message with the greatest (broker_ts, partition,
    offset), with ``fields``."""
    df = articles.where(F.col("_id").isNotNull())
    last = F.max(F.struct("broker_ts", "partition", "offset", *fields)).alias("_m")
    g = df.groupBy("_id").agg(last)
    return g.select("_id", "_m.partition", "_m.offset", "_m.broker_ts", *[f"_m.{f}" for f in fields])


def version_history(articles: DataFrame) -> DataFrame:
    """Each ``_id``'s distinct versions numbered in order of first delivery,
    with delivery counts and first and last broker times.

    Versions are grouped on ``(_id, digest of the version)`` so the
    sort-based aggregate compares 32-byte digests, not article text; the
    version's fields ride along as the (identical) minimum of the group.
    """
    df = articles.where(F.col("_id").isNotNull())
    g = df.groupBy("_id", version_digest(*VERSION_FIELDS).alias("_v")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("broker_ts", "partition", "offset")).alias("_first"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.min(F.struct(*VERSION_FIELDS)).alias("_ver"))
    g = g.select("_id", *[F.col(f"_ver.{f}") for f in VERSION_FIELDS], "deliveries", "last_broker_ts",
                 F.col("_first.broker_ts").alias("first_broker_ts"),
                 F.col("_first.partition").alias("_fp"), F.col("_first.offset").alias("_fo"))
    numbered = number_within(g, ["_id"], ["first_broker_ts", "_fp", "_fo"], "version_no")
    return numbered.select("_id", "version_no", *VERSION_FIELDS, "deliveries",
                           "first_broker_ts", "last_broker_ts")


def delivery_report(articles_with_value: DataFrame) -> DataFrame:
    """Per ``_id``: deliveries, distinct payloads, distinct versions and the
    first and last broker times.  Distinct counts spread a hot id over tasks
    by its payload and version keys before the final count."""
    df = articles_with_value.where(F.col("_id").isNotNull()).select(
        "_id", "broker_ts", payload_digest(F.col("value")).alias("_vd"),
        version_digest(*VERSION_FIELDS).alias("_ver"))
    return df.groupBy("_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_vd").alias("distinct_values"),
        F.count_distinct("_ver").alias("versions"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
