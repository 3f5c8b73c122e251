"""Profiles of the topic and the archive: audits, inventories, estimates.

All are single aggregations that combine map-side (counts, min/max,
HyperLogLog sketches, quantile sketches), so they scan once and shuffle
one partial row per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.articles import ARTICLE_FIELDS, utc_date


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offsets, messages and the number
    of offsets missing between them."""
    g = messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"))
    return g.select("partition", "first_offset", "last_offset", "messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"))


def field_inventory(object_texts: DataFrame, text_col: str = "_text") -> DataFrame:
    """Per top-level member name of JSON objects: how many objects have it,
    how many hold JSON null there, and whether it is an article field."""
    members = object_texts.select(F.explode(F.from_json(F.col(text_col), "map<string,string>")).alias("field", "_v"))
    g = members.groupBy("field").agg(F.count(F.lit(1)).alias("messages"),
                                     F.count_if(F.col("_v").isNull()).alias("null_values"))
    return g.select("field", "messages", "null_values",
                    F.col("field").isin(list(ARTICLE_FIELDS)).alias("in_schema"))


def quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int, out: str) -> DataFrame:
    """Approximate quantiles of ``col``; rank error about 1/accuracy."""
    qs = [float(x) for x in qs]
    agg = df.agg(F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("quantile"), F.col("_v").alias(out))
    return agg.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col(out).cast("double"))


def distinct_ids_per_month(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct article ids per UTC calendar month of pub_date."""
    df = articles.where(F.col("_id").isNotNull() & F.col("pub_date").isNotNull())
    day = utc_date(F.col("pub_date"))
    g = df.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.approx_count_distinct("_id", rsd).alias("approx_ids"))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("approx_ids").cast("bigint"))


def month_profile(archive: DataFrame) -> DataFrame:
    """Per archive month: rows, distinct ids, null pub_dates and rows whose
    pub_date falls in another UTC calendar month."""
    day = utc_date(F.col("pub_date"))
    elsewhere = F.col("pub_date").isNotNull() & (
        (F.year(day) != F.col("archive_year")) | (F.month(day) != F.col("archive_month")))
    return archive.groupBy("archive_year", "archive_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("distinct_ids"),
        F.count_if(F.col("pub_date").isNull()).alias("null_pub_date"),
        F.count_if(elsewhere).alias("filed_elsewhere"))
