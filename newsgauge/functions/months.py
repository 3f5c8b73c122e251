"""Month ranges: validation, listing and pushdown-friendly predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Month = tuple[int, int]


def validate_month_range(first: Month, last: Month) -> tuple[Month, Month]:
    """Check an inclusive (year, month) range: months in 1-12 and the last
    not before the first, compared as (year, month) pairs."""
    for y, m in (first, last):
        if not (isinstance(y, int) and isinstance(m, int)) or not 1 <= m <= 12:
            raise ValueError(f"invalid month {y}-{m}")
    if (last[0], last[1]) < (first[0], first[1]):
        raise ValueError(f"month range ends before it starts: {first} to {last}")
    return (first[0], first[1]), (last[0], last[1])


def month_index(year: int, month: int) -> int:
    return year * 12 + (month - 1)


def months_in_range(first: Month, last: Month) -> list[Month]:
    first, last = validate_month_range(first, last)
    return [(i // 12, i % 12 + 1) for i in range(month_index(*first), month_index(*last) + 1)]


def month_frame(spark: SparkSession, first: Month, last: Month) -> DataFrame:
    """One row per (year, month) of the range, built by Spark from the bounds."""
    first, last = validate_month_range(first, last)
    idx = spark.range(month_index(*first), month_index(*last) + 1)
    return idx.select((F.col("id") / 12).cast("int").alias("year"),
                      (F.col("id") % 12 + 1).cast("int").alias("month"))


def in_month_range(year: Column, month: Column, first: Month, last: Month) -> Column:
    """Range test written as comparisons on the two columns, which Parquet
    filters and partition pruning can use."""
    (y1, m1), (y2, m2) = validate_month_range(first, last)
    after = (year > y1) | ((year == y1) & (month >= m1))
    before = (year < y2) | ((year == y2) & (month <= m2))
    return after & before


def horizon_months(as_of: dt.datetime, horizon_s: int) -> list[Month]:
    """Every (year, month) that the window ``[as_of - horizon, as_of]``
    touches, in UTC; a poll near a month start also reads the month before."""
    end = as_of.astimezone(dt.timezone.utc)
    start = end - dt.timedelta(seconds=horizon_s)
    return months_in_range((start.year, start.month), (end.year, end.month))
