"""Target word lists: validation and normalization.

A list is lower-cased element by element (not trimmed), null elements and
later repeats are dropped, and a list with nothing left is invalid.  A null
threshold means 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_lists(topic_terms: DataFrame) -> DataFrame:
    """``list_id, name, terms, n_terms, valid, threshold`` per stored list."""
    cleaned = F.array_distinct(F.filter(F.transform("terms", lambda t: F.lower(t)), lambda t: t.isNotNull()))
    df = topic_terms.select("list_id", "name", cleaned.alias("_terms"), "threshold")
    valid = F.coalesce(F.size("_terms") > 0, F.lit(False))
    return df.select(
        "list_id", "name",
        F.when(valid, F.col("_terms")).alias("terms"),
        F.when(valid, F.size("_terms")).cast("int").alias("n_terms"),
        valid.alias("valid"),
        F.coalesce(F.col("threshold"), F.lit(0.0)).cast("double").alias("threshold"))


def valid_lists(lists: DataFrame) -> tuple[DataFrame, bool]:
    """Valid lists (``list_id, terms, n_terms, threshold``), and whether any
    holds the empty word (which has its own token rule)."""
    valid = lists.where("valid").select("list_id", "terms", "n_terms", "threshold")
    [empty] = valid.agg(F.max(F.array_contains("terms", ""))).first()
    return valid, bool(empty)
