"""The monthly archive: raw responses, their documents and the typed archive.

A response is good when its body is a JSON object whose ``response`` member
is an object holding a ``docs`` array; the HTTP status is not consulted (a 200
can be cut off, a fault can come with any code).  Each good response holds
article documents, kept as JSON text so unread fields and nulls survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.articles import ARTICLE_FIELDS, is_json_object, with_article
from ..functions.months import Month, in_month_range

ENVELOPE = "response struct<docs: array<string>>"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``good`` (boolean) and ``_docs`` (the docs as JSON texts, when good)."""
    docs = F.from_json(F.col("body"), ENVELOPE)["response"]["docs"]
    with_docs = responses.withColumn("_docs", docs)
    good = is_json_object(F.col("body")) & F.col("_docs").isNotNull()
    return with_docs.withColumn("good", good).withColumn("_docs", F.when(F.col("good"), F.col("_docs")))


def response_status(responses: DataFrame) -> DataFrame:
    """Per response: kind, month, status, good and the number of docs."""
    c = classify_responses(responses)
    return c.select("response_id", "request_kind", "year", "month", "status", "good",
                    F.when(F.col("good"), F.size("_docs")).cast("int").alias("n_docs"))


def judged_answers(answers: DataFrame) -> DataFrame:
    """Per request to the archive: its path, the answer as it came, whether it is good and its number of docs."""
    c = classify_responses(answers)
    good = F.coalesce("good", F.lit(False))
    return c.select("year", "month", "request_no", "path", "status", "body", good.alias("good"),
                    F.when(good, F.size("_docs")).cast("int").alias("n_docs"))


def unnest_docs(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "request_kind")) -> DataFrame:
    """One row per document of each good response: ``doc_index`` (0-based),
    ``_id`` and ``doc`` (the document's JSON text)."""
    c = classify_responses(responses).where("good")
    rows = c.select(*keep, F.posexplode("_docs").alias("doc_index", "doc"))
    return rows.select(*keep, F.col("doc_index").cast("int"),
                       F.from_json("doc", "_id string")["_id"].alias("_id"), "doc")


def archive_requests(responses: DataFrame, first: Month, last: Month) -> DataFrame:
    """Archive (backfill) responses for months in the inclusive range."""
    return responses.where((F.col("request_kind") == "archive")
                           & in_month_range(F.col("year"), F.col("month"), first, last))


def typed_docs(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Documents parsed into the typed article columns."""
    return with_article(docs, "doc", keep=keep, fields=ARTICLE_FIELDS)


def select_archive_months(archive: DataFrame, first: Month, last: Month) -> DataFrame:
    """Typed archive rows filed under a month of the inclusive range."""
    return archive.where(in_month_range(F.col("archive_year"), F.col("archive_month"), first, last))
