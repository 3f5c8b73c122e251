"""Following the result store's change events as a stream.

Change events carry a resume token; an event delivered again after a resume
has the same token.  The feed keeps inserts only and drops repeated tokens, so
each insert is delivered once across restarts (the checkpoint keeps the tokens
seen lately).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_FIELDS = ("_id", "abstract", "lead_paragraph", "head_main", "pub_date", "timestamp", "keywords", "relativity")


def insert_feed(changes: DataFrame, redelivery: str = "7 days") -> DataFrame:
    """Insert events, once per token, with the inserted document's fields.

    ``redelivery`` is how long after its first delivery an event can come
    again: the time for which the store keeps its change log, since nothing
    older can be resumed from.  A token is forgotten after that.  The watermark
    runs on arrival, not on ``clusterTime``, so no event is late however far out
    of order it comes, and the state holds the tokens of one such period.
    """
    inserts = changes.where(F.col("operationType") == "insert").select(
        "token", "clusterTime", *[F.col("fullDocument")[f].alias(f) for f in DOC_FIELDS], F.current_timestamp().alias("arrived_at"))
    return inserts.withWatermark("arrived_at", redelivery).dropDuplicatesWithinWatermark(["token"]).drop("arrived_at")


def relevance_alerts(feed: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Inserted documents whose relevance reaches the threshold (inclusive)."""
    return feed.where(F.col("relativity") >= F.lit(float(threshold))) \
        .select("token", "clusterTime", "_id", "head_main", "relativity")
