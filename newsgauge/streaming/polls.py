"""Live polling as a stream: poll responses in, recent documents out.

A poll of the current month runs every 1,800 seconds.  Each good response's
documents that are at most one horizon old at poll time are forwarded;
overlapping polls may carry an article twice, which the publishing job
collapses by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans.archive_jobs import LIVE_PARTITION, POLL_INTERVAL_S, poll_candidates, recent_at_poll, topic_rows

POLL_TRIGGER = {"processingTime": f"{POLL_INTERVAL_S} seconds"}


def recent_poll_docs(responses: DataFrame, horizon_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Per poll response, its documents recent at the poll (no de-duplication)."""
    docs = recent_at_poll(poll_candidates(responses), horizon_s)
    return docs.select("response_id", "doc_index", "_id", "requested_at", "pub_date")


def first_poll_per_article(recent_docs: DataFrame, horizon_s: int = POLL_INTERVAL_S, redelivery: str = "7 days") -> DataFrame:
    """Each article id once, from the earliest poll of the batch that brings it first.

    The state is one number per id: when the article is too old to pass another
    poll (a document dated in the future passes every poll until then).
    ``redelivery`` is how much later than that a poll's response can still come;
    the id is forgotten afterwards.  The watermark runs on arrival, and no row is
    dropped by it.
    """
    order = ["requested_at", "response_id", "doc_index"]
    arrived = recent_docs.where(F.col("_id").isNotNull()).withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", redelivery)
    passes_until = F.greatest(F.unix_millis("arrived_at"), F.unix_millis("pub_date") + 1000 * horizon_s)
    named = arrived.select("_id", *order, "value", "arrived_at", passes_until.alias("passes_until"))

    def first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = state.exists
        until = [state.get[0]] if known else []
        earliest = []
        for frame in frames:
            if len(frame):
                until.append(int(frame["passes_until"].max()))
                earliest.append(frame.nsmallest(1, order))
        state.update((max(until),))
        state.setTimeoutTimestamp(max(until))
        if not known:
            yield pd.concat(earliest).nsmallest(1, order).drop(columns=["arrived_at", "passes_until"])

    return named.groupBy("_id").applyInPandasWithState(
        first, named.drop("arrived_at", "passes_until").schema, "passes_until long", "append", GroupStateTimeout.EventTimeTimeout)


def live_messages(responses: DataFrame, horizon_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Topic messages from a stream of poll responses: each document recent
    at its poll, each article id once, its JSON as the message value."""
    return topic_rows(first_poll_per_article(recent_at_poll(poll_candidates(responses), horizon_s), horizon_s), LIVE_PARTITION)


def start_live_polls(responses: DataFrame, topic_path: str, checkpoint: str, horizon_s: int = POLL_INTERVAL_S,
                     fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None):
    """Start publishing live polls to the topic (a Parquet folder, or Kafka
    with ``fmt='kafka'``) on the 1,800-second processing-time trigger."""
    msgs = live_messages(responses, horizon_s)
    if fmt != "parquet":
        msgs = msgs.select("key", "value")
    w = msgs.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**(options or {}))
    if fmt == "parquet":
        w = w.option("path", topic_path)
    return w.trigger(**(trigger or POLL_TRIGGER)).start()
