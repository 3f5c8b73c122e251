"""Result store maintenance: compaction, upserts, re-scoring and change replay.

The store holds scored articles (``_id, abstract, lead_paragraph, head_main,
pub_date, timestamp, keywords, relativity``), appended per micro-batch with
``batch_id`` and ``stored_at``.  Every "pick one row per id" here is a max
over a struct, which combines map-side, so a hot id never becomes one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import DEFAULT_TARGETS, check_targets, rounded_relevance, static_hits, with_token_columns
from ..session import materialize

DOC_FIELDS = ("_id", "abstract", "lead_paragraph", "head_main", "pub_date", "timestamp", "keywords", "relativity")
STORE_COLUMNS = (*DOC_FIELDS, "batch_id", "stored_at")


def newest_per_id(store: DataFrame, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """One row per ``_id``: the greatest (stored_at, batch_id, relativity,
    abstract), nulls lowest; exact repeats collapse."""
    rest = [c for c in columns if c not in ("_id", "stored_at", "batch_id", "relativity", "abstract")]
    best = F.max(F.struct("stored_at", "batch_id", "relativity", "abstract", *rest)).alias("_b")
    g = store.groupBy("_id").agg(best)
    return g.select(*[F.col("_id") if c == "_id" else F.col(f"_b.{c}") for c in columns])


def rescore(store: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Each stored row re-scored from its own text and keyword list; flags
    rows whose stored relativity differs (null when there are no keywords)."""
    targets = check_targets(targets)
    df = with_token_columns(store.select("_id", "batch_id", "stored_at", "relativity", "abstract",
                                         "lead_paragraph", "head_main", F.col("keywords").alias("_values")))
    scored = df.select("_id", "batch_id", "stored_at", "relativity", static_hits(targets).alias("_h"),
                       F.size("_values").alias("_n"))
    rescored = F.when(F.col("_n") > 0, rounded_relevance(F.col("_h"), F.col("_n"), len(targets)))
    out = scored.select("_id", "batch_id", "stored_at", "relativity", rescored.alias("rescored"))
    return out.withColumn("agrees", F.when(F.col("rescored").isNotNull(), F.col("rescored") == F.col("relativity")))


def upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge: an id present in ``incoming`` (one row per id) takes that row
    with origin 'incoming'; other ids keep their newest existing row.

    One aggregation does it: incoming rows rank above all existing rows, and
    existing rows rank by (stored_at, batch_id, relativity, abstract).
    """
    rest = [c for c in STORE_COLUMNS if c not in ("_id", "stored_at", "batch_id", "relativity", "abstract")]
    inc = incoming.select(F.lit(1).alias("_rank"), *DOC_FIELDS, F.lit(None).cast("bigint").alias("batch_id"),
                          F.lit(None).cast("timestamp").alias("stored_at"))
    old = existing.select(F.lit(0).alias("_rank"), *STORE_COLUMNS)
    both = inc.unionByName(old)
    best = F.max(F.struct("_rank", "stored_at", "batch_id", "relativity", "abstract", *rest)).alias("_b")
    g = both.groupBy("_id").agg(best)
    origin = F.when(F.col("_b._rank") == 1, F.lit("incoming")).otherwise(F.lit("existing"))
    return g.select(*[F.col("_id") if c == "_id" else F.col(f"_b.{c}") for c in STORE_COLUMNS],
                    origin.alias("origin"))


def _field_value(name: str, text: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.coalesce(F.try_to_timestamp(text), F.timestamp_micros(text.try_cast("bigint")))
    if dtype == "array<string>":
        return F.from_json(text, "array<string>")
    if dtype == "string":
        return text
    return text.try_cast(dtype)


FIELD_TYPES = {"abstract": "string", "lead_paragraph": "string", "head_main": "string",
               "pub_date": "timestamp", "timestamp": "timestamp", "keywords": "array<string>",
               "relativity": "double"}


def apply_changes(changes: DataFrame) -> DataFrame:
    """The store's current documents from its change events.

    Per id, the last insert, replace or delete (by clusterTime, then token)
    sets or removes the document; each field then takes the value of the last
    later update that sets or removes it.  Updates with no current document
    do nothing.  Re-delivered events (same token) count once.  The
    de-duplicated events are written once to the shared folder, since the
    resets and the updates both read them.
    """
    ev = changes.select("token", "operationType", "clusterTime", F.col("documentKey._id").alias("_id"),
                        "fullDocument", "updateDescription")
    # Copies share a token: keep one (a combinable aggregate, not a sort).
    ev = ev.groupBy("token").agg(F.max(F.struct("clusterTime", "operationType", "_id", "fullDocument",
                                                "updateDescription")).alias("_e")).select("token", "_e.*")
    ev = materialize(ev, "change_events")
    resets = ev.where(F.col("operationType").isin("insert", "replace", "delete"))
    last = resets.groupBy("_id").agg(F.max(F.struct("clusterTime", "token", "operationType", "fullDocument")).alias("_r"))
    base = last.select("_id", F.col("_r.clusterTime").alias("_rt"), F.col("_r.token").alias("_rk"),
                       F.col("_r.operationType").alias("_op"), F.col("_r.fullDocument").alias("_doc"))
    live = base.where(F.col("_op") != "delete")

    upd = ev.where(F.col("operationType") == "update").select(
        "_id", "clusterTime", "token",
        F.from_json("updateDescription.updatedFields", "map<string,string>").alias("_set"),
        F.col("updateDescription.removedFields").alias("_rm"))
    sets = upd.select("_id", "clusterTime", "token", F.explode("_set").alias("field", "_text")) \
        .withColumn("_removed", F.lit(False))
    rms = upd.select("_id", "clusterTime", "token", F.explode("_rm").alias("field")) \
        .withColumn("_text", F.lit(None).cast("string")).withColumn("_removed", F.lit(True))
    edits = sets.unionByName(rms).where(F.col("field").isin(list(FIELD_TYPES)))
    # Only the last edit of a field can count, and does if it follows the reset; a hot document's
    # edits shrink to one per field before they meet it.
    last_edit = edits.groupBy("_id", "field").agg(
        F.max(F.struct("clusterTime", "token", "_removed", "_text")).alias("_x"))
    after = last_edit.join(live.select("_id", "_rt", "_rk"), "_id") \
        .where(F.struct("_x.clusterTime", "_x.token") > F.struct("_rt", "_rk"))
    per_doc = after.groupBy("_id").agg(F.map_from_entries(F.collect_list(
        F.struct("field", F.struct(F.col("_x._removed").alias("removed"), F.col("_x._text").alias("text"))))).alias("_edits"))

    doc = live.join(per_doc, "_id", "left")
    cols = [F.col("_id")]
    for f, dtype in FIELD_TYPES.items():
        e = F.col("_edits")[f]
        cols.append(F.when(e.isNull(), F.col("_doc")[f])
                    .when(e["removed"], F.lit(None).cast(dtype))
                    .otherwise(_field_value(f, e["text"], dtype)).alias(f))
    return doc.select(*cols)
