"""Jobs that maintain the result store: compaction, upserts, audits, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import DEFAULT_TARGETS
from ..operators import relevance as rel
from ..operators import store as ops
from ..session import new_run_dir
from ..sources.store import DOCUMENT_SCHEMA, commits, read_store, replace_table
from ..sources.tables import RESULT_STORE, STORE_CHANGES, read_table
from ..sources.topic import parsed_articles, topic_messages
from . import sqltext as q


def compact_store(spark: SparkSession, store_path: str) -> None:
    """Replace a store's rows by the newest one per id.

    Readers see the old rows until the new version is complete.  Batches that
    are committed meanwhile are kept beside it.
    """
    log = commits(spark, store_path)
    replace_table(ops.newest_per_id(read_store(spark, store_path, DOCUMENT_SCHEMA, log)), store_path, log)


def _as_store(rows: DataFrame, job: str) -> DataFrame:
    """Commit ``rows`` as the version of a store of their own and read it."""
    store = f"{new_run_dir(rows.sparkSession, job)}/store"
    replace_table(rows, store, [])
    return read_store(rows.sparkSession, store, rows.schema)


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landed append-only store to one document per id (newest wins)
    and commit the result as a table version."""
    compacted = ops.newest_per_id(read_table(spark, tables_dir, RESULT_STORE)).select(*ops.STORE_COLUMNS)
    return _as_store(compacted, "store_compaction")


STORE_COMPACTION_SQL = """
SELECT DISTINCT ON (_id) _id, abstract, lead_paragraph, head_main, pub_date, "timestamp", keywords, relativity,
       batch_id, stored_at
FROM result_store
ORDER BY _id, stored_at DESC NULLS LAST, batch_id DESC NULLS LAST, relativity DESC NULLS LAST, abstract DESC NULLS LAST
"""


def store_rescore_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row re-scored from its own text and keywords, flagging
    rows whose stored score differs."""
    return ops.rescore(read_table(spark, tables_dir, RESULT_STORE), DEFAULT_TARGETS)


STORE_RESCORE_AUDIT_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS rid, *, unnest(CASE WHEN len(keywords) > 0 THEN keywords ELSE [NULL] END) AS kv
  FROM result_store
), s AS (
  SELECT rid, _id, batch_id, stored_at, relativity, len(keywords) AS n,
         sum({q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")}) AS hits
  FROM e GROUP BY rid, _id, batch_id, stored_at, relativity, n
)
SELECT _id, batch_id, stored_at, relativity,
       CASE WHEN n > 0 THEN {q.rounded("hits", "n", "5")} END AS rescored,
       CASE WHEN n > 0 THEN {q.rounded("hits", "n", "5")} = relativity END AS agrees
FROM s
"""


def incoming_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly scored topic groups, one per id: the group whose last delivery
    (broker_ts, partition, offset) is latest."""
    arts = parsed_articles(topic_messages(spark, tables_dir))
    groups = rel.relevance_groups(arts, DEFAULT_TARGETS, 0.0, order=("partition", "offset"),
                                  last=("broker_ts", "partition", "offset"))
    groups = groups.where(F.col("_id").isNotNull())
    best = F.max(F.struct("_last", *[c for c in ops.DOC_FIELDS if c != "_id"])).alias("_b")
    return groups.groupBy("_id").agg(best).select("_id", *[f"_b.{c}" for c in ops.DOC_FIELDS if c != "_id"])


def store_upsert_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly scored topic articles into the store, one document per
    id with the incoming version winning, and write the merged table as a new version."""
    merged = ops.upsert(incoming_scores(spark, tables_dir), read_table(spark, tables_dir, RESULT_STORE))
    return _as_store(merged, "store_upsert")


def store_changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's current documents rebuilt from its change events."""
    return ops.apply_changes(read_table(spark, tables_dir, STORE_CHANGES))


STORE_UPSERT_SCORES_SQL = f"""
WITH {q.topic_entries()},
  scored AS (
    SELECT *, {q.entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries WHERE _id IS NOT NULL
  ),
  groups AS (
    SELECT _id, abstract, lead_paragraph, head_main, pub_date, date_trunc('second', pub_date) AS "timestamp",
           coalesce(list(kv ORDER BY "partition", "offset", pos) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
           {q.rounded("sum(hits)", "count(*)", "5")} AS relativity,
           max((broker_ts, "partition", "offset")) AS last
    FROM scored GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
  ),
  inc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY last DESC) AS rn FROM groups) WHERE rn = 1
  ),
  ex AS ({STORE_COMPACTION_SQL})
SELECT _id, abstract, lead_paragraph, head_main, pub_date, "timestamp", keywords, relativity,
       NULL::BIGINT AS batch_id, NULL::TIMESTAMPTZ AS stored_at, 'incoming' AS origin FROM inc
UNION ALL
SELECT *, 'existing' AS origin FROM ex WHERE _id NOT IN (SELECT _id FROM inc)
"""


def _applied(field: str, cast: str) -> str:
    value = f"json_extract_string(x.v_{field}, '$')"
    if cast == "VARCHAR[]":
        value = f"json_transform(x.v_{field}, '[\"VARCHAR\"]')"
    elif cast != "VARCHAR":
        value = f"TRY_CAST({value} AS {cast})"
    return (f"CASE WHEN x.has_{field} IS NOT TRUE THEN l.doc.\"{field}\" WHEN x.rm_{field} THEN NULL "
            f"ELSE {value} END AS \"{field}\"")


_FIELDS_SQL = {"abstract": "VARCHAR", "lead_paragraph": "VARCHAR", "head_main": "VARCHAR", "pub_date": "TIMESTAMPTZ",
               "timestamp": "TIMESTAMPTZ", "keywords": "VARCHAR[]", "relativity": "DOUBLE"}

STORE_CHANGES_APPLY_SQL = f"""
WITH ev AS (
    SELECT DISTINCT ON (token) token, operationType AS op, clusterTime, documentKey._id AS _id,
           fullDocument AS doc, updateDescription AS ud
    FROM store_changes
  ),
  last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY clusterTime DESC, token DESC) AS rn
                   FROM ev WHERE op IN ('insert', 'replace', 'delete'))
    WHERE rn = 1 AND op <> 'delete'
  ),
  upd AS (
    SELECT e._id, e.clusterTime, e.token, e.ud FROM ev e JOIN last l USING (_id)
    WHERE e.op = 'update' AND (e.clusterTime > l.clusterTime OR (e.clusterTime = l.clusterTime AND e.token > l.token))
  ),
  sets AS (
    SELECT _id, clusterTime, token, field, FALSE AS removed, json_extract(ud.updatedFields, '$."' || field || '"') AS v
    FROM (SELECT *, unnest(json_keys(ud.updatedFields)) AS field FROM upd)
  ),
  rms AS (SELECT _id, clusterTime, token, unnest(ud.removedFields) AS field, TRUE AS removed, NULL::JSON AS v FROM upd),
  edits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id, field ORDER BY clusterTime DESC, token DESC) AS rn
                   FROM (SELECT * FROM sets UNION ALL SELECT * FROM rms))
    WHERE rn = 1
  ),
  x AS (
    SELECT _id, {", ".join(f"bool_or(field = '{f}') AS has_{f}, bool_or(field = '{f}' AND removed) AS rm_{f}, "
                          f"any_value(v) FILTER (WHERE field = '{f}') AS v_{f}" for f in _FIELDS_SQL)}
    FROM edits GROUP BY _id
  )
SELECT l._id, {", ".join(_applied(f, c) for f, c in _FIELDS_SQL.items())}
FROM last l LEFT JOIN x USING (_id)
"""
