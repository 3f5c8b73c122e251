"""Pieces of DuckDB SQL shared by the statements of the jobs' results.

Each job module keeps a SQL statement of its job's result as a constant next
to its code; the SQL states the result directly (per keyword entry, the slow
way) and the tests compare the Spark job with it.
"""

from __future__ import annotations

from ..functions.scoring import DEFAULT_TARGETS
from ..functions.text import ENGLISH_STOP_WORDS

# The JVM's \s as a character class DuckDB's regular expressions understand.
WS = r"[ \t\n\v\f\r]"


def sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_LIST = sql_list(ENGLISH_STOP_WORDS)
DEFAULT_TARGET_LIST = sql_list(DEFAULT_TARGETS)


def tokens(expr: str) -> str:
    """Whitespace tokens of an already lower-cased text expression."""
    stripped = f"regexp_replace({expr}, '{WS}+$', '')"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN {stripped} = '' AND {expr} <> '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{WS}') END)")


def clean_tokens(expr: str) -> str:
    """Whitespace tokens with English stop words removed."""
    return f"list_filter({tokens(expr)}, lambda x: x IS NULL OR NOT list_contains({STOP_LIST}, lower(x)))"


def entry_hits(text_expr: str, targets: str = DEFAULT_TARGET_LIST) -> str:
    """Number of target words present among an entry's cleaned tokens."""
    return f"len(list_filter({targets}, lambda w: list_contains({clean_tokens(text_expr)}, w)))"


def pub_date(text_expr: str) -> str:
    """pub_date text as an instant in the archive's forms, else NULL."""
    shaped = (f"regexp_full_match({text_expr}, "
              r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')")
    return (f"(CASE WHEN {shaped} THEN try_strptime(regexp_replace({text_expr}, 'Z$', '+0000'), "
            f"'%Y-%m-%dT%H:%M:%S%z') END)")


def rounded(hits: str, n: str, n_targets: str) -> str:
    return f"(((200 * ({hits}) + ({n}) * ({n_targets})) // (2 * ({n}) * ({n_targets})))::DOUBLE / 100)"


def archive_entries(where: str = "TRUE") -> str:
    """article_archive rows with keywords, one row per entry (rid, pos, kv)."""
    return f"""
  src AS (
    SELECT row_number() OVER () AS rid, _id, abstract, lead_paragraph,
           headline['main'] AS head_main, pub_date, keywords
    FROM article_archive WHERE len(keywords) > 0 AND {where}
  ),
  entries AS (
    SELECT rid, _id, abstract, lead_paragraph, head_main, pub_date,
           unnest(keywords).value AS kv, unnest(range(len(keywords))) AS pos
    FROM src
  )"""


def json_articles(source: str, cols: str) -> str:
    """CTE ``arts``: article fields read from ``source``'s JSON column ``j``
    (objects only), keeping the columns ``cols``."""
    return f"""
  arts AS (
    SELECT {cols},
           j->>'$._id' AS _id, j->>'$.abstract' AS abstract, j->>'$.lead_paragraph' AS lead_paragraph,
           CASE WHEN json_type(j, '$.headline') = 'OBJECT' THEN
             CASE WHEN json_type(j, '$.headline.main') IN ('OBJECT', 'ARRAY') THEN json_extract(j, '$.headline.main')::VARCHAR
                  ELSE j->>'$.headline.main' END END AS head_main,
           {pub_date("(CASE WHEN json_type(j, '$.pub_date') = 'VARCHAR' THEN j->>'$.pub_date' END)")} AS pub_date,
           CASE WHEN json_type(j, '$.keywords') = 'ARRAY' THEN json_extract(j, '$.keywords')::JSON[] END AS kws
    FROM {source}
  ),
  entries AS (
    SELECT {cols}, _id, abstract, lead_paragraph, head_main, pub_date,
           unnest(kws)->>'$.value' AS kv, unnest(range(len(kws))) AS pos
    FROM arts WHERE len(kws) > 0
  )"""


def topic_entries() -> str:
    """topic_messages parsed, with keywords, one row per entry."""
    return f"""
  msgs0 AS (
    SELECT "partition", "offset", broker_ts,
           CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj
    FROM topic_messages
  ),
  msgs AS (
    SELECT "partition", "offset", broker_ts,
           CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j
    FROM msgs0
  ),{json_articles("msgs", '"partition", "offset", broker_ts')}"""


def scored_groups(order: str) -> str:
    """CTEs ``scored`` and ``groups`` over ``entries``: the flagship's groups
    with keyword lists in ``order``."""
    return f"""
  scored AS (
    SELECT *, {entry_hits("lower(concat_ws(' ', abstract, lead_paragraph, head_main, kv))")} AS hits
    FROM entries
  ),
  groups AS (
    SELECT _id, abstract, lead_paragraph, head_main, pub_date,
           date_trunc('second', pub_date) AS "timestamp",
           coalesce(list(kv ORDER BY {order}) FILTER (WHERE kv IS NOT NULL), []::VARCHAR[]) AS keywords,
           {rounded("sum(hits)", "count(*)", "5")} AS relativity
    FROM scored GROUP BY _id, abstract, lead_paragraph, head_main, pub_date
  )"""


def watermark_cut(cmp: str) -> str:
    """Groups with a pub_date whose event time is ``cmp`` the last one minus 60 s."""
    return f"""
SELECT g.* FROM groups g,
  (SELECT max(date_trunc('second', pub_date)) AS mx FROM entries WHERE pub_date IS NOT NULL) m
WHERE g.pub_date IS NOT NULL AND g."timestamp" {cmp} m.mx - INTERVAL 60 SECOND
"""


def _text_member(j: str, path: str) -> str:
    """A JSON member read as text: strings as they are, other values as
    their JSON text, JSON null as NULL."""
    return (f"(CASE json_type({j}, '{path}') WHEN 'VARCHAR' THEN {j}->>'{path}' WHEN 'NULL' THEN NULL "
            f"WHEN 'OBJECT' THEN json_extract({j}, '{path}')::VARCHAR WHEN 'ARRAY' THEN json_extract({j}, '{path}')::VARCHAR "
            f"ELSE {j}->>'{path}' END)")


def typed_article(j: str) -> str:
    """The eleven typed article fields of a JSON object ``j`` (NULL ``j``
    gives NULLs): mistyped fields are NULL, headline values are text, a
    keyword rank that is not a JSON integer is NULL."""
    text = {f: _text_member(j, f"$.{f}") for f in
            ("_id", "abstract", "web_url", "lead_paragraph", "source", "section_name", "subsection_name",
             "type_of_material")}
    headline = (f"(CASE WHEN json_type({j}, '$.headline') = 'OBJECT' THEN map_from_entries(list_transform("
                f"map_entries(CAST(json_extract({j}, '$.headline') AS MAP(VARCHAR, JSON))), "
                f"lambda e: {{'key': e.key, 'value': json_extract_string(e.value, '$')}})) END)")
    kw = "kw"
    keyword = (f"{{'name': {_text_member(kw, '$.name')}, 'value': {_text_member(kw, '$.value')}, "
               f"'rank': CASE WHEN json_type({kw}, '$.rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({kw}->>'$.rank' AS INTEGER) END, "
               f"'major': {_text_member(kw, '$.major')}}}")
    keywords = (f"(CASE WHEN json_type({j}, '$.keywords') = 'ARRAY' THEN list_transform("
                f"json_extract({j}, '$.keywords')::JSON[], lambda {kw}: {keyword}) END)")
    pub = pub_date(f"(CASE WHEN json_type({j}, '$.pub_date') = 'VARCHAR' THEN {j}->>'$.pub_date' END)")
    return (f"{text['_id']} AS _id, {text['abstract']} AS abstract, {text['web_url']} AS web_url, "
            f"{text['lead_paragraph']} AS lead_paragraph, {text['source']} AS source, {headline} AS headline, "
            f"{keywords} AS keywords, {pub} AS pub_date, {text['section_name']} AS section_name, "
            f"{text['subsection_name']} AS subsection_name, {text['type_of_material']} AS type_of_material")


def topic_objects() -> str:
    """CTEs ``msgs0`` and ``msgs``: every message with ``j``, its JSON
    object text (NULL when the value is not a JSON object)."""
    return """
  msgs0 AS (
    SELECT "partition", "offset", broker_ts,
           CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj
    FROM topic_messages
  ),
  msgs AS (
    SELECT "partition", "offset", broker_ts,
           CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j
    FROM msgs0
  )"""
