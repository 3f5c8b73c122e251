"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("topic_messages", "article_archive", "archive_responses", "result_store",
          "store_changes", "topic_terms")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(records, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list:
    columns = columns or df.columns
    return rows([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows(recs, columns)


def assert_same(df, con, sql: str, columns=None):
    columns = columns or df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    if got != want:
        missing = [r for r in want if r not in got][:3]
        extra = [r for r in got if r not in want][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing {missing}\nextra {extra}")
