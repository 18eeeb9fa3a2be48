"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("gps_feed", "ride_feed", "match_feed", "zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset_diff(a_cols, a_rows, b_cols, b_rows, digits: int = 6):
    """Rows only in a, rows only in b (after aligning b's columns to a's)."""
    idx = [b_cols.index(c) for c in a_cols]
    a = Counter(tuple(_norm(v, digits) for v in r) for r in a_rows)
    b = Counter(tuple(_norm(r[i], digits) for i in idx) for r in b_rows)
    return list((a - b).elements()), list((b - a).elements())
