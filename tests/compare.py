"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("listen_log", "song_meta", "song_docs", "log_lines", "object_listing")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return rows(con.execute(sql).fetchall())


def diff(a: collections.Counter, b: collections.Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"
