"""Helpers to compare Spark results with DuckDB reference SQL and with hand-made rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("fare_trips", "plain_trip_lines", "route_requests", "seasonal_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    return duck(tables_dir).execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{context}: {x} != {y}"
