"""Helpers to compare a Spark result with DuckDB or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
import decimal

TABLES = ["device_messages", "event_store", "legacy_events", "minute_averages"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in rows]


def _part(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, bool):
        return (1, float(x), "")
    if isinstance(x, (int, float)):
        return (1, round(float(x), 6), "")
    if isinstance(x, tuple):
        return (2, 0.0, repr(tuple(_part(y) for y in x)))
    return (3, 0.0, str(x))


def _key(row):
    return tuple(_part(x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
