"""Skew-safe operators checked against brute force on rows the test builds,
including repeats, ties, NaN, nulls and bucket edges."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from fleetlake.operators.grouping import top_k


def _brute_rank(values, p):
    xs = sorted(values, key=lambda v: (math.isnan(v), v))
    k = max(1, math.ceil(round(p * len(xs), 9)))
    return xs[k - 1]


def test_top_k_ties_by_name(spark):
    rows = [("d", f"dev{i:03d}", c) for i, c in enumerate([5, 9, 9, 1, 9, 3, 7, 7])]
    df = spark.createDataFrame(rows, "day string, device_id string, events long")
    got = [(r["rank"], r.device_id) for r in top_k(df, ["day"], [F.desc("events"), F.asc("device_id")], 4, "device_id").orderBy("rank").collect()]
    assert got == [(1, "dev001"), (2, "dev002"), (3, "dev004"), (4, "dev006")]


def _events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", d, "t", "x", 1.0, v, t) for i, (d, t, v) in enumerate(rows)],
        "event_id string, device_id string, device_type string, event_timestamp string, "
        "event_duration double, value double, event_time timestamp",
    )


T0 = dt.datetime(2026, 2, 2, 22, 50)


def m(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _rows():
    return [
        ("a", m(0), 1.0), ("a", m(0), 3.0), ("a", m(5), None), ("a", m(10.5), 2.0),
        ("a", m(75), 4.0), ("a", m(80), float("nan")), ("a", m(200), 1.0),
        ("b", m(1), 1.0), ("b", m(40), None), ("b", m(41), None),
        (None, m(2), 9.0), ("c", m(3), 5.0),
    ]
