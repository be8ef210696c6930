"""Queries whose result SQL states exactly, checked against DuckDB."""

from __future__ import annotations

import math

import pytest

from fleetlake.plans import messages, report
from fleetlake.tables import read_table
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_exact_p95_matches_duckdb_at_scale(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = report.exact_daily_p95(read_table(spark, folder, "event_store"))
    want = duck_rows(duck(folder, report.EXACT_DAILY_P95_SQL))
    assert len(want) > 0
    assert_same_rows(spark_rows(got), want)


def test_approx_p95_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.1"
    events = read_table(spark, folder, "event_store")
    approx = {(r[0], r[1]): r for r in spark_rows(report.daily_p95_report(events))}
    exact = {(r[0], r[1]): r for r in spark_rows(report.exact_daily_p95(events))}
    assert approx.keys() == exact.keys() and approx
    for k in approx:
        assert approx[k][3:] == exact[k][3:]
    kept = report.sigma_trimmed_events(events).select("event_date", "device_type", "event_duration").collect()
    by_group: dict = {}
    for d, t, v in kept:
        by_group.setdefault((d, t), []).append("NaN" if math.isnan(v) else v)
    for k, row in approx.items():
        values = sorted(by_group[k], key=lambda v: (v == "NaN", 0.0 if v == "NaN" else v))
        n = len(values)
        target = -(-95 * n // 100)
        ranks = [i + 1 for i, v in enumerate(values) if v == row[2]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, n / 10000), (k, row)
