"""Daily report cases: gate, trimming, repeats, null ids and types, small
and constant groups, NaN."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetlake.plans import report

DAY = dt.datetime(2025, 11, 29, 12, 0)


def _events(spark, durations, ids=None, device_type="t"):
    ids = ids if ids is not None else [f"id{i}" for i in range(len(durations))]
    rows = [(i, "dev", device_type, "text", float(d), 1.0, DAY) for i, d in zip(ids, durations)]
    return spark.createDataFrame(
        rows,
        "event_id string, device_id string, device_type string, event_timestamp string, "
        "event_duration double, value double, event_time timestamp",
    )


def _run(df, gate, exact):
    fn = report.exact_daily_p95 if exact else report.daily_p95_report
    out = fn(df, min_events=gate).collect()
    return [(r.p95_event_duration, r.events_per_day, r.events_after_filter) for r in out]


R = list(range(1, 501))
CASES = [
    ("at the gate", R, None, 500, [(475.0, 500, 500)]),
    ("below the gate", R[:-1], None, 500, []),
    ("gate counts before trimming", R[:-1] + [100000], None, 500, [(475.0, 500, 499)]),
    ("gate counts distinct ids", R[:-1] + [1], [f"id{i}" for i in range(499)] + ["id0"], 500, []),
    ("repeats weigh on p95", R + [1] * 100, [f"id{i}" for i in range(500)] + ["id0"] * 100, 500, [(470.0, 500, 500)]),
    ("null ids weigh on p95", R + [1] * 100, [f"id{i}" for i in range(500)] + [None] * 100, 500, [(470.0, 500, 500)]),
    ("single row", [1], None, 1, []),
    ("too small to trim", [1] * 9 + [1000000], None, 1, [(1000000.0, 10, 10)]),
    ("smallest group that trims", [1] * 10 + [1000000], None, 1, [(1.0, 11, 10)]),
    ("constant", [5.0] * 500, None, 500, [(5.0, 500, 500)]),
    ("constant and inexact", [0.1] * 600, None, 500, [(0.1, 600, 600)]),
    ("NaN turns trimming off", R[:-1] + [100000, float("nan")], None, 500, [(476.0, 501, 501)]),
]


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("name,durations,ids,gate,want", CASES, ids=[c[0] for c in CASES])
def test_case(spark, name, durations, ids, gate, want, exact):
    assert _run(_events(spark, durations, ids), gate, exact) == want


def test_null_type_has_no_row(spark):
    assert _run(_events(spark, R, device_type=None), 500, False) == []


def test_exclusions_explain_missing_groups(spark):
    df = _events(spark, R[:-1]).unionByName(_events(spark, R, device_type=None)).unionByName(
        _events(spark, [1], device_type="single")
    )
    got = {(r.device_type, r.reason) for r in report.report_exclusions(df).collect()}
    assert got == {("t", "below_volume"), (None, "null_type"), ("single", "below_volume")}
    got1 = {(r.device_type, r.reason) for r in report.report_exclusions(df, min_events=1).collect()}
    assert got1 == {(None, "null_type"), ("single", "nothing_retained")}


def test_report_csv_is_one_sorted_file_with_header(spark, scratch):
    df = _events(spark, R).unionByName(_events(spark, R, device_type="a"))
    path = f"{scratch}/report"
    written = report.write_report(report.daily_p95_report(df), path)
    files = [f for f in __import__("os").listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(f"{path}/{files[0]}").read().splitlines()
    assert lines[0] == "event_date,device_type,p95_event_duration,events_per_day,events_after_filter"
    assert [line.split(",")[1] for line in lines[1:]] == ["a", "t"]
    assert written.count() == 2


def test_empty_report_still_has_header(spark, scratch):
    path = f"{scratch}/empty"
    report.write_report(report.daily_p95_report(_events(spark, [1, 2, 3])), path)
    files = [f for f in __import__("os").listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert open(f"{path}/{files[0]}").read().splitlines() == [
        "event_date,device_type,p95_event_duration,events_per_day,events_after_filter"
    ]


def test_iterative_trim_matches_loop(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    durations = list(rng.lognormal(4, 0.6, 700)) + [5000.0, 9000.0, 20000.0]
    out = report.iterative_sigma_trim(_events(spark, durations), min_events=500).collect()
    x = np.array(durations)
    rounds = 0
    while len(x) >= 2:
        m, s = x.mean(), x.std(ddof=1)
        keep = x[np.abs(x - m) <= 3 * s]
        if len(keep) == len(x):
            break
        rounds += 1
        x = keep
    xs = np.sort(x)
    assert [(r.rounds, r.remaining, r.p95_event_duration) for r in out] == [
        (rounds, len(xs), float(xs[math.ceil(0.95 * len(xs)) - 1]))
    ]


def test_canonical_types_join_spellings(spark):
    half = R[:250]
    df = _events(spark, half, [f"a{i}" for i in range(250)], device_type="Hygro ").unionByName(
        _events(spark, R[250:], [f"b{i}" for i in range(250)], device_type="\thygro")
    )
    assert report.daily_p95_report(df, min_events=500).count() == 0
    out = report.daily_p95_report_canonical_types(df, min_events=500).collect()
    assert [(r.device_type, r.events_per_day) for r in out] == [("hygro", 500)]


def test_command_line_report(spark, scratch, data_root, capsys):
    from fleetlake.__main__ import main

    main(["report", "--events", f"{data_root}/sf0.1/event_store.parquet", "--out", f"{scratch}/p95"])
    printed = capsys.readouterr().out
    assert "p95_event_duration" in printed and "hygro_probe" in printed
    files = [f for f in __import__("os").listdir(f"{scratch}/p95") if f.endswith(".csv")]
    assert len(files) == 1
