"""Corrections of stored minute averages while the stream goes on writing."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.__main__ import main
from fleetlake.sources import averages

SERIES = "window struct<start:timestamp,end:timestamp>, device_type string, avg_value double"


def _minute(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, 10, n)


def _write(spark, folder: str, rows: list[tuple[int, str | None, float | None]]) -> None:
    series = [((_minute(n), _minute(n + 1)), kind, value) for n, kind, value in rows]
    spark.createDataFrame(series, SERIES).write.mode("append").parquet(folder)


def _events(spark, rows: list[tuple[int, str | None, float]]):
    return spark.createDataFrame([(_minute(n), kind, value) for n, kind, value in rows], "event_time timestamp, device_type string, value double")


def _read(table) -> dict[tuple[int, str | None], float | None]:
    rows = table.collect()
    found = {(r.window.start.minute, r.device_type): r.avg_value for r in rows}
    assert len(found) == len(rows)
    return found


def test_corrected_series_and_later_minutes(spark, scratch):
    folder = f"{scratch}/stream_output"
    _write(spark, folder, [(0, "a", 1.0), (1, "a", 2.0), (1, None, 3.0)])
    events = _events(spark, [(1, "a", 4.0), (1, "a", 6.0), (2, "a", 8.0), (1, None, 5.0)])
    expected = {(0, "a"): 1.0, (1, "a"): 5.0, (1, None): 5.0, (2, "a"): 8.0}
    before = averages.read_averages(spark, folder)
    assert _read(averages.correct_averages(folder, events)) == expected
    assert _read(before)[1, "a"] == 2.0  # who began to read earlier still sees the old series
    assert _read(averages.correct_averages(folder, events)) == expected
    # The stream closes minute 2, which the correction had from fewer events.
    _write(spark, folder, [(2, "a", 9.0), (3, "a", 10.0)])
    assert _read(averages.read_averages(spark, folder)) == expected | {(2, "a"): 9.0, (3, "a"): 10.0}


def test_repair_from_the_command_line(spark, scratch):
    _write(spark, f"{scratch}/stream_output", [(0, "a", 1.0), (1, "a", 2.0)])
    _events(spark, [(1, "a", 7.0)]).write.parquet(f"{scratch}/raw_events")
    main(["repair", "--averages", f"{scratch}/stream_output", "--events", f"{scratch}/raw_events"])
    assert _read(averages.read_averages(spark, f"{scratch}/stream_output")) == {(0, "a"): 1.0, (1, "a"): 7.0}
