"""Registry views, value drift, repaired averages and topic health on rows the
test builds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetlake.plans import messages, minutes, registry
from fleetlake.schema import CLEAN_EVENT_SCHEMA, MESSAGE_SCHEMA, MINUTE_AVERAGE_SCHEMA

T = dt.datetime(2026, 2, 2, 10, 0)
DAY = dt.timedelta(days=1)


def _event(device, time, value=1.0):
    return ("e", device, "t", "x", 1.0, value, time)


@pytest.fixture()
def installations(spark):
    rows = [("a", T, "s1", "m1"), ("a", T + DAY, None, "m2"), ("b", T, "s2", "m1"), ("A", T, "s3", "m3")]
    return spark.createDataFrame(rows, "device_id string, installed timestamp, site string, model string")


def test_events_get_the_row_that_held(spark, installations):
    events = [_event("a", T), _event("a", T + DAY), _event("a", T - DAY), _event(None, T), _event("c", T), _event("a", T)]
    got = registry.with_installation(spark.createDataFrame(events, CLEAN_EVENT_SCHEMA), installations)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.device_id, r.event_time, r.site, r.model) for r in got.collect()), key=key) == sorted(
        [("a", T, "s1", "m1"), ("a", T, "s1", "m1"), ("a", T + DAY, None, "m2"), ("a", T - DAY, None, None), (None, T, None, None), ("c", T, None, None)],
        key=key,
    )


def test_audit_names_each_problem(spark, installations):
    history = spark.createDataFrame([_event("a", T - DAY), _event("b", T), _event("c", T), _event("c", T), _event(None, T)], CLEAN_EVENT_SCHEMA)
    got = {r.device_id: (r.problem, r.events) for r in registry.registry_audit(history, installations).collect()}
    assert got == {"a": ("early", 1), "c": ("unregistered", 2), "A": ("silent", 0)}


def _topic(spark):
    # Payloads made up for the test.
    good = '{"event_id":"1","device_id":"a","device_type":"t","event_timestamp":"2026-02-02T10:00:00Z","event_duration":%s,"value":1}'
    values = [good % 1, good % 1, good % -1, None, "junk"]
    rows = [(0, i, T + dt.timedelta(seconds=20 * i), "iot", None, v and v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA), values


def test_fault_rates_count_every_message(spark, installations):
    got = {(r.registered, r.site, r.model): (r.messages, r.faulty, r.devices) for r in registry.hardware_fault_rates(_topic(spark)[0], installations).collect()}
    assert got == {(True, "s1", "m1"): (3, 1, 1), (False, None, None): (2, 2, 0)}


def test_health_per_minute(spark):
    topic, values = _topic(spark)
    got = sorted(tuple(r) for r in messages.ingest_health(topic).collect())
    assert got == [
        ("iot", 0, T, 3, sum(map(len, values[:3])), 1, 10.0, 2),
        ("iot", 0, T + dt.timedelta(minutes=1), 2, 4, 2, None, 4),
    ]


def test_repair_prefers_the_events_and_settles(spark):
    minute = lambda i: (T + dt.timedelta(minutes=i), T + dt.timedelta(minutes=i + 1))
    stored = [(minute(0), "t", 9.0), (minute(1), "t", 5.0), (minute(1), "t", 5.0), (minute(2), None, 1.0), (minute(2), None, 2.0), (minute(3), "t", None)]
    events = spark.createDataFrame([_event("a", T, 1.0), _event("a", T, 2.0), _event("a", T + DAY, None)], CLEAN_EVENT_SCHEMA)
    once = minutes.repair_minute_averages(spark.createDataFrame(stored, MINUTE_AVERAGE_SCHEMA), events)
    found = {(r.window.start, r.device_type): r.avg_value for r in once.collect()}
    assert found == {(T, "t"): 1.5, (minute(1)[0], "t"): 5.0, (minute(2)[0], None): None, (minute(3)[0], "t"): None, (T + DAY, "t"): None}
    twice = minutes.repair_minute_averages(once, events)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
