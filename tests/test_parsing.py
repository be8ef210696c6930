"""Time text and JSON payload decoding cases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlake.functions.payloads import decode_messages, encode_event
from fleetlake.functions.timeparse import parse_event_time

UTC = dt.timezone.utc

TIME_CASES = [
    ("2025-11-29T10:55:12Z", dt.datetime(2025, 11, 29, 10, 55, 12)),
    ("2025-11-29T10:55:12.123456+00:00", dt.datetime(2025, 11, 29, 10, 55, 12, 123456)),
    ("2025-11-29T10:55:12.123456789Z", dt.datetime(2025, 11, 29, 10, 55, 12, 123456)),
    ("2025-11-29T23:30:00-02:00", dt.datetime(2025, 11, 30, 1, 30)),
    ("2025-11-29T10:55:12.5", dt.datetime(2025, 11, 29, 10, 55, 12, 500000)),
    ("2025-11-29", dt.datetime(2025, 11, 29)),
    ("2026-01-12 08:30:00", dt.datetime(2026, 1, 12, 8, 30)),
    ("2025", None),
    ("2025-02-30T00:00:00Z", None),
    ("2026-13-01T00:00:00Z", None),
    ("1764413712", None),
    ("junk", None),
    ("not-a-time", None),
    ("NaN", None),
    ("yesterday", None),
    ("01/12/2026 08:30", None),
    ("", None),
    (None, None),
]


def test_time_text(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [w for _, w in TIME_CASES]


def test_time_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-01-12 08:30:00",), ("2026-01-12",)], "s string")
        got = df.select(F.unix_seconds(parse_event_time("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [
        int(dt.datetime(2026, 1, 12, 8, 30, tzinfo=UTC).timestamp()),
        int(dt.datetime(2026, 1, 12, tzinfo=UTC).timestamp()),
    ]


# Payloads made up for the test, covering each decoding rule.
PAYLOADS = [
    ('{"event_id":"a","device_id":"d","device_type":"t","event_timestamp":"x","event_duration":1.5,"value":2}',
     ("a", "d", "t", "x", 1.5, 2.0)),
    ('{"event_id":"a","extra":{"k":[1,2]},"fw":"1.0"}', ("a", None, None, None, None, None)),
    ('{"event_id":"a","Device_Type":"t"}', ("a", None, None, None, None, None)),
    ('{"event_id":7,"event_duration":1}', ("7", None, None, None, 1.0, None)),
    ('{"event_id":"a","event_duration":"1.5","value":3}', ("a", None, None, None, None, 3.0)),
    ('{"event_id":"a","event_duration":NaN}', ("a", None, None, None, "nan", None)),
    ('{"event_id":"a","event_duration":"Infinity"}', ("a", None, None, None, math.inf, None)),
    ('{"event_id":"a","event_dur', (None,) * 6),
    ("junk", (None,) * 6),
    ("null", (None,) * 6),
    ('[{"event_id":"a"}]', (None,) * 6),
    ("", (None,) * 6),
    (None, (None,) * 6),
    ('{"event_id":"a"}{"event_id":"b"}', ("a", None, None, None, None, None)),
    ('{"device_type":" Thermo_Probe\\t"}', (None, None, " Thermo_Probe\t", None, None, None)),
]


def _plain(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_decode_rules(spark):
    rows = [(i, None if p is None else p.encode()) for i, (p, _) in enumerate(PAYLOADS)]
    msgs = spark.createDataFrame(rows, "msg_offset long, value binary")
    got = decode_messages(msgs, keep=["msg_offset"]).orderBy("msg_offset").collect()
    assert [_plain(tuple(r)[1:]) for r in got] == [w for _, w in PAYLOADS]


def test_encode_then_decode_is_identity(spark):
    rows = [
        ("a", "d1", "t", 1.5, 2.0, dt.datetime(2026, 3, 1, 10, 0, 0, 123456)),
        (None, None, None, float("nan"), None, dt.datetime(2026, 3, 1, 23, 59, 59)),
        ("b", "d2", "x y", 1e-9, -3.25, dt.datetime(2026, 1, 1)),
    ]
    events = spark.createDataFrame(
        rows, "event_id string, device_id string, device_type string, event_duration double, value double, event_time timestamp"
    )
    payloads = encode_event(events)
    decoded = decode_messages(payloads)
    back = decoded.select(
        "event_id", "device_id", "device_type", "event_duration", "value", parse_event_time("event_timestamp")
    ).collect()
    assert sorted((_plain(tuple(r)) for r in back), key=repr) == sorted((_plain(r) for r in rows), key=repr)
    assert payloads.where(F.col("msg_key").isNotNull()).count() == 0
