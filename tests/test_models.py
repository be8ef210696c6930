"""Open-ended analyses checked by brute force or on held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq

from fleetlake.plans import lateness
from fleetlake.tables import table_path

SCHEMA = (
    "event_id string, device_id string, device_type string, event_timestamp string, "
    "event_duration double, value double, event_time timestamp"
)


def test_late_rows_follow_arrival_order(spark, sf001):
    got = {(r.event_id, r.event_time) for r in lateness.late_rows_in_store(spark.read.parquet(table_path(sf001, "event_store"))).collect()}
    table = pq.read_table(table_path(sf001, "event_store"), columns=["event_id", "event_time"]).to_pylist()
    want, newest = set(), None
    for row in table:
        t = row["event_time"].replace(tzinfo=None)
        end = t.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        if newest is not None and end <= newest - dt.timedelta(minutes=2):
            want.add((row["event_id"], t))
        newest = t if newest is None else max(newest, t)
    assert got == want and want
