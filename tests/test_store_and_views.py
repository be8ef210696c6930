"""Store maintenance and store views on rows the test builds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import store, store_views
from fleetlake.plans.messages import unknown_payload_keys
from fleetlake.sources.event_store import add_part, read_store, visible_parts
from fleetlake.tables import read_table

SCHEMA = (
    "event_id string, device_id string, device_type string, event_timestamp string, "
    "event_duration double, value double, event_time timestamp"
)
T = dt.datetime(2026, 2, 2, 10, 0)


def _rows():
    return [
        ("a", "d1", "t", "x", 1.0, 2.0, T),
        ("a", "d1", "t", "x", 1.0, 2.0, T),
        ("a", "d1", "t", "x", 1.0, 3.0, T),
        (None, None, None, "x", float("nan"), None, T),
        (None, None, None, "x", float("nan"), None, T),
        ("b", "d2", " T", "x", 2.0, float("nan"), T + dt.timedelta(days=1)),
    ]


def test_drop_repeats_and_duplicate_ids(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    assert store_views.drop_repeated_rows(df).count() == 4
    dup = [(r.event_id, r.occurrences, r.versions, r.reused) for r in store_views.duplicate_event_ids(df).collect()]
    assert dup == [("a", 3, 2, True)]


def test_type_variants(spark):
    rows = [(None, None, s, "x", 1.0, 1.0, T) for s in ["thermo", "Thermo ", "\tthermo", "thermo", "thermo‑x", "other"]]
    got = sorted((r.canonical, r.spelling, r.rows) for r in store_views.device_type_variants(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("thermo", "\tthermo", 1), ("thermo", "Thermo ", 1), ("thermo", "thermo", 2)]


def test_partition_compact_backfill(spark, scratch, sf0001):
    events = read_table(spark, sf0001, "event_store")
    dated = store.partition_event_store_by_date(spark, events, f"{scratch}/dated")
    assert dated.count() == events.count()
    assert all(d.startswith("event_date=") for d in os.listdir(f"{scratch}/dated/part=by-date") if not d.startswith(("_", ".")))
    one_day = dated.where(F.col("event_date") == F.lit(dt.date(2026, 2, 10)))
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()
    compacted = store.compact_event_store(spark, events, f"{scratch}/compact")
    assert compacted.exceptAll(events).count() == 0 and events.exceptAll(compacted).count() == 0
    path = f"{scratch}/store"
    add_part(events, path, "history")
    legacy = read_table(spark, sf0001, "legacy_events")
    once = store.backfill_legacy_into_store(spark, legacy, path).count()
    twice = store.backfill_legacy_into_store(spark, legacy, path).count()
    assert once == twice == events.count() + store.clean_legacy_events(legacy).count()


def test_unknown_keys_need_one_object(spark):
    # Payloads made up for the test.
    texts = ['{"event_id":"a","fw":"1"}', '{"event_id":"a"} {"zz":1}', '{"diag":"x}{y","fw":2}', "junk", '{"Device_Type":"t"}']
    df = spark.createDataFrame([(t.encode(), T) for t in texts], "value binary, broker_time timestamp")
    got = sorted((r.json_key, r.messages) for r in unknown_payload_keys(df).collect())
    assert got == [("Device_Type", 1), ("diag", 1), ("fw", 2)]


def test_busy_days_are_split_into_bounded_files(spark, scratch, sf001):
    events = read_table(spark, sf001, "event_store")
    out = f"{scratch}/dated_small"
    dated = store.partition_event_store_by_date(spark, events, out, rows_per_file=100)
    assert dated.count() == events.count()
    per_day = {r.event_date: r.c for r in dated.groupBy("event_date").agg(F.count(F.lit(1)).alias("c")).collect()}
    for day, rows in per_day.items():
        folder = f"{out}/part=by-date/event_date={day.isoformat()}"
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) >= -(-rows // 100)
        assert all(pq_rows(f"{folder}/{f}") <= 100 for f in files)


def pq_rows(path: str) -> int:
    import pyarrow.parquet as pq

    return pq.ParquetFile(path).metadata.num_rows


def test_plain_folders_are_read_but_not_added_to(spark, scratch):
    df = spark.createDataFrame(_rows(), SCHEMA)
    df.write.parquet(f"{scratch}/plain")
    assert read_store(spark, f"{scratch}/plain").count() == 6
    with pytest.raises(ValueError):
        add_part(df, f"{scratch}/plain", "more")
    assert read_store(spark, f"{scratch}/plain").count() == 6


def test_unfinished_parts_are_not_seen(spark, scratch):
    df, path = spark.createDataFrame(_rows(), SCHEMA), f"{scratch}/store"
    assert add_part(df, path, "a") and not add_part(df, path, "a")
    df.withColumn("event_date", F.to_date("event_time")).write.parquet(f"{path}/part=broken")
    assert read_store(spark, path).count() == 6
    assert add_part(df.where("event_id = 'b'"), path, "broken")
    assert read_store(spark, path).count() == 7


def test_store_through_compactions(spark, scratch):
    path = f"{scratch}/store"
    rows = spark.createDataFrame(_rows(), SCHEMA)
    for number in range(4):
        assert add_part(rows, path, f"batch-{number}")
    assert store.compact_store(spark, path).count() == 24 and len(visible_parts(spark, path)) == 1
    # Names stay taken although their parts are merged; later parts are merged alone.
    assert not add_part(rows, path, "batch-2") and add_part(rows, path, "batch-4") and add_part(rows, path, "batch-5")
    first = visible_parts(spark, path)[0]
    assert store.compact_store(spark, path).count() == 36
    assert len(visible_parts(spark, path)) == 2 and first in visible_parts(spark, path)
    assert store.compact_store(spark, path, whole=True).count() == 36 and len(visible_parts(spark, path)) == 1
    assert not any(add_part(rows, path, f"batch-{number}") for number in range(6))
