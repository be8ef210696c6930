"""Streams on file sources with fixed micro-batch boundaries."""

from __future__ import annotations

import datetime as dt
import json
import threading
import time

import pytest

from fleetlake.__main__ import main
from fleetlake.schema import CLEAN_EVENT_SCHEMA, MESSAGE_SCHEMA
from fleetlake.sources.event_store import read_store, visible_parts
from fleetlake.sources.files import parquet_stream
from fleetlake.streaming import ingest, stateful
from fleetlake.streaming.ingest import minute_average_stream, start_late_row_log, start_window_sink

D = dt.date(2026, 3, 1)


def _t(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(D.year, D.month, D.day, h, m, s)


# (time, type, value) per run; watermark is 2 minutes, windows 1 minute.
RUNS = [
    [("10:00:10", "a", 10.0), ("10:00:50", "a", 20.0), ("10:01:00", "a", 30.0), ("10:00:20", "b", None), ("10:00:30", None, 7.0)],
    [("10:03:00", "a", 40.0)],
    [("10:00:40", "a", 1000.0), ("10:01:30", "a", 50.0)],
    [("10:04:30", "a", 60.0)],
    [("10:02:10", "a", 70.0)],
    [("10:10:00", "a", 80.0)],
]
EXPECTED = [
    set(),
    {("10:00:00", "a", 15.0), ("10:00:00", "b", None), ("10:00:00", None, 7.0)},
    set(),
    {("10:01:00", "a", 40.0)},
    set(),
    {("10:02:00", "a", 70.0), ("10:03:00", "a", 40.0), ("10:04:00", "a", 60.0)},
]


def _clean_rows(run):
    return [(f"id{t}{k}", "dev", k, t, 1.0, v, _t(t)) for t, k, v in run]


def test_late_data_timeline(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/avg", f"{scratch}/cp"
    late_out, late_cp = f"{scratch}/late", f"{scratch}/late_cp"
    seen: set = set()
    for i, run in enumerate(RUNS):
        spark.createDataFrame(_clean_rows(run), CLEAN_EVENT_SCHEMA).coalesce(1).write.parquet(f"{landing}/run{i}")
        stream = spark.readStream.schema(CLEAN_EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        ingest.await_all([start_window_sink(minute_average_stream(stream), out, cp, trigger=None)])
        ingest.await_all([start_late_row_log(stream, late_out, late_cp, trigger=None, lag_batches=1)])
        rows = {
            (r.window.start.strftime("%H:%M:%S"), r.device_type, r.avg_value)
            for r in spark.read.parquet(out).collect()
        }
        assert rows - seen == EXPECTED[i], i
        seen = rows
    late = [(r.event_time.strftime("%H:%M:%S"), r.value) for r in ingest.read_late_rows(spark, late_out).collect()]
    assert late == [("10:00:40", 1000.0)]


def _messages(spark):
    # Payloads made up for the test: a reused id across partitions, a null
    # id, and a repeated send.
    base = dt.datetime(2026, 3, 2, 8, 0)
    def payload(eid, dev, minute, value):
        body = {"event_id": eid, "device_id": dev, "device_type": "t",
                "event_timestamp": (base + dt.timedelta(minutes=minute)).isoformat() + "Z",
                "event_duration": 1.0, "value": value}
        return json.dumps(body).encode()
    rows = [
        (0, 10, base + dt.timedelta(seconds=5), payload("x", "d1", 0, 1.0)),
        (1, 3, base + dt.timedelta(seconds=5), payload("x", "d2", 1, 2.0)),
        (0, 11, base + dt.timedelta(seconds=9), payload("x", "d1", 0, 1.0)),
        (1, 4, base + dt.timedelta(seconds=2), payload("y", "d2", 3, 5.0)),
        (0, 12, base + dt.timedelta(seconds=1), payload(None, "d1", 4, 6.0)),
        (1, 5, base + dt.timedelta(seconds=1), payload(None, "d1", 4, 7.0)),
        (0, 13, base + dt.timedelta(seconds=20), payload("z", "d2", 3, 8.0)),
    ]
    return [(p, o, b, "topic", None, v) for p, o, b, v in rows]


def test_first_arrivals_and_state(spark, scratch):
    folder = f"{scratch}/msgs"
    spark.createDataFrame(_messages(spark), MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    stream = parquet_stream(spark, folder, MESSAGE_SCHEMA)
    clean = ingest.clean_messages(stream, keep=stateful.POSITION_COLUMNS)
    ingest.await_all([stateful.start_table(stateful.first_arrivals(clean), stateful.ARRIVAL_KEYS, f"{scratch}/dedup", f"{scratch}/cp1", trigger=None)])
    got = sorted((r.msg_partition, r.msg_offset) for r in stateful.read_first_arrivals(spark, f"{scratch}/dedup").collect())
    assert got == [(0, 10), (0, 12), (0, 13), (1, 4), (1, 5)]
    ingest.await_all([stateful.start_table(stateful.last_seen(clean), ["device_id"], f"{scratch}/last", f"{scratch}/cp2", trigger=None)])
    last = sorted((r.device_id, r.last_value, r.events) for r in stateful.read_table_of(spark, f"{scratch}/last", ["device_id"]).collect())
    assert last == [("d1", 7.0, 4), ("d2", 8.0, 3)]
    counts = stateful.daily_event_counts(ingest.clean_stream(stream))
    ingest.await_all([stateful.start_table(counts, ["device_type", "event_date"], f"{scratch}/counts", f"{scratch}/cp3", trigger=None)])
    assert [(r.events, r.ids) for r in stateful.read_table_of(spark, f"{scratch}/counts", ["device_type", "event_date"]).collect()] == [(7, 3)]


def test_earlier_message_in_a_later_batch_takes_the_place(spark, scratch):
    folder, rows = f"{scratch}/msgs", _messages(spark)
    for batch in (rows[2:], rows[:2]):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        clean = ingest.clean_messages(parquet_stream(spark, folder, MESSAGE_SCHEMA), keep=stateful.POSITION_COLUMNS)
        ingest.await_all([stateful.start_table(stateful.first_arrivals(clean), stateful.ARRIVAL_KEYS, f"{scratch}/dedup", f"{scratch}/cp", trigger=None)])
    got = sorted((r.msg_partition, r.msg_offset) for r in stateful.read_first_arrivals(spark, f"{scratch}/dedup").collect())
    assert got == [(0, 10), (0, 12), (0, 13), (1, 4), (1, 5)]


def test_long_running_ingest_fills_both_outputs_until_stopped(spark, scratch):
    folder, paths = f"{scratch}/msgs", ingest.IngestPaths.under(f"{scratch}/out")
    spark.createDataFrame(_messages(spark), MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    stream = parquet_stream(spark, folder, MESSAGE_SCHEMA)
    before = {query.id for query in spark.streams.active}
    running = threading.Thread(target=ingest.run_ingest, args=(spark, stream, paths, "1 second"))
    running.start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and running.is_alive():
            own = [query for query in spark.streams.active if query.id not in before]
            if len(own) == 2 and visible_parts(spark, paths.events):
                break
            time.sleep(0.5)
        assert len(own) == 2
        own[0].stop()
        running.join(60)
        assert not running.is_alive() and not any(query.isActive for query in own)
    finally:
        for query in spark.streams.active:
            if query.id not in before:
                query.stop()
    assert read_store(spark, paths.events).count() == 7
    ingest.await_all(ingest.start_ingest(stream, paths, trigger=None))
    assert read_store(spark, paths.events).count() == 7
    # The newest event closes the minutes that end two minutes before it.
    assert sorted(row.avg_value for row in spark.read.parquet(paths.averages).collect()) == [1.0, 2.0]


def test_ingest_command_names_the_missing_connector(spark, scratch):
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        main(["ingest", "--servers", "localhost:9", "--root", scratch])
