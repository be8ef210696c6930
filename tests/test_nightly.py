"""The report kept current by nightly runs, the waits of the averages stream, and
payloads with numbers beyond plain JSON."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.payloads import decode_messages, encode_event
from fleetlake.plans import nightly, report, store, store_views
from fleetlake.plans.lateness import stream_emission_delay
from fleetlake.plans.messages import unknown_payload_keys
from fleetlake.schema import CLEAN_EVENT_SCHEMA
from fleetlake.sources.event_store import add_part, read_store, visible_parts

T = dt.datetime(2026, 3, 2)


def events(spark, days: list[int], seed: int):
    rng = random.Random(seed)
    rows = [
        (f"{seed}-{day}-{i}", "d", rng.choice(["a", "b", None]), "x", rng.choice([1.0, 2.0, 3.0, 50.0]), 1.0, T + dt.timedelta(days=day, minutes=i))
        for day in days
        for i in range(40)
    ]
    return spark.createDataFrame(rows, CLEAN_EVENT_SCHEMA)


def as_set(rows) -> set:
    return {tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row) for row in rows.collect()}


def test_runs_recompute_touched_days_and_equal_a_full_report(spark, scratch):
    path, folder = f"{scratch}/store", f"{scratch}/report"
    columns = ["event_date", "device_type", "p95_event_duration", "events_per_day", "events_after_filter"]
    run = lambda day: nightly.update_report(spark, path, folder, T.date() + dt.timedelta(days=day), min_events=5)
    full = lambda: as_set(report.exact_daily_p95(read_store(spark, path), min_events=5).select(*columns))
    add_part(events(spark, [0, 1], 1), path, "one")
    assert as_set(run(1)) == full()
    add_part(events(spark, [2], 2), path, "two")
    add_part(events(spark, [1], 3), path, "three")
    store.compact_store(spark, path)  # the merged part holds no news by itself
    assert as_set(run(2)) == full()
    revisions = nightly.read_revisions(spark, folder)
    found = {(r.run_date.day, r.event_date.day, r.device_type, r.revision) for r in revisions.collect()}
    assert found == {(3, 2, t, 1) for t in "ab"} | {(3, 3, t, 1) for t in "ab"} | {(4, 3, t, 2) for t in "ab"} | {(4, 4, t, 1) for t in "ab"}
    last = revisions.groupBy("event_date", "device_type").agg(F.max_by(F.struct(*columns), "revision").alias("row")).select("row.*")
    assert as_set(last) == full()
    # A finished run is not done twice, and one without news changes nothing.
    assert as_set(run(2)) == as_set(run(3)) == full() and nightly.read_revisions(spark, folder).count() == len(found)


def test_only_the_touched_days_are_read(spark, scratch):
    path = f"{scratch}/store"
    add_part(events(spark, [0, 1, 2], 1), path, "one")
    add_part(events(spark, [1], 2), path, "two")
    assert nightly.changed_days(spark, path, ["two"]) == [dt.date(2026, 3, 3)]
    rows = nightly.read_parts(spark, path, visible_parts(spark, path)).where(F.col("event_date").isin([dt.date(2026, 3, 3)]))
    assert rows.select(F.col("_metadata.file_path").alias("f")).distinct().where(~F.col("f").contains("2026-03-03")).isEmpty()
    assert "PartitionFilters: [isnotnull(event_date" in rows._jdf.queryExecution().executedPlan().toString()


def test_emission_delay_equals_a_plain_loop(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        broker = T + dt.timedelta(hours=22, seconds=20 * i)
        event = broker - dt.timedelta(seconds=rng.choice([0, 3, 40, 130, 400, -90]) + (90_000 if i == 500 else 0))
        rows.append((broker, i % 3, i, rng.choice(["a", "b", None]), event))
    minute, delay = dt.timedelta(minutes=1), dt.timedelta(minutes=2)
    seen, newest, waits = {}, None, {}
    for broker, _, _, kind, event in rows:
        newest = max(newest or event, event)
        for end in [end for end in seen if end <= newest - delay]:
            for other in seen.pop(end):
                waits.setdefault((other, (end - minute).replace(minute=0)), []).append((broker - end).total_seconds())
        end = event.replace(second=0, microsecond=0) + minute
        if end > newest - delay:
            seen.setdefault(end, set()).add(kind)
    table = spark.createDataFrame(rows, "broker_time timestamp, msg_partition int, msg_offset long, device_type string, event_time timestamp")
    got = {(r.device_type, r.hour_start): r for r in stream_emission_delay(table.repartition(5)).collect()}
    assert got.keys() == waits.keys()
    for key, own in waits.items():
        row = got[key]
        assert (row.windows, row.min_wait_seconds, row.max_wait_seconds) == (len(own), min(own), max(own))
        assert row.mean_wait_seconds == pytest.approx(sum(own) / len(own))


def test_numbers_beyond_json_survive_publishing(spark):
    # The second id is made up to look like a field of the payload.
    rows = [("a", "d", "t", "x", float("nan"), float("-inf"), T), ('","value":"NaN","x":"', "d", "t", "x", 1.0, None, T)]
    sent = encode_event(spark.createDataFrame(rows, CLEAN_EVENT_SCHEMA))
    first = next(bytes(r.value).decode() for r in sent.collect() if b"-Infinity" in r.value)
    assert '"event_duration":NaN' in first and '"value":-Infinity' in first
    back = {r.event_id: (r.event_duration, r.value) for r in decode_messages(sent).collect()}
    assert math.isnan(back["a"][0]) and back["a"][1] == float("-inf") and back[rows[1][0]] == (1.0, None)
    extra = spark.createDataFrame([(b'{"event_duration": NaN, "fw": 1}', T)], "value binary, broker_time timestamp")
    assert [r.json_key for r in unknown_payload_keys(extra).collect()] == ["fw"]


def test_huge_values_have_bins_of_their_own(spark):
    rows = [(str(i), "d", "t", "x", 1.0, value, T) for i, value in enumerate([1e300, float("inf"), -7.0, 4.9, None])]
    bins = {r.bin_start for r in store_views.value_histogram(spark.createDataFrame(rows, CLEAN_EVENT_SCHEMA)).collect()}
    assert bins == {1e300, float("inf"), -10.0, 0.0}
