"""Laws between queries, on the small and odd datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import clean_messages
from fleetlake.plans import messages, minutes, report
from fleetlake.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_clean_cover_each_message_once(spark, data_root, scale):
    msgs = read_table(spark, f"{data_root}/{scale}", "device_messages")
    pos = ["msg_partition", "msg_offset"]
    clean = clean_messages(msgs, keep=pos).select(*pos)
    dropped = messages.quarantine_invalid_payloads(msgs).select(*pos)
    both = clean.unionByName(dropped)
    assert both.count() == msgs.count()
    assert both.exceptAll(msgs.select(*pos)).count() == 0 and msgs.select(*pos).exceptAll(both).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_fault_shares_sum_to_one(spark, data_root, scale):
    summary = messages.payload_fault_summary(read_table(spark, f"{data_root}/{scale}", "device_messages"))
    sums = summary.groupBy("broker_date").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


@pytest.mark.parametrize("scale", SCALES)
def test_trimmed_and_outliers_make_up_groups_with_deviation(spark, data_root, scale):
    events = read_table(spark, f"{data_root}/{scale}", "event_store")
    key = ["event_id", "device_type", "event_date", "event_duration"]
    kept = report.sigma_trimmed_events(events)
    stats = report.daily_duration_stats(events).where(F.col("std_duration").isNotNull() & F.col("device_type").isNotNull())
    kept_with_sd = kept.join(stats.select("device_type", "event_date"), ["device_type", "event_date"]).select(*key)
    out = report.sigma_outlier_events(events).select(*key)
    rows = report.report_input(events).join(stats.select("device_type", "event_date"), ["device_type", "event_date"]).select(*key)
    both = kept_with_sd.unionByName(out)
    assert both.exceptAll(rows).count() == 0 and rows.exceptAll(both).count() == 0


def test_schema_listing_of_stored_averages(spark, sf001):
    got = [tuple(r) for r in minutes.inspect_minute_averages(read_table(spark, sf001, "minute_averages"), show=False).collect()]
    assert got == [
        (1, "window", "struct<start:timestamp,end:timestamp>"),
        (2, "device_type", "string"),
        (3, "avg_value", "double"),
    ]


def test_start_offsets_follow_the_stored_messages(spark, sf001):
    msgs = read_table(spark, sf001, "device_messages")
    got = {r.msg_partition: (r.earliest_offset, r.latest_offset) for r in messages.topic_start_offsets(msgs).collect()}
    want = {
        r.msg_partition: (r.lo, r.hi + 1)
        for r in msgs.groupBy("msg_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect()
    }
    assert got == want
