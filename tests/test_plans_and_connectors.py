"""Plan shape of the report and cleaning, and the connectors' settings."""

from __future__ import annotations

import pytest

from fleetlake.__main__ import main
from fleetlake.plans import messages, report
from fleetlake.sources import kafka, object_store
from fleetlake.sources.event_store import read_store
from fleetlake.streaming.ingest import IngestPaths
from fleetlake.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, sf001):
    events = read_table(spark, sf001, "event_store")
    plan = _plan(report.daily_p95_report(events))
    assert "PushedFilters: [IsNotNull(event_duration), GreaterThan(event_duration,0.0)" in plan
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<device_type:string,event_duration:double,event_time:timestamp>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_parses_json_once(spark, sf001):
    plan = _plan(messages.clean_events_batch(read_table(spark, sf001, "device_messages")))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_report_counts_and_values(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.1", "event_store")
    rows = report.daily_p95_report(events).collect()
    assert rows and all(r.events_after_filter <= r.events_per_day for r in rows)


def test_stream_windows_are_the_closed_batch_windows(spark, sf001, scratch):
    from fleetlake.schema import MESSAGE_SCHEMA
    from fleetlake.sources.files import parquet_stream
    from fleetlake.streaming.ingest import await_all, start_ingest, withheld_windows
    from fleetlake.plans.minutes import minute_averages_batch

    paths = IngestPaths.under(scratch)
    stream = parquet_stream(spark, sf001, MESSAGE_SCHEMA, file_glob="device_messages.parquet")
    await_all(start_ingest(stream, paths, trigger=None))
    streamed = spark.read.parquet(paths.averages)
    clean = messages.clean_events_batch(read_table(spark, sf001, "device_messages"))
    batch = minute_averages_batch(clean)
    held = withheld_windows(clean)
    assert streamed.unionByName(held).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.unionByName(held)).count() == 0
    assert read_store(spark, paths.events).exceptAll(clean).count() == 0


def test_kafka_options():
    assert kafka.source_options("b:9092", "iot-events") == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "iot-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    opts = kafka.sink_options("b:9092", "out")
    assert opts["kafka.acks"] == "all" and opts["kafka.enable.idempotence"] == "true"
    assert opts["kafka.retries"] == "5" and opts["kafka.linger.ms"] == "10" and opts["topic"] == "out"


def test_missing_kafka_connector_is_named(spark):
    with pytest.raises(kafka.MissingConnectorError, match="spark-sql-kafka"):
        kafka.read_topic(spark, "localhost:1", "t")


def test_object_store_settings_hide_keys():
    # Credentials made up for the test.
    env = {"MINIO_ENDPOINT": "http://store:9000", "MINIO_ACCESS_KEY": "ak", "MINIO_SECRET_KEY": "sk", "MINIO_BUCKET": "b"}
    cfg = object_store.config_from_env(env)
    opts = object_store.hadoop_options(cfg)
    assert opts["fs.s3a.path.style.access"] == "true" and opts["fs.s3a.endpoint"] == "http://store:9000"
    assert opts["fs.s3a.access.key"] == "ak" and "sk" not in repr(cfg)
    assert object_store.store_uri(cfg, "/raw_events/") == "s3a://b/raw_events"
    with pytest.raises(RuntimeError):
        object_store.config_from_env({})


def test_object_store_settings_reach_the_context(spark):
    # Credentials made up for the test.
    object_store.configure(spark, object_store.StoreConfig("http://store:9000", "ak", "sk", "b"))
    assert spark.sparkContext._jsc.hadoopConfiguration().get("fs.s3a.endpoint") == "http://store:9000"


def test_publish_command_names_the_missing_connector(spark, sf001):
    with pytest.raises(kafka.MissingConnectorError, match="spark-sql-kafka"):
        main(["publish", "--events", f"{sf001}/event_store.parquet", "--servers", "localhost:1"])
    with pytest.raises(kafka.MissingConnectorError, match="spark-sql-kafka"):
        main(["republish", "--to-topic", "clean", "--checkpoint", "unused", "--servers", "localhost:1"])


def test_missing_s3a_connector_is_named(spark):
    df = spark.range(1)
    with pytest.raises(object_store.MissingConnectorError, match="hadoop-aws"):
        object_store.copy_through_store(spark, df, "s3a://bucket/x")


def test_kafka_batch_bounds():
    opts = kafka.source_options("b:9092", "t", "earliest", max_offsets_per_trigger=100000, min_partitions=64)
    assert opts["maxOffsetsPerTrigger"] == "100000" and opts["minPartitions"] == "64"


def test_clean_sink_by_date_prunes(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from fleetlake.plans.report import daily_p95_report_for_dates
    from fleetlake.schema import MESSAGE_SCHEMA
    from fleetlake.sources.files import parquet_stream
    from fleetlake.streaming.ingest import await_all, start_ingest

    paths = IngestPaths.under(scratch)
    stream = parquet_stream(spark, sf001, MESSAGE_SCHEMA, file_glob="device_messages.parquet")
    await_all(start_ingest(stream, paths, trigger=None))
    stored = read_store(spark, paths.events, with_date=True)
    assert stored.count() == messages.clean_events_batch(read_table(spark, sf001, "device_messages")).count()
    one_week = daily_p95_report_for_dates(stored, "2026-03-02", "2026-03-08", min_events=1)
    plan = _plan(one_week)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert one_week.where(~F.col("event_date").between("2026-03-02", "2026-03-08")).count() == 0
