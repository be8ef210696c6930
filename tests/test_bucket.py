"""Ingest, report and inspection on one bucket, for which a folder stands in."""

from __future__ import annotations

import pytest

from fleetlake.plans.bucket import run_on_bucket
from fleetlake.plans.messages import clean_events_batch
from fleetlake.schema import MESSAGE_SCHEMA
from fleetlake.sources.files import table_stream
from fleetlake.sources.object_store import MissingConnectorError
from fleetlake.tables import read_table


def test_every_dataset_is_read_back(spark, sf0001, scratch, capsys):
    stream = table_stream(spark, sf0001, "device_messages", MESSAGE_SCHEMA)
    found = {r.dataset: r for r in run_on_bucket(stream, f"{scratch}/", min_events=1, state_partitions=2).collect()}
    assert list(found) == ["raw_events", "stream_output", "analytics/p95_event_duration"]
    assert found["raw_events"].rows == clean_events_batch(read_table(spark, sf0001, "device_messages")).count()
    assert found["stream_output"].column_names == "window,device_type,avg_value"
    assert found["analytics/p95_event_duration"].rows > 0
    assert "avg_value" in capsys.readouterr().out
    # A second run finds nothing new and adds nothing.
    again = run_on_bucket(stream, scratch, min_events=1, state_partitions=2).collect()
    assert {r.dataset: r.rows for r in again} == {name: r.rows for name, r in found.items()}


def test_a_missing_connector_is_named(spark, sf0001):
    stream = table_stream(spark, sf0001, "device_messages", MESSAGE_SCHEMA)
    with pytest.raises(MissingConnectorError, match="hadoop-aws"):
        run_on_bucket(stream, "s3a://telemetry", state_partitions=2)
