"""Streams that archive the raw topic or publish clean events onward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.payloads import encode_event
from fleetlake.operators.cleaning import clean_messages


def archive_records(messages: DataFrame) -> DataFrame:
    """Raw records unchanged (bytes and null payloads kept) with
    ``broker_date``, the UTC day of the broker time, to partition by."""
    return messages.select(
        "msg_partition", "msg_offset", "broker_time", "topic", "msg_key", "value",
        F.to_date("broker_time").alias("broker_date"),
    )


def clean_payloads(messages: DataFrame) -> DataFrame:
    """Clean events of a message stream re-encoded as JSON payloads keyed by
    device id (null key when the id is null), time text rendered from the
    parsed event time in UTC with microseconds."""
    return encode_event(clean_messages(messages), key_col="device_id")


def event_payloads(events: DataFrame) -> DataFrame:
    """Stored events as unkeyed JSON payloads, one per row."""
    return encode_event(events)


def start_republish(messages: DataFrame, servers: str, topic: str, checkpoint: str, trigger: str = "20 seconds"):
    """Clean a message stream and publish the clean events, keyed by device,
    to ``topic`` with every replica acknowledging and retries; the query
    resumes from ``checkpoint`` after a restart."""
    from fleetlake.sources.kafka import publish_stream

    return publish_stream(clean_payloads(messages), servers, topic, checkpoint, trigger)
