"""Schemas of the payloads, stored tables and reports."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields of one JSON reading, in payload order.
EVENT_FIELDS = [
    "event_id",
    "device_id",
    "device_type",
    "event_timestamp",
    "event_duration",
    "value",
]

PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("device_id", StringType()),
        StructField("device_type", StringType()),
        StructField("event_timestamp", StringType()),
        StructField("event_duration", DoubleType()),
        StructField("value", DoubleType()),
    ]
)

# Clean events: the six payload fields, then the parsed event time.
CLEAN_EVENT_COLUMNS = EVENT_FIELDS + ["event_time"]

CLEAN_EVENT_SCHEMA = StructType(
    PAYLOAD_SCHEMA.fields + [StructField("event_time", TimestampType())]
)

# Raw topic records as a topic source delivers them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("topic", StringType()),
        StructField("msg_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

WINDOW_TYPE = StructType(
    [StructField("start", TimestampType()), StructField("end", TimestampType())]
)

MINUTE_AVERAGE_SCHEMA = StructType(
    [
        StructField("window", WINDOW_TYPE),
        StructField("device_type", StringType()),
        StructField("avg_value", DoubleType()),
    ]
)

REPORT_COLUMNS = [
    "event_date",
    "device_type",
    "p95_event_duration",
    "events_per_day",
    "events_after_filter",
]

REPORT_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("device_type", StringType()),
        StructField("p95_event_duration", DoubleType()),
        StructField("events_per_day", LongType()),
        StructField("events_after_filter", LongType()),
    ]
)
