"""Named tables of a telemetry dataset folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEVICE_MESSAGES = "device_messages"
EVENT_STORE = "event_store"
LEGACY_EVENTS = "legacy_events"
MINUTE_AVERAGES = "minute_averages"
DEVICE_REGISTRY = "device_registry"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))
