"""Views that need the device registry: where and as what a device was
installed, and from when on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import classify_messages
from fleetlake.operators.joins import sized_for_broadcast


def with_installation(events: DataFrame, registry: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``site``, ``model`` and ``installed`` of the registry row that held
    for the event's device at ``time_col``: the latest one installed by then.

    Every event stays; all three are null where no row held. Device ids match
    as exact text.
    """
    following = F.lead("installed").over(Window.partitionBy("device_id").orderBy("installed"))
    spans = registry.select(F.col("device_id").alias("_device"), "site", "model", "installed", following.alias("_until"))
    spans, fits = sized_for_broadcast(spans)
    held = (
        (F.col("device_id") == F.col("_device"))
        & (F.col(time_col) >= F.col("installed"))
        & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until")))
    )
    return events.join(F.broadcast(spans) if fits else spans, held, "left").drop("_device", "_until")


def hardware_fault_rates(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages, faulty messages and devices per site and hardware model.

    A message is faulty if cleaning drops it. Messages whose device is unknown,
    or was not installed by their broker time, count as not registered.
    """
    placed = with_installation(classify_messages(messages, keep=["broker_time"]), registry, "broker_time")
    rates = placed.groupBy(F.col("installed").isNotNull().alias("registered"), "site", "model").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") != "clean").alias("faulty"),
        F.count_distinct("device_id").alias("devices"),
    )
    return rates.withColumn("fault_rate", F.col("faulty") / F.col("messages"))


def registry_audit(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices whose events and registry rows do not fit together:
    ``unregistered``, ``silent`` (registered but without events) or ``early``
    (first event before the first installation)."""
    seen = history.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    known = registry.groupBy("device_id").agg(F.min("installed").alias("first_installed"))
    problem = (
        F.when(F.col("first_installed").isNull(), "unregistered")
        .when(F.col("first_event").isNull(), "silent")
        .when(F.col("first_event") < F.col("first_installed"), "early")
    )
    return (
        seen.join(known, "device_id", "full")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("device_id", "problem", F.coalesce("events", F.lit(0)).alias("events"), "first_event", "last_event", "first_installed")
    )
