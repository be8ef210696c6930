"""Stored clean events that arrived after the averages stream had closed
their minute: they count in reports but are missing from the averages.

The store keeps rows in arrival order. A row is late when, by the time it
arrived, the rows stored before it had already pushed the watermark (their
newest event time minus the delay) to the end of the row's minute. This is
the averages stream's own rule, applied with one row per micro-batch, the
finest batching and so the most rows a stream could drop.

Arrival order is the order in which files were written, and that of rows
within them (file, block, position). The running newest time is computed within blocks by a window
and carried across blocks through a per-block summary, so no task sees more
than one block's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.timeparse import seconds_between
from fleetlake.operators.joins import join_small


def with_arrival_order(events: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_pos``: the row's place in arrival
    order (position counts within the block's task)."""
    placed = events.select(
        "*",
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return placed


def late_rows_in_store(events: DataFrame, delay_minutes: int = 2, window_minutes: int = 1) -> DataFrame:
    """Stored rows whose one-minute window had closed before they arrived,
    with the watermark they met and how far behind it their window ended."""
    placed = with_arrival_order(events)
    w = Window.partitionBy("_file", "_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_before", F.max("event_time").over(w))
    blocks = placed.groupBy("_file", "_block").agg(F.max("event_time").alias("_bmax"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.withColumn("_carry_block", F.max("_bmax").over(earlier))
    file_max = blocks.groupBy("_file").agg(F.max("_bmax").alias("_fmax"))
    file_order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    file_carry = file_max.withColumn("_carry_file", F.max("_fmax").over(file_order)).select("_file", "_carry_file")
    carry = files.join(file_carry, "_file").select(
        "_file", "_block", F.greatest("_carry_block", "_carry_file").alias("_carry")
    )
    joined = join_small(local, carry, ["_file", "_block"])
    newest_before = F.greatest(F.col("_before"), F.col("_carry"))
    watermark = newest_before - F.make_dt_interval(mins=F.lit(delay_minutes))
    window = F.window("event_time", f"{window_minutes} minute")
    scored = joined.withColumn("watermark", watermark).withColumn("window_start", window["start"]).withColumn(
        "window_end", window["end"]
    )
    late = scored.where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
    return late.select(
        "event_id", "device_id", "device_type", "event_time", "window_start", "watermark",
        seconds_between("watermark", "window_end").alias("seconds_behind"),
    )


def stream_emission_delay(clean_with_position: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """How long after a minute ends the averages stream writes it, in broker time.

    Messages arrive in order of broker time, partition and offset. A minute is
    closed by the first clean row that is newer than its end by the delay, and a
    type's average of it is written then if a row of both had arrived. Per type
    and hour: the averages written, and the least, mean and greatest wait.

    The closing row is the earliest of all rows that reach the minute or a later
    one: a minimum per minute reached, carried back from later minutes and days.
    No task orders the topic itself.
    """
    arrival = F.struct("broker_time", "msg_partition", "msg_offset")
    minute = F.make_dt_interval(mins=F.lit(1))
    written = clean_with_position.groupBy("device_type", (F.date_trunc("minute", "event_time") + minute).alias("end")).agg(F.min(arrival).alias("first"))
    reached = F.date_trunc("minute", F.col("event_time") - F.make_dt_interval(mins=F.lit(delay_minutes)))
    reaching = clean_with_position.groupBy(reached.alias("end")).agg(F.min(arrival).alias("closing"))
    ends = written.select("end", F.lit(None).cast(reaching.schema["closing"].dataType).alias("closing")).unionByName(reaching)
    ends = ends.groupBy("end", F.to_date("end").alias("day")).agg(F.min("closing").alias("closing"))
    days = ends.groupBy("day").agg(F.min("closing").alias("closing"))
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later_ends = Window.partitionBy("day").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("day", F.min("closing").over(later_days).alias("carried"))
    closing = F.least(F.min("closing").over(later_ends), F.col("carried"))
    closed = join_small(ends, days, ["day"]).select("end", closing.alias("closing"))
    waits = join_small(written, closed, ["end"]).where(F.col("first") < F.col("closing"))
    wait = seconds_between("closing.broker_time", "end")
    return waits.groupBy("device_type", F.date_trunc("hour", F.col("end") - minute).alias("hour_start")).agg(
        F.count("*").alias("windows"), F.min(wait).alias("min_wait_seconds"), F.avg(wait).alias("mean_wait_seconds"), F.max(wait).alias("max_wait_seconds")
    )
