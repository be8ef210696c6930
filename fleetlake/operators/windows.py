"""Event-time windows and their averages, for batch tables and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_window(time_col: str = "event_time", size: str = "1 minute") -> Column:
    """Epoch-aligned, half-open window ``struct<start, end>`` of an event."""
    return F.window(time_col, size)


def window_average(
    events: DataFrame,
    window: Column,
    keys: tuple[str, ...] = ("device_type",),
    metric: str = "value",
    counts: bool = False,
) -> DataFrame:
    """Mean of ``metric`` per (window, keys): nulls skipped, null when all
    are null, NaN when one is NaN. Null keys form their own group.

    With ``counts`` the rows and non-null values of each group are added.
    Works on a batch table and on a (watermarked) stream.
    """
    extra = [F.count(F.lit(1)).alias("events"), F.count(metric).alias("values")] if counts else []
    return events.groupBy(window.alias("window"), *keys).agg(F.avg(metric).alias("avg_value"), *extra)


def sliding_average(
    events: DataFrame,
    length: str,
    slide: str,
    keys: tuple[str, ...] = ("device_type",),
    metric: str = "value",
    time_col: str = "event_time",
) -> DataFrame:
    """Mean of ``metric`` and ``events`` (rows) per overlapping window of
    ``length`` that starts every ``slide``, which must divide it.

    Events are summed up once per slide. A window adds up its slides' sums, so
    events are not copied into every window that holds them. Nulls, NaN and null
    keys count as in ``window_average``. For batch tables.
    """
    slides = events.groupBy(F.window(time_col, slide)["start"].alias("slide_start"), *keys).agg(
        F.sum(metric).alias("total"), F.count(metric).alias("values"), F.count(F.lit(1)).alias("events")
    )
    return slides.groupBy(F.window("slide_start", length, slide).alias("window"), *keys).agg(
        F.try_divide(F.sum("total"), F.sum("values")).alias("avg_value"), F.sum("events").alias("events")
    )


def stream_watermark(events: DataFrame, time_col: str = "event_time", delay: str = "2 minutes") -> DataFrame:
    """Declare how late rows may arrive: the watermark trails the newest
    event time by ``delay``; windows are final once it passes their end."""
    return events.withWatermark(time_col, delay)
