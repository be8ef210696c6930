"""Minute-average series: batch averages, other window shapes, and views
over the stored averages the stream wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timeparse import seconds_between
from fleetlake.operators.grouping import with_previous_time
from fleetlake.operators.windows import sliding_average, tumbling_window, window_average
from fleetlake.sources.files import dataset_schema, preview_rows

MINUTE_AVERAGES_BATCH_SQL = """
SELECT {'start': time_bucket(INTERVAL 1 MINUTE, event_time),
        'end': time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE} AS window,
       device_type, avg(value) AS avg_value
FROM event_store GROUP BY ALL
"""


def minute_averages_batch(events: DataFrame) -> DataFrame:
    """One-minute averages of value per type over all stored events,
    including windows a stream would still hold back."""
    return window_average(events, tumbling_window("event_time", "1 minute"))


TUMBLING_WINDOW_AVERAGES_SQL = """
SELECT {'start': time_bucket(INTERVAL 60 MINUTE, event_time),
        'end': time_bucket(INTERVAL 60 MINUTE, event_time) + INTERVAL 60 MINUTE} AS window,
       device_type, avg(value) AS avg_value, count(*) AS events, count(value) AS "values"
FROM event_store GROUP BY ALL
"""


def tumbling_window_averages(events: DataFrame, size_minutes: int = 60) -> DataFrame:
    """Averages per type over epoch-aligned windows of ``size_minutes``,
    with rows and non-null values per window."""
    if size_minutes <= 0 or (24 * 60) % size_minutes:
        raise ValueError("size_minutes must be a whole number of minutes dividing a day")
    return window_average(events, tumbling_window("event_time", f"{size_minutes} minutes"), counts=True)


SLIDING_WINDOW_AVERAGES_SQL = """
WITH spread AS (
  SELECT device_type, value, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(k) AS s
  FROM (SELECT *, unnest(range(10)) AS k FROM event_store))
SELECT {'start': s, 'end': s + INTERVAL 10 MINUTE} AS window, device_type,
       avg(value) AS avg_value, count(*) AS events
FROM spread GROUP BY ALL
"""


def sliding_window_averages(events: DataFrame, length_minutes: int = 10, slide_minutes: int = 1) -> DataFrame:
    """Moving averages per type over windows of ``length_minutes`` starting
    every ``slide_minutes``, with rows per window."""
    if slide_minutes <= 0 or length_minutes % slide_minutes:
        raise ValueError("slide_minutes must divide length_minutes")
    return sliding_average(events, f"{length_minutes} minutes", f"{slide_minutes} minutes")


MINUTE_SERIES_GAPS_SQL = """
WITH s AS (SELECT DISTINCT device_type, "window"."start" AS st FROM minute_averages WHERE device_type IS NOT NULL),
l AS (SELECT device_type, st, lag(st) OVER (PARTITION BY device_type ORDER BY st) AS prev FROM s)
SELECT device_type, prev + INTERVAL 1 MINUTE AS gap_start, st AS gap_end,
       CAST(floor(epoch(st - (prev + INTERVAL 1 MINUTE)) / 60) AS BIGINT) AS missing_minutes
FROM l WHERE prev IS NOT NULL AND st > prev + INTERVAL 1 MINUTE
"""


def minute_series_gaps(averages: DataFrame) -> DataFrame:
    """Missing minutes in each type's stored series: one row per pair of
    consecutive window starts more than a minute apart."""
    starts = (
        averages.where(F.col("device_type").isNotNull())
        .select("device_type", F.col("window.start").alias("start"))
        .distinct()
    )
    paired = with_previous_time(starts, ["device_type"], "start", prev="prev_start", bucket_seconds=86400)
    gap_start = F.col("prev_start") + F.expr("INTERVAL 1 MINUTE")
    gaps = paired.where(F.col("prev_start").isNotNull() & (F.col("start") > gap_start))
    return gaps.select(
        "device_type",
        gap_start.alias("gap_start"),
        F.col("start").alias("gap_end"),
        F.floor(seconds_between(F.col("start"), gap_start) / 60).cast("long").alias("missing_minutes"),
    )


HOURLY_ROLLUP_OF_MINUTE_AVERAGES_SQL = """
SELECT date_trunc('hour', "window"."start") AS hour_start, device_type,
       count(DISTINCT "window"."start") AS windows, avg(avg_value) AS mean_of_averages,
       min(avg_value) AS min_average, max(avg_value) AS max_average
FROM (SELECT DISTINCT * FROM minute_averages) GROUP BY ALL
"""


def hourly_rollup_of_minute_averages(averages: DataFrame) -> DataFrame:
    """Hourly view of stored minute averages per type (exact repeats once):
    windows, unweighted mean, least and greatest of the averages."""
    rows = averages.dropDuplicates()
    return rows.groupBy(F.date_trunc("hour", "window.start").alias("hour_start"), "device_type").agg(
        F.count_distinct("window.start").alias("windows"),
        F.avg("avg_value").alias("mean_of_averages"),
        F.min("avg_value").alias("min_average"),
        F.max("avg_value").alias("max_average"),
    )


def reconcile_minute_averages(averages: DataFrame, events: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored minute averages against averages recomputed from the events.

    Stored repeats count once; a key with two different stored averages has
    a null stored average. Keys match on window start and type, null types
    matching each other. ``status`` is ``missing_stored``,
    ``missing_recomputed``, ``equal`` (both null, or within ``rel_tol``) or
    ``different``.
    """
    stored = (
        averages.select(F.col("window.start").alias("window_start"), "device_type", "avg_value")
        .dropDuplicates()
        .groupBy("window_start", "device_type")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("avg_value").alias("_v"))
        .select("window_start", "device_type", F.when(F.col("_n") == 1, F.col("_v")).alias("stored_avg"))
    )
    recomputed = minute_averages_batch(events).select(
        F.col("window.start").alias("window_start"), "device_type", F.col("avg_value").alias("recomputed_avg")
    )
    s = stored.alias("s")
    r = recomputed.alias("r")
    cond = (F.col("s.window_start") == F.col("r.window_start")) & F.col("s.device_type").eqNullSafe(
        F.col("r.device_type")
    )
    joined = s.join(r, cond, "full_outer").select(
        F.coalesce("s.window_start", "r.window_start").alias("window_start"),
        F.when(F.col("s.window_start").isNotNull(), F.col("s.device_type"))
        .otherwise(F.col("r.device_type"))
        .alias("device_type"),
        F.col("s.stored_avg").alias("stored_avg"),
        F.col("r.recomputed_avg").alias("recomputed_avg"),
        F.col("s.window_start").isNotNull().alias("_in_s"),
        F.col("r.window_start").isNotNull().alias("_in_r"),
    )
    a, b = F.col("stored_avg"), F.col("recomputed_avg")
    finite = lambda x: F.abs(x) < float("inf")  # NaN is larger than infinity
    close = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull() & ((a == b) | (finite(a) & finite(b) & (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))))
    )
    status = (
        F.when(~F.col("_in_s"), F.lit("missing_stored"))
        .when(~F.col("_in_r"), F.lit("missing_recomputed"))
        .when(close, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return joined.select("window_start", "device_type", "stored_avg", "recomputed_avg", status.alias("status"))


def repair_minute_averages(averages: DataFrame, events: DataFrame) -> DataFrame:
    """The stored averages after correction from the events.

    A minute of a type that has events gets its recomputed average, even a null
    one. Others keep the stored average, or null if several stored rows differ.
    """
    keys = [F.col("window.start").alias("start"), F.col("window.end").alias("end"), "device_type"]
    stored = averages.select(*keys, F.col("avg_value").alias("old"), F.lit(None).cast("double").alias("new"), F.lit(False).alias("recomputed"))
    fresh = minute_averages_batch(events).select(*keys, F.lit(None).cast("double").alias("old"), F.col("avg_value").alias("new"), F.lit(True).alias("recomputed"))
    merged = stored.unionByName(fresh).groupBy("start", "end", "device_type").agg(
        F.bool_or("recomputed").alias("recomputed"),
        F.max("new").alias("new"),
        F.min("old").alias("least"),
        F.max("old").alias("greatest"),
        F.count_if(F.col("old").isNull()).alias("nulls"),
    )
    alike = (F.col("nulls") == 0) & (F.col("least") == F.col("greatest"))
    value = F.when(F.col("recomputed"), F.col("new")).when(alike, F.col("least"))
    return merged.select(F.struct("start", "end").alias("window"), "device_type", value.alias("avg_value"))


def inspect_minute_averages(averages: DataFrame, preview: int = 20, show: bool = True) -> DataFrame:
    """Describe a stored averages table: print its schema and ``preview``
    arbitrary rows untruncated, and return its columns as rows."""
    if show:
        averages.printSchema()
        preview_rows(averages, preview).show(preview, truncate=False)
    return dataset_schema(averages)
