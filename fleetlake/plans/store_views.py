"""Analytics and data-quality views over the clean event store.

Every view is one or two partial aggregations keyed by small dimensions
(type, day, device); nothing ranks or orders raw rows of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fleetlake.functions.text import canonical_type
from fleetlake.functions.timeparse import seconds_between
from fleetlake.operators.grouping import share_within, top_k
from fleetlake.schema import CLEAN_EVENT_COLUMNS

DAILY_VALUE_SUMMARY_SQL = """
SELECT device_type, CAST(event_time AS DATE) AS event_date,
       count(*) AS events, count(value) AS "values",
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM event_store GROUP BY ALL
"""


def daily_value_summary(events: DataFrame) -> DataFrame:
    """Per (type, UTC day), null type included: rows, non-null values, and
    mean, minimum and maximum value. NaN makes the mean NaN and, sorting
    above every number, is the maximum."""
    return events.groupBy("device_type", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


DEVICE_DAILY_ACTIVITY_SQL = """
SELECT device_id, CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT event_id) AS distinct_events, avg(event_duration) AS mean_duration
FROM event_store WHERE device_id IS NOT NULL GROUP BY ALL
"""


def device_daily_activity(events: DataFrame) -> DataFrame:
    """Per (device, UTC day): readings, distinct non-null ids, mean duration."""
    return (
        events.where(F.col("device_id").isNotNull())
        .groupBy("device_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.avg("event_duration").alias("mean_duration"),
        )
    )


TOP_DEVICES_BY_VOLUME_SQL = """
SELECT * FROM (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY events DESC, device_id) AS INT) AS rank,
         device_id, events
  FROM (SELECT CAST(event_time AS DATE) AS event_date, device_id, count(*) AS events
        FROM event_store WHERE device_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""


def top_devices_by_volume(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest devices of each UTC day by readings, ties broken by
    device id in byte order, with their rank."""
    counts = (
        events.where(F.col("device_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"), "device_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    ranked = top_k(counts, ["event_date"], [F.desc("events"), F.asc("device_id")], k, "device_id")
    return ranked.select("event_date", F.col("rank").cast("int"), "device_id", "events")


DEVICE_TYPE_DAILY_MIX_SQL = """
SELECT event_date, device_type, events, events / sum(events) OVER (PARTITION BY event_date) AS share
FROM (SELECT CAST(event_time AS DATE) AS event_date, device_type, count(*) AS events
      FROM event_store GROUP BY ALL)
"""


def device_type_daily_mix(events: DataFrame) -> DataFrame:
    """Per UTC day and type (null its own row): rows and share of the day."""
    counts = events.groupBy(F.to_date("event_time").alias("event_date"), "device_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return share_within(counts, ["event_date"], "events")


VALUE_HISTOGRAM_SQL = """
SELECT device_type, floor(value / 5.0) * 5.0 AS bin_start, count(*) AS events
FROM event_store WHERE value IS NOT NULL AND NOT CAST(value AS VARCHAR) ILIKE '%nan%' GROUP BY ALL
"""


def value_histogram(events: DataFrame, width: float = 5.0) -> DataFrame:
    """Rows per (type, fixed-width value bin); null and NaN values skipped."""
    v = F.col("value")
    bins = v / F.lit(width)
    # From 2 ** 52 on every double is whole, and may be too large for a long.
    whole = F.when(F.abs(bins) < 2.0**52, F.floor(bins).cast("double")).otherwise(bins)
    return (
        events.where(v.isNotNull() & ~F.isnan(v))
        .groupBy("device_type", (whole * F.lit(width)).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


APPROX_DISTINCT_DEVICES_PER_DAY_SQL = """
SELECT device_type, CAST(event_time AS DATE) AS event_date,
       count(DISTINCT device_id) AS devices, count(*) AS events
FROM event_store GROUP BY ALL
"""


def approx_distinct_devices_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (type, UTC day): estimated distinct devices (HyperLogLog++,
    relative standard deviation ``rsd``, exact for small counts) and rows."""
    return events.groupBy("device_type", F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("device_id", rsd).alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_duration_quantiles_by_type(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type over all history: rows with a positive, non-NaN duration and
    approximate quartiles and 99th percentile of duration."""
    d = F.col("event_duration")
    q = events.where((d > 0) & ~F.isnan(d)).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(d, [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "device_type", "events",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


STORE_FRESHNESS_SQL = """
SELECT device_type, max(event_time) AS latest_event_time,
       (epoch_us((SELECT max(event_time) FROM event_store)) - epoch_us(max(event_time))) / 1e6 AS lag_seconds,
       count(*) AS rows
FROM event_store GROUP BY ALL
"""


def store_freshness(events: DataFrame) -> DataFrame:
    """Per type (null its own row): latest event time, its lag behind the
    newest event of the table in seconds, and rows."""
    per_type = events.groupBy("device_type").agg(
        F.max("event_time").alias("latest_event_time"), F.count(F.lit(1)).alias("rows")
    )
    newest = events.select(F.max("event_time")).scalar()
    return per_type.select(
        "device_type", "latest_event_time",
        seconds_between(newest, F.col("latest_event_time")).alias("lag_seconds"),
        "rows",
    )


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT CAST(event_time AS DATE) AS event_date, '{c}' AS column_name, count(*) AS rows,
           count(*) - count({c}) AS nulls, {nans} AS nans FROM event_store GROUP BY 1"""
    for c, nans in [
        ("event_id", "0"), ("device_id", "0"), ("device_type", "0"), ("event_timestamp", "0"),
        ("event_duration", "count_if(CAST(event_duration AS VARCHAR) ILIKE '%nan%')"), ("value", "count_if(CAST(value AS VARCHAR) ILIKE '%nan%')"),
        ("event_time", "0"),
    ]
)


def column_null_profile(events: DataFrame) -> DataFrame:
    """Per UTC day and column of the store: rows, nulls, and NaNs (doubles
    only, 0 for other types)."""
    fields = [f for f in events.schema.fields if f.name in CLEAN_EVENT_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{f.name}"))
    daily = events.groupBy(F.to_date("event_time").alias("event_date")).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n_{f.name}").alias("nulls"),
                    F.col(f"x_{f.name}").alias("nans"),
                )
                for f in fields
            ]
        )
    )
    return daily.select("event_date", "rows", stacked.alias("c")).select(
        "event_date", "c.column_name", "rows", "c.nulls", "c.nans"
    )


DEVICE_TYPE_VARIANTS_SQL = """
WITH sp AS (
  SELECT device_type AS spelling, count(*) AS rows,
         lower(regexp_replace(device_type, '^[ \t]+|[ \t]+$', '', 'g')) AS canonical
  FROM event_store WHERE device_type IS NOT NULL GROUP BY device_type)
SELECT canonical, spelling, rows FROM sp
WHERE canonical IN (SELECT canonical FROM sp GROUP BY canonical HAVING count(*) >= 2)
"""


def device_type_variants(events: DataFrame) -> DataFrame:
    """Type spellings that differ only by case or surrounding spaces and
    tabs: one row per (canonical form, spelling) of canonical forms that
    have two or more spellings, with rows of that exact spelling."""
    spellings = (
        events.where(F.col("device_type").isNotNull())
        .groupBy(F.col("device_type").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_type("spelling"))
    )
    several = spellings.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return spellings.join(several, "canonical").select("canonical", "spelling", "rows")


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, sum(c) AS occurrences, count(*) AS versions, count(*) > 1 AS reused
FROM (SELECT event_id, device_id, device_type, event_timestamp, event_duration, value, event_time, count(*) AS c
      FROM event_store WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY event_id HAVING sum(c) >= 2
"""


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Non-null ids found in two or more rows: rows, distinct full rows
    (nulls equal nulls) and whether the id was reused for other content.

    Identical copies collapse in the first (map-side combined) aggregation,
    so a heavily repeated row costs one partial count per task.
    """
    cols = [c for c in CLEAN_EVENT_COLUMNS if c in events.columns]
    versions = events.where(F.col("event_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_id = versions.groupBy("event_id").agg(
        F.sum("_c").alias("occurrences"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("occurrences") >= 2).withColumn("reused", F.col("versions") > 1)


def drop_repeated_rows(events: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls equal nulls and NaN equals NaN."""
    return events.dropDuplicates()


def compare_schemas(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per column name of either table (exact case): its type in
    each, in lower-case simple form (null where absent), and whether they
    match."""
    spark = current.sparkSession
    cur = {f.name: f.dataType.simpleString().lower() for f in current.schema.fields}
    old = {f.name: f.dataType.simpleString().lower() for f in legacy.schema.fields}
    names = list(cur) + [n for n in old if n not in cur]
    rows = [(n, cur.get(n), old.get(n), cur.get(n) is not None and cur.get(n) == old.get(n)) for n in names]
    return spark.createDataFrame(rows, "column_name string, current_type string, legacy_type string, matches boolean")
