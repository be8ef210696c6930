"""Daily outlier-trimmed duration percentiles (the daily p95 report) and its
variants and companions.

The report keeps rows with a positive (or NaN) duration and a usable time,
groups them by (device type, UTC day), computes the mean, sample deviation
and exact distinct id count per group, drops groups below the volume gate,
removes rows beyond ``sigmas`` deviations of their group mean, and reports
the 95th percentile of what remains, sorted by day then type.

Plan shape: the statistics are one partial aggregation over the events, without
ids; groups with too few rows go before they are stored and measured; they are
broadcast to the events (never shuffling the events by a hot type). The
percentile sketch is a second partial aggregation. A third one goes over distinct
ids, once for both the volume and the ids that are left after trimming.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import canonical_type
from fleetlake.operators.cleaning import ensure_event_time, filter_positive_duration
from fleetlake.operators.joins import join_small, sized_for_broadcast
from fleetlake.operators.ranking import DEFAULT_ACCURACY, approx_percentiles, nearest_rank
from fleetlake.operators.repeated_trimming import trim_repeatedly
from fleetlake.operators.trimming import group_stats, retained, z_score
from fleetlake.schema import REPORT_COLUMNS
from fleetlake.session import cut_lineage, use_utc
from fleetlake.sources.event_store import read_store
from fleetlake.sources.files import write_single_csv

DAY_KEYS = ["device_type", "event_date"]

DAILY_DURATION_STATS_SQL = """
SELECT device_type, CAST(event_time AS DATE) AS event_date,
       avg(event_duration) AS mean_duration, stddev_samp(event_duration) AS std_duration,
       count(DISTINCT event_id) AS events_per_day, count(*) AS rows
FROM event_store WHERE event_duration > 0 GROUP BY ALL
"""

def _nearest_rank_report_sql(period: str, period_name: str, volume_name: str) -> str:
    """Nearest-rank p95 of the retained rows of each reported (type,
    period) group, for a period expression over ``event_time``."""
    return f"""
WITH rows AS (
  SELECT event_id, device_type, {period} AS event_date, event_duration AS d
  FROM event_store WHERE event_duration > 0 AND device_type IS NOT NULL),
stats AS (
  SELECT device_type, event_date, avg(d) AS m, stddev_samp(d) AS s, count(*) AS n,
         min(d) AS lo, max(d) AS hi, bool_or(CAST(d AS VARCHAR) ILIKE '%nan%') AS has_nan,
         count(DISTINCT event_id) AS volume
  FROM rows GROUP BY ALL HAVING count(DISTINCT event_id) >= 500),
kept AS (
  SELECT r.*, st.volume FROM rows r JOIN stats st USING (device_type, event_date)
  WHERE st.has_nan OR (st.n >= 2 AND st.lo = st.hi) OR (st.s IS NOT NULL AND abs(r.d - st.m) <= 3 * st.s)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_type, event_date ORDER BY d) AS rk,
         count(*) OVER (PARTITION BY device_type, event_date) AS cnt FROM kept)
SELECT event_date AS {period_name}, device_type,
       max(CASE WHEN rk = CAST(ceil(0.95 * cnt) AS BIGINT) THEN d END) AS p95_event_duration,
       max(volume) AS {volume_name}, count(DISTINCT event_id) AS events_after_filter
FROM ranked GROUP BY ALL
"""


EXACT_DAILY_P95_SQL = _nearest_rank_report_sql("CAST(event_time AS DATE)", "event_date", "events_per_day")
WEEKLY_P95_REPORT_SQL = _nearest_rank_report_sql(
    "CAST(date_trunc('week', event_time) AS DATE)", "week_start", "events_per_week"
)

def report_input(events: DataFrame, period: str = "day") -> DataFrame:
    """Rows the report may use, with their period column.

    Derives ``event_time`` when the table lacks it, keeps positive (or NaN)
    durations and a usable time, and adds ``event_date`` (UTC day) or
    ``week_start`` (the Monday of the ISO week).
    """
    rows = filter_positive_duration(ensure_event_time(events)).where(F.col("event_time").isNotNull())
    if period == "day":
        return rows.withColumn("event_date", F.to_date("event_time"))
    if period == "week":
        return rows.withColumn("week_start", F.to_date(F.date_trunc("week", "event_time")))
    raise ValueError(f"unknown period {period!r}")


def daily_duration_stats(events: DataFrame) -> DataFrame:
    """Per (device type, UTC day), null type included: mean and sample
    deviation of duration, exact distinct non-null ids, and rows."""
    stats = group_stats(report_input(events), DAY_KEYS)
    return stats.select(*DAY_KEYS, "mean_duration", "std_duration", "events_per_day", "rows")


_STATS_CTE = """
WITH rows AS (
  SELECT event_id, device_id, device_type, CAST(event_time AS DATE) AS event_date, event_duration
  FROM event_store WHERE event_duration > 0),
stats AS (
  SELECT device_type, event_date, avg(event_duration) AS m, stddev_samp(event_duration) AS s, count(*) AS n,
         min(event_duration) AS lo, max(event_duration) AS hi, bool_or(CAST(event_duration AS VARCHAR) ILIKE '%nan%') AS has_nan,
         count(DISTINCT event_id) AS events_per_day
  FROM rows GROUP BY ALL)
"""

_RETAINED = "(st.has_nan OR (st.n >= 2 AND st.lo = st.hi) OR (st.s IS NOT NULL AND abs(r.event_duration - st.m) <= 3 * st.s))"

SIGMA_TRIMMED_EVENTS_SQL = _STATS_CTE + f"""
SELECT r.event_id, r.device_type, r.event_date, r.event_duration, st.m AS mean_duration, st.s AS std_duration
FROM rows r JOIN stats st USING (device_type, event_date)
WHERE {_RETAINED}
"""

SIGMA_OUTLIER_EVENTS_SQL = _STATS_CTE + f"""
SELECT r.event_id, r.device_id, r.device_type, r.event_date, r.event_duration,
       CASE WHEN st.s <> 0 THEN (r.event_duration - st.m) / st.s END AS z_score
FROM rows r JOIN stats st USING (device_type, event_date)
WHERE st.s IS NOT NULL AND NOT {_RETAINED}
"""

DURATION_ZSCORES_SQL = _STATS_CTE + """
SELECT r.event_id, r.device_type, r.event_date, r.event_duration,
       CASE WHEN st.s <> 0 THEN (r.event_duration - st.m) / st.s END AS z_score
FROM rows r JOIN stats st ON r.device_type IS NOT DISTINCT FROM st.device_type AND r.event_date = st.event_date
"""

REPORT_EXCLUSIONS_SQL = _STATS_CTE + f"""
, reported AS (
  SELECT DISTINCT r.device_type, r.event_date FROM rows r JOIN stats st USING (device_type, event_date)
  WHERE st.events_per_day >= 500 AND {_RETAINED})
SELECT st.device_type, st.event_date, st.events_per_day,
       CASE WHEN st.device_type IS NULL THEN 'null_type'
            WHEN st.events_per_day < 500 THEN 'below_volume' ELSE 'nothing_retained' END AS reason
FROM stats st
WHERE NOT EXISTS (SELECT 1 FROM reported p WHERE p.device_type = st.device_type AND p.event_date = st.event_date)
"""


def _trimmed(
    rows: DataFrame,
    keys: list[str],
    sigmas: float,
    min_events: int | None,
    volume_name: str,
) -> tuple[DataFrame, DataFrame, bool]:
    """(stored gated statistics, retained rows with statistics attached,
    whether one row per group fits a broadcast)."""
    stats = group_stats(rows, keys, volume_name=volume_name)
    if min_events is not None:
        stats = stats.where(F.col(volume_name) >= min_events)
    stored, fits = sized_for_broadcast(stats)
    kept = join_small(rows, stored, keys, sized=fits).where(retained("event_duration", sigmas))
    return stored, kept, fits


def trimmed_percentile_report(
    rows: DataFrame,
    keys: list[str],
    p: float = 0.95,
    sigmas: float = 3.0,
    min_events: int = 500,
    volume_name: str = "events_per_day",
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per group with ``volume_name >= min_events`` and a retained
    row: the group keys, ``p95_event_duration`` (approximate with rank
    error at most n/accuracy, or exact nearest rank), the volume, and
    ``events_after_filter``, the distinct non-null ids among retained rows.
    """
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    # A group has at least as many rows as ids, so most small ones go here.
    stats = group_stats(rows, keys, id_col=None).where(F.col("rows") >= min_events)
    stored, fits = sized_for_broadcast(stats)
    marked = join_small(rows, stored, keys, sized=fits).withColumn("kept", retained("event_duration", sigmas))
    kept = marked.where("kept")
    if exact:
        pct = nearest_rank(kept, keys, "event_duration", [p], groups_fit_broadcast=fits).select(
            *keys, F.col("value").alias("p95_event_duration")
        )
    else:
        pct = kept.groupBy(*keys).agg(
            approx_percentiles(F.col("event_duration"), [p], accuracy)[0].alias("p95_event_duration")
        )
    ids = marked.groupBy(*keys, "event_id").agg(F.bool_or("kept").alias("kept"))
    volumes = ids.groupBy(*keys).agg(
        F.count("event_id").alias(volume_name),
        F.count_if(F.col("kept") & F.col("event_id").isNotNull()).alias("events_after_filter"),
    )
    return volumes.where(F.col(volume_name) >= min_events).join(pct, keys).select(
        *keys, volume_name, "p95_event_duration", "events_after_filter"
    )


def _day_report(rows: DataFrame, **kw) -> DataFrame:
    return trimmed_percentile_report(rows, DAY_KEYS, **kw).select(*REPORT_COLUMNS)


def daily_p95_report(
    events: DataFrame,
    p: float = 0.95,
    sigmas: float = 3.0,
    min_events: int = 500,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """The daily trimmed p95 report over a clean-event table (or the older
    layout without ``event_time``), unsorted; ``sort_report`` orders it."""
    return _day_report(report_input(events), p=p, sigmas=sigmas, min_events=min_events, accuracy=accuracy)


def daily_p95_report_canonical_types(
    events: DataFrame, p: float = 0.95, sigmas: float = 3.0, min_events: int = 500
) -> DataFrame:
    """The daily report after folding type spellings that differ only by
    case or surrounding white space into one type, so that a type's day is
    not split into small groups that miss the volume gate."""
    folded = events.withColumn("device_type", canonical_type())
    return daily_p95_report(folded, p=p, sigmas=sigmas, min_events=min_events)


def exact_daily_p95(events: DataFrame, p: float = 0.95, sigmas: float = 3.0, min_events: int = 500) -> DataFrame:
    """The daily report with the exact nearest-rank percentile."""
    return _day_report(report_input(events), p=p, sigmas=sigmas, min_events=min_events, exact=True)


def sort_report(report: DataFrame, period: str = "event_date", key: str = "device_type") -> DataFrame:
    """Total ascending order by period, then key."""
    return report.orderBy(period, key)


def daily_trimmed_percentiles(
    events: DataFrame,
    probs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
    sigmas: float = 3.0,
    min_events: int = 500,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Several approximate percentiles of trimmed duration per reported
    (type, day): one row per group and probability."""
    rows = report_input(events).where(F.col("device_type").isNotNull())
    _, kept, _ = _trimmed(rows, DAY_KEYS, sigmas, min_events, "events_per_day")
    probs = list(probs)
    pct = kept.groupBy(*DAY_KEYS).agg(approx_percentiles(F.col("event_duration"), probs, accuracy).alias("q"))
    return pct.select(
        "event_date",
        "device_type",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in probs]).alias("p"), F.col("q").alias("duration"))),
    )


def device_daily_p95(events: DataFrame, p: float = 0.95, sigmas: float = 3.0, min_events: int = 500) -> DataFrame:
    """The trimmed daily p95 per device instead of per type.

    Groups are many here, so the statistics are broadcast only while their
    measured size allows; past that the join is a shuffle join.
    """
    rows = report_input(events)
    out = trimmed_percentile_report(rows, ["device_id", "event_date"], p=p, sigmas=sigmas, min_events=min_events)
    return out.select("event_date", "device_id", "p95_event_duration", "events_per_day", "events_after_filter")


def weekly_p95_report(events: DataFrame, p: float = 0.95, sigmas: float = 3.0, min_events: int = 500) -> DataFrame:
    """The trimmed p95 per device type and ISO week (Monday to Sunday, UTC)."""
    rows = report_input(events, period="week")
    out = trimmed_percentile_report(
        rows, ["device_type", "week_start"], p=p, sigmas=sigmas, min_events=min_events, volume_name="events_per_week"
    )
    return out.select("week_start", "device_type", "p95_event_duration", "events_per_week", "events_after_filter")


def daily_p95_report_for_dates(
    events: DataFrame,
    first_date: dt.date | str,
    last_date: dt.date | str,
    p: float = 0.95,
    sigmas: float = 3.0,
    min_events: int = 500,
) -> DataFrame:
    """The daily report for UTC days ``first_date`` to ``last_date`` only.

    Statistics are per day, so other days never affect these rows. The range
    is applied before anything else: on a store partitioned by
    ``event_date`` it prunes to the chosen folders, and on an unpartitioned
    store it becomes an ``event_time`` range pushed into the Parquet scan.
    """
    first = dt.date.fromisoformat(str(first_date))
    last = dt.date.fromisoformat(str(last_date))
    if "event_date" in events.columns:
        events = events.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    elif "event_time" in events.columns:
        start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
        stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        events = events.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(stop)))
    rows = report_input(events.drop("event_date") if "event_date" in events.columns else events)
    rows = rows.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    return _day_report(rows, p=p, sigmas=sigmas, min_events=min_events)


def sigma_trimmed_events(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Every row that survives the sigma rule (repeats kept), with its
    group's mean and deviation; null types are dropped."""
    rows = report_input(events).where(F.col("device_type").isNotNull())
    _, kept, _ = _trimmed(rows, DAY_KEYS, sigmas, None, "events_per_day")
    return kept.select("event_id", "device_type", "event_date", "event_duration", "mean_duration", "std_duration")


def sigma_outlier_events(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows the sigma rule removes, from groups with a deviation, with their
    z-score; null types are dropped."""
    rows = report_input(events).where(F.col("device_type").isNotNull())
    stats = group_stats(rows, DAY_KEYS).where(F.col("std_duration").isNotNull())
    joined = join_small(rows, stats, DAY_KEYS)
    return joined.where(~retained("event_duration", sigmas)).select(
        "event_id", "device_id", "device_type", "event_date", "event_duration",
        z_score("event_duration").alias("z_score"),
    )


def duration_zscores(events: DataFrame) -> DataFrame:
    """Every row with a positive duration scored against its (type, day)
    statistics; null types form their own group."""
    rows = report_input(events)
    stats = group_stats(rows, DAY_KEYS)
    joined = join_small(rows, stats, DAY_KEYS, null_safe=True)
    return joined.select(
        "event_id", "device_type", "event_date", "event_duration", z_score("event_duration").alias("z_score")
    )


def report_exclusions(events: DataFrame, sigmas: float = 3.0, min_events: int = 500) -> DataFrame:
    """(type, day) groups the daily report leaves out, with the reason:
    ``null_type``, ``below_volume`` or ``nothing_retained``."""
    rows = report_input(events)
    stats = cut_lineage(group_stats(rows, DAY_KEYS))
    gated = stats.where(F.col("device_type").isNotNull() & (F.col("events_per_day") >= min_events))
    fits = gated.count() <= 2_000_000
    kept = join_small(rows.where(F.col("device_type").isNotNull()), gated, DAY_KEYS, sized=fits)
    reported = kept.where(retained("event_duration", sigmas)).select(*DAY_KEYS).distinct()
    reason = (
        F.when(F.col("device_type").isNull(), F.lit("null_type"))
        .when(F.col("events_per_day") < min_events, F.lit("below_volume"))
        .otherwise(F.lit("nothing_retained"))
    )
    return stats.join(reported, DAY_KEYS, "left_anti").select(
        "device_type", "event_date", "events_per_day", reason.alias("reason")
    )


def iterative_sigma_trim(
    events: DataFrame, sigmas: float = 3.0, min_events: int = 500, p: float = 0.95
) -> DataFrame:
    """Trim each (type, day) group repeatedly until a round removes nothing.

    Only groups with ``min_events`` distinct ids are trimmed. Per group: the
    rounds that removed rows, the rows left and their nearest-rank percentile.
    """
    rows = report_input(events).where(F.col("device_type").isNotNull())
    gated = group_stats(rows, DAY_KEYS).where(F.col("events_per_day") >= min_events)
    trimmed = trim_repeatedly(rows, gated, DAY_KEYS, sigmas=sigmas, p=p)
    return trimmed.select(
        "event_date", "device_type", "rounds", "remaining", F.col("percentile").alias("p95_event_duration")
    )


def write_report(report: DataFrame, path: str, sort_by: tuple[str, str] = ("event_date", "device_type")) -> DataFrame:
    """Write the report sorted as one CSV file with a header, replacing the
    previous report, and return the written file read back."""
    return write_single_csv(report, path, list(sort_by))


def run_daily_report(
    spark: SparkSession,
    events_path: str,
    report_path: str,
    min_events: int = 500,
    p: float = 0.95,
    sigmas: float = 3.0,
    preview: int = 50,
) -> DataFrame:
    """The daily report job: read stored events, build the report, write it
    as one CSV, then print its schema and the first ``preview`` sorted rows
    of the written file."""
    use_utc(spark)
    report = daily_p95_report(read_store(spark, events_path), p=p, sigmas=sigmas, min_events=min_events)
    written = write_report(report, report_path)
    written.printSchema()
    written.show(preview, truncate=False)
    return written
