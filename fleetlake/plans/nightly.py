"""The daily report kept current while the event store grows.

A run looks up which parts the store got since the run before, recomputes only
the event days that occur in them, and takes over all other rows. Report, list
of revisions and the place reached in the store change together, so a run that
is stopped has no effect and one that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.plans.report import exact_daily_p95, write_report
from fleetlake.session import cut_lineage, use_utc
from fleetlake.sources.event_store import read_parts
from fleetlake.sources.part_log import PartLog

KEYS = ["event_date", "device_type"]
REPORT_SCHEMA = "event_date date, device_type string, p95_event_duration double, events_per_day long, events_after_filter long"
REVISION_SCHEMA = f"run_date date, revision int, {REPORT_SCHEMA}"
PLACE_SCHEMA = "run_date date, snapshot int, added array<string>"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def changed_days(spark: SparkSession, store: str, parts: list[str]) -> list[dt.date]:
    """The event days that occur in ``parts``; only folder names are read."""
    return [row[0] for row in read_parts(spark, store, parts).select("event_date").distinct().collect()] if parts else []


def days_report(spark: SparkSession, store: str, parts: list[str], days: list[dt.date], min_events: int) -> DataFrame:
    """The report of ``days`` alone, with exact percentiles."""
    events = read_parts(spark, store, parts).where(F.col("event_date").isin(days)).drop("event_date")
    return exact_daily_p95(events, min_events=min_events).select(*_columns(REPORT_SCHEMA))


def update_report(spark: SparkSession, store: str, folder: str, run_date: dt.date, min_events: int = 500) -> DataFrame:
    """Bring the report below ``folder`` up to date with the event store.

    The whole report is written as one sorted CSV file to ``folder/csv``. Rows
    that are new, or differ from the run before, are added to the revisions (see
    ``read_revisions``). Does nothing for a ``run_date`` that is done. Returns
    the written report.
    """
    use_utc(spark)
    log, store_log = PartLog(spark, folder), PartLog(spark, store)
    version, _ = log.current()
    before = f"{folder}/{version.parts[0]}" if version.parts else None
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{before}/{name}") if before else spark.createDataFrame([], schema)
    report, revisions = read("report", REPORT_SCHEMA), read("revisions", REVISION_SCHEMA)
    place = read("place", PLACE_SCHEMA).first()
    if place is None or place["run_date"] < run_date:
        snapshot, added = store_log.current()
        new = store_log.added_since(place["snapshot"], place["added"]) if place else [*snapshot.parts, *added]
        days = changed_days(spark, store, new)
        if days:
            fresh = cut_lineage(days_report(spark, store, [*snapshot.parts, *added], days, min_events))
            changed = fresh.subtract(report).withColumn("run_date", F.lit(run_date)).withColumn("revision", F.lit(None).cast("int"))
            in_order = Window.partitionBy(*KEYS).orderBy("run_date")
            revisions = revisions.unionByName(changed).withColumn("revision", F.row_number().over(in_order))
            report = report.where(~F.col("event_date").isin(days)).unionByName(fresh)
        name = f"run-{run_date.isoformat()}-{uuid.uuid4().hex[:8]}"
        report.coalesce(1).write.parquet(f"{folder}/{name}/report")
        revisions.select(*_columns(REVISION_SCHEMA)).coalesce(1).write.parquet(f"{folder}/{name}/revisions")
        spark.createDataFrame([(run_date, snapshot.number, added)], PLACE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}/place")
        log.replace(version, [name], [])
        report = spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/{name}/report")
    return write_report(report, f"{folder}/csv")


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each run changed: ``run_date``, ``revision`` (from 1 for each day and
    type) and the report's columns. The highest revision is the current row."""
    version, _ = PartLog(spark, folder).current()
    if not version.parts:
        return spark.createDataFrame([], REVISION_SCHEMA)
    return spark.read.schema(REVISION_SCHEMA).parquet(f"{folder}/{version.parts[0]}/revisions")
