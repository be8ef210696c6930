"""Everything on one bucket: ingest, report and a look at what was stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.plans.minutes import inspect_minute_averages
from fleetlake.plans.report import run_daily_report
from fleetlake.sources.event_store import read_store
from fleetlake.sources.object_store import connector_needed
from fleetlake.streaming.ingest import IngestPaths, await_all, start_ingest

REPORT_FOLDER = "analytics/p95_event_duration"


def run_on_bucket(messages: DataFrame, bucket: str, min_events: int = 500, state_partitions: int | None = None) -> DataFrame:
    """Stream what the topic holds now into ``bucket``, build the daily report from
    the events stored there, and read every dataset back.

    Outputs, report and checkpoints are folders of the bucket, so a later run goes
    on where this one ended. Prints the report and 20 of the stored averages.
    Returns ``dataset`` (its folder), ``rows`` and ``column_names`` of each.
    """
    spark, bucket = messages.sparkSession, bucket.rstrip("/")
    paths = IngestPaths.under(bucket)
    with connector_needed(bucket):
        await_all(start_ingest(messages, paths, trigger=None, state_partitions=state_partitions))
        report = run_daily_report(spark, paths.events, f"{bucket}/{REPORT_FOLDER}", min_events=min_events)
        averages = spark.read.parquet(paths.averages)
        inspect_minute_averages(averages)
        stored = {paths.events: read_store(spark, paths.events), paths.averages: averages, f"{bucket}/{REPORT_FOLDER}": report}
    described = [
        table.agg(
            F.lit(path.removeprefix(f"{bucket}/")).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(",".join(table.columns)).alias("column_names"),
        )
        for path, table in stored.items()
    ]
    return reduce(DataFrame.unionByName, described)
