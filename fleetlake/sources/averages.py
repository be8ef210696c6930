"""The stored minute averages: what the ingest stream wrote, and corrections.

The stream appends files to a folder and is never interfered with. A correction
is a complete series of its own below ``_corrections``, with the names of the
stream's files that it covers. It takes effect when its log (see ``part_log``)
names it, so readers see the old series or the new one, never a part of either.
Averages that the stream writes later are read beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.minutes import repair_minute_averages
from fleetlake.sources.part_log import PartLog, Snapshot


def _streamed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("*", F.col("_metadata.file_name").alias("file"))


def _series(streamed: DataFrame, corrections: str, snapshot: Snapshot) -> DataFrame:
    """The series as of ``snapshot``. A minute that the stream wrote after the
    correction replaces the corrected one of the same type."""
    if not snapshot.parts:
        return streamed.drop("file")
    read = streamed.sparkSession.read
    newer = streamed.join(read.parquet(f"{corrections}/{snapshot.parts[0]}/files"), "file", "left_anti").drop("file")
    corrected, written = read.parquet(f"{corrections}/{snapshot.parts[0]}/rows").alias("c"), newer.alias("n")
    same = (F.col("c.window") == F.col("n.window")) & F.col("c.device_type").eqNullSafe(F.col("n.device_type"))
    return corrected.join(written, same, "left_anti").unionByName(newer)


def read_averages(spark: SparkSession, folder: str) -> DataFrame:
    """``window``, ``device_type`` and ``avg_value`` with the latest correction."""
    corrections = f"{folder.rstrip('/')}/_corrections"
    snapshot, _ = PartLog(spark, corrections).current()
    return _series(_streamed(spark, folder), corrections, snapshot)


def correct_averages(folder: str, events: DataFrame) -> DataFrame:
    """Replace the averages stored in ``folder`` by ones corrected from ``events``,
    and return them.

    Raises ``ConcurrentCompactionError`` if another correction was faster; its
    result stands. Earlier corrections stay on disk for those who still read them.
    """
    spark, corrections = events.sparkSession, f"{folder.rstrip('/')}/_corrections"
    log = PartLog(spark, corrections)
    snapshot, _ = log.current()
    streamed, name = _streamed(spark, folder), uuid.uuid4().hex
    repair_minute_averages(_series(streamed, corrections, snapshot), events).write.parquet(f"{corrections}/{name}/rows")
    streamed.select("file").distinct().write.parquet(f"{corrections}/{name}/files")
    log.replace(snapshot, [name], [])
    return read_averages(spark, folder)
