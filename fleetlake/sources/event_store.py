"""One store of clean events that streams and batch jobs share.

Each write, be it a micro-batch, a backfill or a compaction, fills a folder of
its own, ``part=<name>``, split by event date. When its files are complete, the
store's log (see ``part_log``) makes it visible. Readers therefore see whole
parts only, and each row once. A write that is repeated under the same name,
such as a retried micro-batch, adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from fleetlake.schema import CLEAN_EVENT_COLUMNS, CLEAN_EVENT_SCHEMA
from fleetlake.sources.part_log import PartLog

DATED_SCHEMA = StructType([*CLEAN_EVENT_SCHEMA.fields, StructField("event_date", DateType())])


def visible_parts(spark: SparkSession, store: str) -> list[str]:
    """The parts that make up the store now."""
    snapshot, added = PartLog(spark, store.rstrip("/")).current()
    return [*snapshot.parts, *added]


def _holds_other_files(spark: SparkSession, store: str) -> bool:
    try:
        return not {"part", "event_date"} <= set(spark.read.parquet(store).columns)
    except AnalysisException:
        return False


def _write_part(events: DataFrame, store: str, name: str, rows_per_file: int) -> None:
    dated = events.select(*CLEAN_EVENT_COLUMNS, F.to_date("event_time").alias("event_date"))
    writer = dated.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy("event_date").parquet(f"{store}/part={name}")


def read_parts(spark: SparkSession, store: str, parts: list[str]) -> DataFrame:
    """The events of some parts, with ``event_date``."""
    return spark.read.schema(DATED_SCHEMA).option("basePath", store).parquet(*[f"{store}/part={name}" for name in parts])


def add_part(events: DataFrame, store: str, name: str, rows_per_file: int = 0) -> bool:
    """Add ``events`` to the store as the part ``name`` unless it was added
    before; returns whether it wrote.

    Raises ``ValueError`` for a folder of plain Parquet files, which readers of
    the store would no longer see: add their rows to a new store instead.
    """
    spark, store = events.sparkSession, store.rstrip("/")
    log = PartLog(spark, store)
    if log.has(name):
        return False
    if not log.started() and _holds_other_files(spark, store):
        raise ValueError(f"{store} holds files that are not parts of an event store")
    _write_part(events, store, name, rows_per_file)
    log.add(name)
    return True


def merge_parts(spark: SparkSession, store: str, arrange, whole: bool = False, rows_per_file: int = 0) -> bool:
    """Merge the parts added since the last merge into one, or with ``whole`` all
    parts of the store; returns whether there were several.

    ``arrange`` takes their events and deals them to tasks. Writers go on
    meanwhile. Raises ``ConcurrentCompactionError`` if another merge was faster;
    its result stands, and nothing is lost.
    """
    store = store.rstrip("/")
    log = PartLog(spark, store)
    snapshot, added = log.current()
    merged = [*snapshot.parts, *added] if whole else added
    if len(merged) < 2:
        return False
    name = f"merged-{uuid.uuid4().hex[:12]}"
    _write_part(arrange(read_parts(spark, store, merged)), store, name, rows_per_file)
    log.replace(snapshot, [name] if whole else [*snapshot.parts, name], added)
    return True


def read_store(spark: SparkSession, store: str, with_date: bool = False) -> DataFrame:
    """All events of the store, each as often as it was written.

    ``with_date`` adds ``event_date``, the UTC day; a filter on it reads only
    its days' folders. A folder of plain Parquet files is read as it is.
    """
    store = store.rstrip("/")
    parts = visible_parts(spark, store)
    if not parts:
        return spark.read.parquet(store)
    return read_parts(spark, store, parts).select(*CLEAN_EVENT_COLUMNS, *["event_date"] * with_date)
