"""Event store maintenance: older layout, backfill, compaction, date
partitioning and removal of rows written twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import filter_positive_duration, with_event_time
from fleetlake.schema import CLEAN_EVENT_COLUMNS
from fleetlake.sources.event_store import add_part, merge_parts, read_store


def normalize_legacy_events(legacy: DataFrame) -> DataFrame:
    """Older six-column rows in the current layout: ``event_time`` parsed
    from the text (null when it does not parse); no row is dropped."""
    return with_event_time(legacy.select(*CLEAN_EVENT_COLUMNS[:-1]))


def clean_legacy_events(legacy: DataFrame) -> DataFrame:
    """Older rows fit for the store: a parsed time and a positive (or NaN)
    duration."""
    rows = normalize_legacy_events(legacy)
    return filter_positive_duration(rows.where(F.col("event_time").isNotNull()))


def backfill_legacy_into_store(
    spark: SparkSession, legacy: DataFrame, store_path: str, tag: str = "legacy"
) -> DataFrame:
    """Add the clean older-layout rows to the event store once.

    The rows are a part named by ``tag``, so running the backfill again with
    the same tag adds nothing. Returns the store as it is afterwards.
    """
    add_part(clean_legacy_events(legacy), store_path, f"backfill-{tag}")
    return read_store(spark, store_path)


def history_with_backfill(store: DataFrame, legacy: DataFrame) -> DataFrame:
    """The store's rows plus the clean older-layout rows, as the store holds
    them after a backfill, without writing anything."""
    return store.select(*CLEAN_EVENT_COLUMNS).unionByName(clean_legacy_events(legacy).select(*CLEAN_EVENT_COLUMNS))


# Rows of one store file at most when compacting.
ROWS_PER_FILE = 5_000_000


def dealt_by_day(store: DataFrame) -> DataFrame:
    """The rows shuffled so that few tasks write each day. Adaptive execution
    joins quiet days in one task and splits a busy one over many."""
    return store.withColumn("_day", F.to_date("event_time")).hint("rebalance", "_day")


def compact_store(spark: SparkSession, store_path: str, whole: bool = False, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the small parts that were added to an event store since the last
    compaction into one of few large files; ``whole`` merges the older ones too.

    Readers see the old parts until the new one is complete, and streams go on
    adding parts meanwhile and afterwards. The files of merged parts stay on
    disk for readers that have already begun. Returns the compacted store.
    """
    merge_parts(spark, store_path, dealt_by_day, whole, rows_per_file)
    return read_store(spark, store_path)


def compact_event_store(spark: SparkSession, store: DataFrame, target_path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite a table of many small files as a new event store of few large
    ones at ``target_path``, leaving its rows, repeats, nulls and NaN
    unchanged. Streams and backfills can add to the new store."""
    add_part(dealt_by_day(store), target_path, "compacted", rows_per_file=rows_per_file)
    return read_store(spark, target_path)


def partition_event_store_by_date(
    spark: SparkSession, store: DataFrame, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite a table as a new event store at ``target_path`` and return it
    with ``event_date``: a filter on it reads only its days' folders."""
    add_part(dealt_by_day(store), target_path, "by-date", rows_per_file=rows_per_file)
    return read_store(spark, target_path, with_date=True)


def rewrite_without_repeats(spark: SparkSession, store: DataFrame, target_path: str) -> DataFrame:
    """Write a new event store at ``target_path`` with one copy of each
    identical row."""
    add_part(store.select(*CLEAN_EVENT_COLUMNS).dropDuplicates(), target_path, "without-repeats")
    return read_store(spark, target_path)
