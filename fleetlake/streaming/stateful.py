"""Stateful streams over clean events: running daily counts, the latest
reading per device, and de-duplication of repeated sends.

State lives in each query's checkpoint (Spark's state store), so a restart
resumes the counts and the set of seen ids. The results are tables whose
rows change: each micro-batch writes the groups that it changed, and readers
take the newest row of each group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.schema import CLEAN_EVENT_COLUMNS
from fleetlake.session import shuffle_partitions
from fleetlake.sources.part_log import PartLog


def daily_event_counts(clean: DataFrame) -> DataFrame:
    """Running clean rows and exact distinct non-null ids per (type, UTC day).

    The distinct count comes from a de-duplicated branch keyed by
    (type, day, id), unioned with the plain rows before one aggregation;
    both are partial aggregates, so a busy type never sends raw rows to one
    task. No row is dropped for lateness, so the state keeps every
    (type, day, id) seen.
    """
    dated = clean.withColumn("event_date", F.to_date("event_time"))
    rows = dated.select("device_type", "event_date", F.lit(1).alias("_row"), F.lit(0).alias("_first"))
    firsts = (
        dated.where(F.col("event_id").isNotNull())
        .dropDuplicates(["device_type", "event_date", "event_id"])
        .select("device_type", "event_date", F.lit(0).alias("_row"), F.lit(1).alias("_first"))
    )
    return (
        rows.unionByName(firsts)
        .groupBy("device_type", "event_date")
        .agg(F.sum("_row").cast("long").alias("events"), F.sum("_first").cast("long").alias("ids"))
    )


def last_seen(clean_with_position: DataFrame) -> DataFrame:
    """Per device: latest event time, the value of that reading (ties go to
    the latest broker time, then the highest partition and offset), and
    clean rows. The maximum of a struct compares its fields in order."""
    latest = F.max(F.struct("event_time", "broker_time", "msg_partition", "msg_offset", "value"))
    return (
        clean_with_position.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(latest.alias("_last"), F.count(F.lit(1)).alias("events"))
        .select(
            "device_id",
            F.col("_last.event_time").alias("last_event_time"),
            F.col("_last.value").alias("last_value"),
            "events",
        )
    )


# Parts of one level that are merged into one of the next.
PARTS_PER_LEVEL = 8


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each group of ``keys`` that the latest micro-batch wrote."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct("*"), "_batch").alias("_row")).select("_row.*")


def _merge_levels(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Merge the micro-batches written since the last merge once there are
    ``PARTS_PER_LEVEL`` of them, together with all lower levels that are full
    then. Every row is rewritten once a level."""
    log = PartLog(spark, path)
    snapshot, added = log.current()
    if len(added) < PARTS_PER_LEVEL:
        return
    parts, level = list(snapshot.parts), 1
    while len(own := [name for name in parts if name.startswith(f"level{level}-")]) >= PARTS_PER_LEVEL - 1:
        parts, level = [name for name in parts if name not in own], level + 1
    merged = [name for name in snapshot.parts if name not in parts] + added
    name = f"level{level}-{uuid.uuid4().hex[:12]}"
    _newest(spark.read.parquet(*[f"{path}/{part}" for part in merged]), keys).write.parquet(f"{path}/{name}")
    log.replace(snapshot, [*parts, name], added)


def start_table(
    table: DataFrame,
    keys: list[str],
    path: str,
    checkpoint: str,
    trigger: str | None = "20 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the result of an aggregate stream over ``keys`` as a table at ``path``.

    Each micro-batch writes only the groups that it changed, as a part that
    readers see when it is complete. Parts are merged level by level, so their
    number grows with the logarithm of the micro-batches. ``read_table_of``
    finds the newest state of each group. ``state_partitions`` sets the state
    width at first start.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        log, name = PartLog(changed.sparkSession, path), f"batch-{batch_id:012d}"
        if not log.has(name):
            changed.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/{name}")
            log.add(name)
        _merge_levels(changed.sparkSession, path, keys)

    writer = table.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    with shuffle_partitions(table.sparkSession, state_partitions):
        return writer.start()


def read_table_of(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table that ``start_table`` keeps at ``path``: the newest row of each
    group of ``keys``. Raises ``ValueError`` before the first micro-batch."""
    snapshot, added = PartLog(spark, path).current()
    if not (snapshot.parts or added):
        raise ValueError(f"{path} has no micro-batch yet")
    return _newest(spark.read.parquet(*[f"{path}/{name}" for name in [*snapshot.parts, *added]]), keys).drop("_batch")


POSITION_COLUMNS = ["msg_partition", "msg_offset", "broker_time"]
ARRIVAL_ORDER = ["broker_time", "msg_partition", "msg_offset"]
FIRST_ARRIVAL_COLUMNS = ["msg_partition", "msg_offset", *CLEAN_EVENT_COLUMNS]


# What tells one event from another: its id or, without one, its message.
ARRIVAL_KEYS = ["event_id", "_partition", "_offset"]


def first_arrivals(clean_with_position: DataFrame) -> DataFrame:
    """The row of the earliest message of each event id.

    Rows without an id are told apart by their message position, so all of
    them stay. The earliest row is the minimum of a struct led by (broker time,
    partition, offset). This is a partial aggregate, so even an id reused by
    many rows is combined in each task before the shuffle.
    """
    no_id = F.col("event_id").isNull()
    others = [c for c in FIRST_ARRIVAL_COLUMNS if c not in [*ARRIVAL_ORDER, "event_id"]]
    return (
        clean_with_position.groupBy(
            "event_id", F.when(no_id, F.col("msg_partition")).alias("_partition"), F.when(no_id, F.col("msg_offset")).alias("_offset")
        )
        .agg(F.min(F.struct(*ARRIVAL_ORDER, *others)).alias("_first"))
        .select(*ARRIVAL_KEYS, *[F.col(f"_first.{c}").alias(c) for c in FIRST_ARRIVAL_COLUMNS if c != "event_id"])
    )


def read_first_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The de-duplicated events that a table of ``first_arrivals`` holds now. If
    an earlier message came in a later micro-batch, it has taken the place."""
    return read_table_of(spark, path, ARRIVAL_KEYS).select(*FIRST_ARRIVAL_COLUMNS)


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = "20 seconds", partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet at ``path`` with its own checkpoint."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
