"""Session settings every job relies on, and the shared work folder.

Event days are UTC days, and zone-less time text is read as UTC, so every
job pins the session time zone to UTC before it builds a plan (Spark binds
the zone into expressions at analysis time).

Streaming checkpoints, job outputs and lineage cuts go below the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster that must be shared
storage, never a machine-local path.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises a clear error when the cluster names none, rather than falling
    back to a folder on one machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder for "
            "checkpoints and job outputs"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root.

    Each run gets its own name, so reruns never mix outputs or checkpoints.
    """
    return f"{shared_root(spark)}/fleetlake/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/lineage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the checkpoint folder) and return it.

    Used where a plan reads the same small intermediate several times, or
    where an iterative job would otherwise grow its lineage each round.
    Reliable checkpoints survive the loss of the executors that wrote them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cache while checkpointing, so that the write reads the computed rows
    # instead of computing them a second time.
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


# Target bytes per shuffle partition and per file split when sizing a job.
SHUFFLE_PARTITION_BYTES = 200 * 1024 * 1024
SPLIT_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for a batch job reading about ``input_bytes`` on a
    cluster with ``cores`` executor cores.

    Shuffle width follows the data (about 200 MB per partition, at least two
    waves of tasks), adaptive execution coalesces small partitions and
    splits skewed join partitions, and file splits stay near 256 MB so that
    scan tasks fit executor memory. Streaming jobs fix their shuffle width
    in the checkpoint at first start, so set it before then.
    """
    partitions = max(2 * cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.session.timeZone": "UTC",
    }


# Streaming state (seen ids, running counts) can outgrow executor memory;
# RocksDB keeps it on local disk with the checkpoint as the durable copy.
STREAMING_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Set each of ``settings`` on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions while starting a stream.

    A streaming query takes the width of its state (one state store per
    shuffle partition) from the session when it first starts, and its
    checkpoint keeps that width for life; the session's previous setting is
    restored afterwards. ``None`` leaves the session's setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)
