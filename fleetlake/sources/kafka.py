"""Message-topic source and sink (Apache Kafka wire protocol).

The Kafka connector is a separate Spark package
(``spark-sql-kafka-0-10_2.13`` matching the Spark version). It is never
fetched at run time; when it is missing the reader and writer raise a clear
error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONNECTOR = "org.apache.spark:spark-sql-kafka-0-10_2.13"

# Producer settings for publishing: every replica acknowledges, sends are
# idempotent, failed sends are retried five times, and batches linger 10 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
}


class MissingConnectorError(RuntimeError):
    """A data source needed by a job is not on the classpath."""


def _missing(err: Exception) -> bool:
    text = str(err)
    return "Failed to find data source: kafka" in text or "DATA_SOURCE_NOT_FOUND" in text


def source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a topic subscription. ``starting_offsets`` is ``latest``
    for a fresh query (``earliest`` replays retained messages) or a JSON map
    of offsets per partition, such as ``topic_start_offsets`` produces. A
    query that resumes from its checkpoint ignores it and continues from the
    offsets it committed.

    ``max_offsets_per_trigger`` bounds a micro-batch, so catching up after
    an outage runs as many sized batches instead of one huge one;
    ``min_partitions`` splits busy topic partitions over more tasks, so a
    partition carrying a hot device is read in parallel.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def as_messages(records: DataFrame) -> DataFrame:
    """Kafka source rows in this package's message layout."""
    return records.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of messages."""
    opts = source_options(servers, topic, starting_offsets, max_offsets_per_trigger, min_partitions)
    reader = spark.readStream.format("kafka").options(**opts)
    try:
        return as_messages(reader.load())
    except Exception as err:
        if _missing(err):
            raise MissingConnectorError(f"the Kafka source needs {CONNECTOR} on the classpath") from err
        raise


def sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options of a publishing sink with the producer settings above."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_OPTIONS}


def as_records(payloads: DataFrame) -> DataFrame:
    """``(msg_key, value)`` payloads as the Kafka sink's ``key, value``."""
    return payloads.select(F.col("msg_key").alias("key"), F.col("value"))


def publish(payloads: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of payloads; a failed send fails its task and, after
    the retries, the job."""
    writer = as_records(payloads).write.format("kafka").options(**sink_options(servers, topic))
    try:
        writer.save()
    except Exception as err:
        if _missing(err):
            raise MissingConnectorError(f"the Kafka sink needs {CONNECTOR} on the classpath") from err
        raise


def publish_stream(payloads: DataFrame, servers: str, topic: str, checkpoint: str, trigger: str = "20 seconds"):
    """Publish a stream of payloads, resuming from ``checkpoint``."""
    writer = (
        as_records(payloads)
        .writeStream.format("kafka")
        .options(**sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
    )
    try:
        return writer.start()
    except Exception as err:
        if _missing(err):
            raise MissingConnectorError(f"the Kafka sink needs {CONNECTOR} on the classpath") from err
        raise
