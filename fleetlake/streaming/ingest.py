"""The ingest stream: topic messages to clean events and one-minute averages.

One cleaned stream feeds two independent queries, each with its own
checkpoint: a stateless query adds every clean event to the event store,
however late it is, and a stateful query appends each one-minute window's
average per device type once the watermark (newest clean event time minus two
minutes) passes the window's end, then frees its state. Rows arriving for a
window that was already written are dropped from the averages but still
reach the clean events.

Readers only see committed micro-batches, and a restart on the same
checkpoints neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.payloads import decode_messages
from fleetlake.operators.cleaning import clean_events, clean_messages
from fleetlake.operators.windows import stream_watermark, tumbling_window, window_average
from fleetlake.schema import CLEAN_EVENT_COLUMNS
from fleetlake.session import shuffle_partitions
from fleetlake.sources.event_store import add_part, read_store
from fleetlake.sources.files import text_stream

TRIGGER = "20 seconds"
WATERMARK_DELAY = "2 minutes"
WINDOW_SIZE = "1 minute"


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest deployment keeps its outputs and checkpoints."""

    events: str
    averages: str
    events_checkpoint: str
    averages_checkpoint: str

    @classmethod
    def under(cls, root: str) -> IngestPaths:
        return cls(
            events=f"{root}/raw_events",
            averages=f"{root}/stream_output",
            events_checkpoint=f"{root}/checkpoints/raw_events",
            averages_checkpoint=f"{root}/checkpoints/stream_output",
        )


def clean_stream(messages: DataFrame) -> DataFrame:
    """Decoded, cleaned events of a message stream (or table)."""
    return clean_messages(messages).select(*CLEAN_EVENT_COLUMNS)


def minute_average_stream(
    clean: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE
) -> DataFrame:
    """Watermarked tumbling averages of ``value`` per device type."""
    return window_average(stream_watermark(clean, "event_time", delay), tumbling_window("event_time", size))


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def start_clean_sink(clean: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER) -> StreamingQuery:
    """Add every clean event to the event store at ``path``.

    Each micro-batch is a part named by its query (checkpoint) and number, so a
    retried one adds nothing. Batch jobs may write to the same store.
    """
    query = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        add_part(batch, path, f"stream-{query}-{batch_id:09d}")

    return _trigger(clean.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


def start_window_sink(
    averages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window's rows, keeping the ``window`` struct.

    ``state_partitions`` sets the width of the window state at first start
    (the checkpoint keeps it afterwards).
    """
    writer = (
        averages.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    with shuffle_partitions(averages.sparkSession, state_partitions):
        return _trigger(writer, trigger).start()


def start_ingest(
    messages: DataFrame,
    paths: IngestPaths,
    trigger: str | None = TRIGGER,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both ingest queries on one message stream.

    ``trigger`` is a processing-time interval, or None to drain what is
    available now and stop (for finite input and catch-up runs). Each query
    reads the source on its own and resumes from its own checkpoint.
    """
    clean = clean_stream(messages)
    events_q = start_clean_sink(clean, paths.events, paths.events_checkpoint, trigger)
    averages_q = start_window_sink(
        minute_average_stream(clean, delay), paths.averages, paths.averages_checkpoint, trigger, state_partitions
    )
    return events_q, averages_q


def await_all(queries: tuple[StreamingQuery, ...] | list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for queries that drain their input to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination(timeout)
        err = q.exception()
        if err is not None:
            raise err


def run_ingest(
    spark: SparkSession,
    messages: DataFrame,
    paths: IngestPaths,
    trigger: str = TRIGGER,
    state_partitions: int | None = None,
) -> None:
    """Long-running ingest: start both queries and block until either ends or
    fails, then stop the other one. A failure is raised."""
    spark.streams.resetTerminated()
    queries = start_ingest(messages, paths, trigger, state_partitions=state_partitions)
    try:
        while all(query.isActive for query in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()  # it may have been another query of the session
    finally:
        for query in queries:
            query.stop()


def withheld_windows(clean: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """Windows of the batch averages that the stream has not written yet:
    those ending after the watermark, the newest clean event time minus the
    delay. With the stream's output they make up the batch averages."""
    watermark = clean.select(F.max("event_time") - F.make_dt_interval(mins=F.lit(delay_minutes))).scalar()
    averages = window_average(clean, tumbling_window("event_time", WINDOW_SIZE))
    return averages.where(F.col("window.end") > watermark)


def clean_json_lines(lines: DataFrame) -> DataFrame:
    """Clean events of JSON-lines text (a ``value`` string per line),
    decoded with the same fixed schema and rules as topic payloads."""
    decoded = decode_messages(lines, text=F.col("value"))
    return clean_events(decoded).select(*CLEAN_EVENT_COLUMNS)


def start_json_ingest(
    spark: SparkSession, landing: str, paths: IngestPaths, trigger: str | None = TRIGGER, max_files: int | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """The ingest stream over JSON-lines files dropped into ``landing``
    instead of a topic: each file is read once, as the checkpoints record."""
    clean = clean_json_lines(text_stream(spark, landing, max_files))
    events_q = start_clean_sink(clean, paths.events, paths.events_checkpoint, trigger)
    averages_q = start_window_sink(minute_average_stream(clean), paths.averages, paths.averages_checkpoint, trigger)
    return events_q, averages_q


def window_end(time_col: str = "event_time", size: str = WINDOW_SIZE) -> F.Column:
    return F.window(time_col, size)["end"]


def start_late_row_log(
    clean: DataFrame,
    path: str,
    checkpoint: str,
    delay_minutes: int = 2,
    trigger: str | None = TRIGGER,
    lag_batches: int = 2,
) -> StreamingQuery:
    """Side output of the averages stream: the clean rows it drops as late.

    The averages stream drops a row when the watermark it uses for late
    rows has reached the end of the row's window. That watermark is the one
    of the previous micro-batch: while data batches run back to back it is
    the newest event time up to two batches back, minus the delay
    (``lag_batches=2``); when every data batch is followed by an idle batch
    that only advances the watermark, it is the newest time up to the
    previous data batch (``lag_batches=1``).

    This query applies that rule to the same micro-batches (same source and
    trigger): it keeps the newest event time after each batch in
    ``_state/batch=<id>`` and writes each batch's late rows to
    ``batch=<id>``, replacing them if the batch is retried.
    """
    if lag_batches not in (1, 2):
        raise ValueError("lag_batches must be 1 or 2")
    known: dict[int, object] = {}

    def newest_through(session: SparkSession, batch_id: int):
        if batch_id < 0:
            return None
        if batch_id not in known:
            known[batch_id] = session.read.parquet(f"{path}/_state/batch={batch_id}").first()["newest"]
        return known[batch_id]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.persist()
        newest_then = newest_through(session, batch_id - lag_batches)
        if newest_then is None:
            late = rows.where(F.lit(False))
        else:
            watermark = F.lit(newest_then) - F.make_dt_interval(mins=F.lit(delay_minutes))
            late = rows.where(window_end() <= watermark)
        late.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        latest = rows.select(F.max("event_time")).first()[0]
        rows.unpersist()
        before = newest_through(session, batch_id - 1)
        if before is not None and (latest is None or latest < before):
            latest = before
        known[batch_id] = latest
        for old in [k for k in known if k < batch_id - 2]:
            del known[old]
        session.createDataFrame([(latest,)], "newest timestamp").coalesce(1).write.mode("overwrite").parquet(
            f"{path}/_state/batch={batch_id}"
        )

    writer = clean.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_late_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows logged by ``start_late_row_log``."""
    return spark.read.parquet(path).drop("batch")


def ingest_then_report(
    spark: SparkSession,
    messages: DataFrame,
    store_path: str,
    checkpoint: str,
    report_path: str,
    min_events: int = 500,
) -> DataFrame:
    """Append what the topic holds now to the stored history, then rebuild
    the daily trimmed p95 report over all of it as one CSV; returns the
    written report."""
    from fleetlake.plans.report import daily_p95_report, write_report

    await_all([start_clean_sink(clean_stream(messages), store_path, checkpoint, trigger=None)])
    history = read_store(spark, store_path)
    return write_report(daily_p95_report(history, min_events=min_events), report_path)
