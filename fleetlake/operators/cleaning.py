"""Cleaning: derive event time, drop rows without a usable time or duration.

The same functions serve a batch table and a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.payloads import decode_messages
from fleetlake.functions.timeparse import time_from_parts, time_parts, utc_date
from fleetlake.schema import CLEAN_EVENT_COLUMNS, EVENT_FIELDS

# Reasons a message is dropped by cleaning, in the order they are tested.
DROP_REASONS = ["unreadable", "bad_time", "bad_duration"]


def with_event_time(events: DataFrame, text_col: str = "event_timestamp") -> DataFrame:
    """Add ``event_time`` parsed from the time text.

    The text is split once behind a one-element ``inline``, which a later
    filter on ``event_time`` cannot be pushed below; only the cheap rebuild
    of the instant from its parts is left for the projection.
    """
    names = [c for c in events.columns if c != "event_time"]
    split = events.select(
        F.inline(F.array(F.struct(*[F.col(c) for c in names], time_parts(text_col).alias("_time_parts"))))
    )
    return split.select(*names, time_from_parts("_time_parts").alias("event_time"))


def ensure_event_time(events: DataFrame) -> DataFrame:
    """Use ``event_time`` when the table has it, else parse it from the text.

    The choice is made once per table, from its columns, not per row.
    """
    if "event_time" in events.columns:
        return events
    return with_event_time(events)


def positive_duration(metric: str = "event_duration") -> Column:
    """Duration is non-null and above zero. NaN sorts above every number
    in Spark, so a NaN duration passes."""
    return F.col(metric) > 0


def filter_valid_time(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Keep rows with a usable time (or day) column."""
    return events.where(F.col(time_col).isNotNull())


def filter_positive_duration(events: DataFrame, metric: str = "event_duration") -> DataFrame:
    """Keep rows with a positive (or NaN) duration."""
    return events.where(positive_duration(metric))


def clean_events(events: DataFrame) -> DataFrame:
    """Events with a parsed time and a positive duration.

    Nothing else is dropped: late rows, repeats and rows with a null id,
    type or value all stay.
    """
    return filter_positive_duration(filter_valid_time(ensure_event_time(events)))


def clean_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic messages and keep the clean events, in clean-event layout.

    ``keep`` names message columns (position, broker time) to carry in front.
    """
    keep = keep or []
    decoded = decode_messages(messages, keep=keep)
    return clean_events(decoded).select(*keep, *CLEAN_EVENT_COLUMNS)


def drop_reason() -> Column:
    """Why cleaning drops a decoded message, or null if it is kept.

    ``unreadable`` when all six fields are null, then ``bad_time`` when the
    time does not parse, then ``bad_duration`` for a null, zero or negative
    duration.
    """
    nothing = ~F.greatest(*[F.col(c).isNotNull() for c in EVENT_FIELDS])
    return (
        F.when(nothing, F.lit("unreadable"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(~F.coalesce(positive_duration(), F.lit(False)), F.lit("bad_duration"))
    )


def classify_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decode messages and add ``reason``: a drop reason, or ``clean``."""
    decoded = with_event_time(decode_messages(messages, keep=keep))
    return decoded.withColumn("reason", F.coalesce(drop_reason(), F.lit("clean")))


def with_event_date(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``event_date``, the UTC day of the event time."""
    return events.withColumn("event_date", utc_date(time_col))
