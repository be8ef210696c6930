"""Column functions for JSON payloads: decode, flatten and encode.

Decoding is Spark's permissive ``from_json`` against the fixed six-field
schema: a missing key, a key in other case or a mistyped value (a quoted
number in a number field) nulls that field only; a number in a text field
becomes its text; unknown keys are ignored; text that is not one JSON object
gives all nulls; of two objects back to back only the first is read; ``NaN``
and ``Infinity`` are numbers. Text fields are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import EVENT_FIELDS, PAYLOAD_SCHEMA

# Time text written by ``format_event_time``: UTC, six fraction digits, +00:00.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def payload_text(value: Column | str = "value") -> Column:
    """The message payload as UTF-8 text (null bytes stay null)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse payload text into the six-field event struct."""
    return F.from_json(text, PAYLOAD_SCHEMA)


def decode_messages(
    messages: DataFrame, keep: list[str] | None = None, text: Column | None = None
) -> DataFrame:
    """Decode each message's ``value`` into the six typed event fields.

    ``keep`` names message columns to carry next to the fields, such as the
    message position or broker time. One output row per input row; an
    unreadable payload gives a row of nulls. ``inline`` over a one-element
    array expands the parsed struct once, so the plan holds a single
    ``from_json`` even when later filters read several of its fields.
    ``text`` replaces the payload text, e.g. a line of a JSON-lines file.
    """
    keep = keep or []
    text = payload_text("value") if text is None else text
    parsed = messages.select(
        *keep,
        F.inline(
            F.array(
                F.coalesce(
                    parse_payload(text),
                    F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA]),
                )
            )
        ),
    )
    return parsed.select(*keep, *EVENT_FIELDS)


def format_event_time(ts: Column | str) -> Column:
    """Render an instant as ISO-8601 with microseconds in the session zone.

    Jobs run with a UTC session, so the text ends in ``+00:00``.
    """
    return F.date_format(ts, ISO_MICROS_FORMAT)


def encode_event(
    df: DataFrame,
    time_col: str = "event_time",
    key_col: str | None = None,
) -> DataFrame:
    """Turn events into topic payloads ``(msg_key binary, value binary)``.

    ``value`` is one JSON object with the six event fields; the time text is
    rendered from ``time_col`` (microseconds, UTC) so that decoding it gives
    back the instant exactly. Null fields are omitted, which decodes to null.
    ``NaN`` and infinite numbers are written bare, as a quoted number is none.
    ``msg_key`` is ``key_col`` as UTF-8 bytes, or null for unkeyed sends.
    """
    body = F.to_json(
        F.struct(
            F.col("event_id"),
            F.col("device_id"),
            F.col("device_type"),
            format_event_time(time_col).alias("event_timestamp"),
            F.col("event_duration"),
            F.col("value"),
        )
    )
    # Quotes inside of texts are escaped, so only the two number fields match.
    body = F.regexp_replace(body, r'"(event_duration|value)":"(NaN|-?Infinity)"', r'"$1":$2')
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("msg_key"), body.cast("binary").alias("value"))
