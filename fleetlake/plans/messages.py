"""Batch jobs over raw topic records: decoding, cleaning, quarantine and
feed-health views.

Payloads are decoded once per plan (``inline`` of the parsed struct), and
every view is a partial aggregation on small keys (day, hour, partition,
reason), so a hot device or a heavily retried payload never concentrates
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.payloads import decode_messages, payload_text
from fleetlake.functions.timeparse import seconds_between
from fleetlake.operators.cleaning import classify_messages, clean_messages
from fleetlake.operators.grouping import share_of_total, share_within
from fleetlake.schema import EVENT_FIELDS

POSITION = ["msg_partition", "msg_offset"]


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Every message decoded into the six typed fields, keyed by position;
    unreadable payloads give a row of nulls."""
    return decode_messages(messages, keep=POSITION)


def clean_events_batch(messages: DataFrame) -> DataFrame:
    """The stream's cleaning as a batch: decoded messages with a parsed time
    and a positive (or NaN) duration, one row per kept message."""
    return clean_messages(messages)


def quarantine_invalid_payloads(messages: DataFrame) -> DataFrame:
    """Messages cleaning drops, with the first reason that applies and the
    payload text. With the clean events they cover each message once."""
    with_text = messages.withColumn("payload_text", payload_text("value"))
    classified = classify_messages(with_text, keep=POSITION + ["broker_time", "payload_text"])
    return classified.where(F.col("reason") != "clean").select(*POSITION, "broker_time", "reason", "payload_text")


def payload_fault_summary(messages: DataFrame) -> DataFrame:
    """Per UTC broker day and reason (``clean`` for kept messages): message
    count and share of the day's messages."""
    classified = classify_messages(messages, keep=["broker_time"])
    counts = classified.groupBy(F.to_date("broker_time").alias("broker_date"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return share_within(counts, ["broker_date"], "messages")


HEALTH_KEYS = ["topic", "msg_partition", "minute"]


def ingest_health(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC broker minute: messages, payload bytes,
    messages that cleaning drops, mean delay of the kept ones in seconds, and
    the newest offset. Works on a table and on a stream."""
    sized = messages.withColumn("payload_bytes", F.coalesce(F.octet_length("value"), F.lit(0)).cast("long"))
    rows = classify_messages(sized, keep=["topic", *POSITION, "broker_time", "payload_bytes"])
    kept = F.col("reason") == "clean"
    return rows.groupBy("topic", "msg_partition", F.date_trunc("minute", "broker_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count_if(~kept).alias("dropped"),
        F.avg(F.when(kept, seconds_between("broker_time", "event_time"))).alias("mean_delay_seconds"),
        F.max("msg_offset").alias("last_offset"),
    )


def device_traffic_share(messages: DataFrame) -> DataFrame:
    """Messages per decoded device id (null for messages without one) and
    their share of all messages."""
    counts = decode_messages(messages).groupBy("device_id").agg(F.count(F.lit(1)).alias("messages"))
    return share_of_total(counts, "messages")


# Arrival delay bands: label and lower bound in seconds, in rising order.
DELAY_BANDS = [("<1m", 0), ("1m-10m", 60), ("10m-1h", 600), ("1h-1d", 3600), (">=1d", 86400)]


def delay_band(delay_seconds: F.Column) -> F.Column:
    """Band of an arrival delay; ``ahead`` when negative."""
    band = F.when(delay_seconds < 0, F.lit("ahead"))
    for (label, _), (_, upper) in zip(DELAY_BANDS, DELAY_BANDS[1:]):
        band = band.when(delay_seconds < upper, F.lit(label))
    return band.otherwise(F.lit(DELAY_BANDS[-1][0]))


def _clean_with_delay(messages: DataFrame) -> DataFrame:
    clean = clean_messages(messages, keep=["broker_time"])
    return clean.withColumn("delay_seconds", seconds_between("broker_time", "event_time"))


def arrival_delay_profile(messages: DataFrame) -> DataFrame:
    """Clean rows per UTC broker day and delay band between event time and
    broker time."""
    rows = _clean_with_delay(messages)
    return rows.groupBy(
        F.to_date("broker_time").alias("broker_date"), delay_band(F.col("delay_seconds")).alias("band")
    ).agg(F.count(F.lit(1)).alias("messages"))


def arrival_delay_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC broker hour: clean rows and approximate median and 99th
    percentile of arrival delay in seconds (negative when ahead)."""
    rows = _clean_with_delay(messages)
    agg = rows.groupBy(F.date_trunc("hour", "broker_time").alias("broker_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay_seconds", [0.5, 0.99], accuracy).alias("q"),
    )
    return agg.select("broker_hour", "messages", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p99_delay"))


def clock_ahead_devices(messages: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Devices with clean rows whose event time is more than
    ``tolerance_seconds`` past the broker time: such rows, all clean rows,
    and the largest lead in seconds."""
    rows = _clean_with_delay(messages).where(F.col("device_id").isNotNull())
    lead = -F.col("delay_seconds")
    per_device = rows.groupBy("device_id").agg(
        F.count_if(lead > tolerance_seconds).alias("ahead"),
        F.count(F.lit(1)).alias("events"),
        F.max(lead).alias("max_ahead_seconds"),
    )
    return per_device.where(F.col("ahead") > 0)


# A string literal inside JSON text, so that structure can be checked
# without it. Written as an unrolled loop with possessive quantifiers so that
# long strings match without deep backtracking.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def single_json_object(text: F.Column) -> F.Column:
    """Text holds exactly one JSON object, with only white space after it."""
    bare = F.regexp_replace(text, _JSON_STRING, '""')
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.json_object_keys(text).isNotNull() & alone & bare.rlike(r"(?s)^\s*\{.*\}\s*$") & ~bare.rlike(r"\}\s*\{")


# A number that the payloads' decoder accepts beyond plain JSON, after its key.
_BARE_NUMBER = r'(?<!\\)"\s*:\s*(?:NaN|[+-]?Infinity)(?=\s*[,}])'


def unknown_payload_keys(messages: DataFrame) -> DataFrame:
    """Top-level payload keys outside the six schema names (case-sensitive),
    with the messages holding each and the first and last broker time. As when
    decoding, ``NaN`` and ``Infinity`` are numbers."""
    text = F.regexp_replace(payload_text("value"), _BARE_NUMBER, '":0')
    keyed = messages.select("broker_time", text.alias("t")).where(single_json_object(F.col("t")))
    keys = keyed.select(
        "broker_time",
        F.explode(F.array_distinct(F.json_object_keys("t"))).alias("json_key"),
    ).where(~F.col("json_key").isin(EVENT_FIELDS))
    return keys.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


OFFSET_CONTINUITY_CHECK_SQL = """
SELECT msg_partition, CAST(broker_time AS DATE) AS broker_date,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing
FROM device_messages GROUP BY ALL
"""


def offset_continuity_check(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC broker day: offset range, messages, and
    offsets missing from the range."""
    agg = messages.groupBy("msg_partition", F.to_date("broker_time").alias("broker_date")).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


RETRIED_PAYLOADS_SQL = """
SELECT decode(value) AS payload_text, count(*) AS copies,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM device_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""


def retried_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (exact bytes, non-empty) sent in two or more messages: copies
    and first and last broker time."""
    v = F.col("value")
    agg = messages.where(v.isNotNull() & (F.length(v) > 0)).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return agg.where(F.col("copies") >= 2).select(
        payload_text("value").alias("payload_text"), "copies", "first_broker_time", "last_broker_time"
    )


def topic_start_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: the earliest offset, the offset a fresh query
    starting at the newest offsets would begin from, and the message count.

    ``starting_offsets`` is the per-topic JSON a topic source accepts for
    ``startingOffsets`` to resume exactly after the stored messages.
    """
    per_part = messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("earliest_offset"),
        (F.max("msg_offset") + 1).alias("latest_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    per_topic = per_part.groupBy("topic").agg(
        F.to_json(
            F.create_map(
                F.col("topic"),
                F.map_from_entries(F.collect_list(F.struct(F.col("msg_partition").cast("string"), "latest_offset"))),
            )
        ).alias("starting_offsets")
    )
    return per_part.join(per_topic, "topic")
