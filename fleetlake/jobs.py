"""Runnable jobs: each takes a session and the folder holding the telemetry
tables (``device_messages``, ``event_store``, ``legacy_events``,
``minute_averages``) and returns its result as a DataFrame.

Jobs pin the session to UTC, read only the tables they need, and leave the
plan to Spark; jobs that write (streams, store rewrites, reports) write
below a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake import tables as T
from fleetlake.operators.cleaning import clean_messages
from fleetlake.plans import fleet, lateness, messages, minutes, models, registry, report, store, store_views
from fleetlake.schema import MESSAGE_SCHEMA
from fleetlake.session import use_utc, work_dir
from fleetlake.sources.event_store import read_store
from fleetlake.sources.files import table_stream
from fleetlake.streaming import stateful, topics
from fleetlake.streaming.ingest import IngestPaths, await_all, clean_stream, start_ingest, withheld_windows


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return T.read_table(spark, folder, name)


# Daily report and its variants ------------------------------------------------


def daily_p95_report(spark: SparkSession, folder: str, min_events: int = 500) -> DataFrame:
    """Flagship: write the daily trimmed p95 report as one sorted CSV with a
    header below the work folder and return the written report."""
    built = report.daily_p95_report(_read(spark, folder, T.EVENT_STORE), min_events=min_events)
    written = report.write_report(built, work_dir(spark, "daily_p95_report"))
    written.printSchema()
    written.show(50, truncate=False)
    return written


def daily_p95_report_legacy(spark: SparkSession, folder: str, min_events: int = 500) -> DataFrame:
    """The daily report over the older layout, event time parsed from text."""
    built = report.daily_p95_report(_read(spark, folder, T.LEGACY_EVENTS), min_events=min_events)
    return report.write_report(built, work_dir(spark, "daily_p95_report_legacy"))


def daily_p95_report_canonical_types(spark: SparkSession, folder: str, min_events: int = 500) -> DataFrame:
    """The daily report with type spellings folded, written as one sorted CSV."""
    built = report.daily_p95_report_canonical_types(_read(spark, folder, T.EVENT_STORE), min_events=min_events)
    return report.write_report(built, work_dir(spark, "daily_p95_report_canonical_types"))


def daily_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return report.daily_duration_stats(_read(spark, folder, T.EVENT_STORE))


def sigma_trimmed_events(spark: SparkSession, folder: str) -> DataFrame:
    return report.sigma_trimmed_events(_read(spark, folder, T.EVENT_STORE))


def sigma_outlier_events(spark: SparkSession, folder: str) -> DataFrame:
    return report.sigma_outlier_events(_read(spark, folder, T.EVENT_STORE))


def duration_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return report.duration_zscores(_read(spark, folder, T.EVENT_STORE))


def report_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_exclusions(_read(spark, folder, T.EVENT_STORE))


def exact_daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    return report.exact_daily_p95(_read(spark, folder, T.EVENT_STORE))


def daily_trimmed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return report.daily_trimmed_percentiles(_read(spark, folder, T.EVENT_STORE))


def device_daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    return report.device_daily_p95(_read(spark, folder, T.EVENT_STORE))


def weekly_p95_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.weekly_p95_report(_read(spark, folder, T.EVENT_STORE))


def iterative_sigma_trim(spark: SparkSession, folder: str) -> DataFrame:
    return report.iterative_sigma_trim(_read(spark, folder, T.EVENT_STORE))


def daily_p95_report_for_dates(
    spark: SparkSession, folder: str, first_date: str = "2026-02-09", last_date: str = "2026-02-15"
) -> DataFrame:
    """The daily report for one week of days, reading only those days."""
    events = _read(spark, folder, T.EVENT_STORE)
    return report.daily_p95_report_for_dates(events, first_date, last_date)


def _full_history(spark: SparkSession, folder: str) -> DataFrame:
    stored = store.history_with_backfill(_read(spark, folder, T.EVENT_STORE), _read(spark, folder, T.LEGACY_EVENTS))
    return stored.unionByName(messages.clean_events_batch(_read(spark, folder, T.DEVICE_MESSAGES)))


def full_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over the store, the backfilled older events and the
    clean events of the topic, written as one sorted CSV. The report reads its
    events several times, so the columns it needs are decoded once and stored."""
    root = work_dir(spark, "full_history_report")
    needed = _full_history(spark, folder).select("event_id", "device_type", "event_time", "event_duration")
    needed.where("event_duration > 0").write.parquet(f"{root}/events")
    return report.write_report(report.daily_p95_report(spark.read.parquet(f"{root}/events")), f"{root}/report")


# Event store views -------------------------------------------------------------


def daily_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.daily_value_summary(_read(spark, folder, T.EVENT_STORE))


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.device_daily_activity(_read(spark, folder, T.EVENT_STORE))


def top_devices_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.top_devices_by_volume(_read(spark, folder, T.EVENT_STORE))


def device_type_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.device_type_daily_mix(_read(spark, folder, T.EVENT_STORE))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.value_histogram(_read(spark, folder, T.EVENT_STORE))


def approx_distinct_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.approx_distinct_devices_per_day(_read(spark, folder, T.EVENT_STORE))


def approx_duration_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.approx_duration_quantiles_by_type(_read(spark, folder, T.EVENT_STORE))


def store_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.store_freshness(_read(spark, folder, T.EVENT_STORE))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.column_null_profile(_read(spark, folder, T.EVENT_STORE))


def device_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.device_type_variants(_read(spark, folder, T.EVENT_STORE))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.duplicate_event_ids(_read(spark, folder, T.EVENT_STORE))


def compare_store_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return store_views.compare_schemas(_read(spark, folder, T.EVENT_STORE), _read(spark, folder, T.LEGACY_EVENTS))


def device_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.device_silence_gaps(_read(spark, folder, T.EVENT_STORE))


def device_online_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.device_online_sessions(_read(spark, folder, T.EVENT_STORE))


# Store maintenance -------------------------------------------------------------


def normalize_legacy_events(spark: SparkSession, folder: str) -> DataFrame:
    return store.normalize_legacy_events(_read(spark, folder, T.LEGACY_EVENTS))


def drop_repeated_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store without repeated rows into a new folder."""
    return store.rewrite_without_repeats(spark, _read(spark, folder, T.EVENT_STORE), work_dir(spark, "dedup_store"))


def compact_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store as few large files into a new folder."""
    return store.compact_event_store(spark, _read(spark, folder, T.EVENT_STORE), work_dir(spark, "compact_store"))


def partition_event_store_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store partitioned by UTC event date into a new folder."""
    return store.partition_event_store_by_date(
        spark, _read(spark, folder, T.EVENT_STORE), work_dir(spark, "dated_store")
    )


# Topic records -----------------------------------------------------------------


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_payloads(_read(spark, folder, T.DEVICE_MESSAGES))


def clean_events_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the topic records in batch and append them to a Parquet event
    folder; returns the appended rows read back."""
    target = work_dir(spark, "clean_events")
    messages.clean_events_batch(_read(spark, folder, T.DEVICE_MESSAGES)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def quarantine_invalid_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dropped messages with their reason to a quarantine folder
    and return them read back."""
    target = work_dir(spark, "quarantine")
    messages.quarantine_invalid_payloads(_read(spark, folder, T.DEVICE_MESSAGES)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def payload_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messages.payload_fault_summary(_read(spark, folder, T.DEVICE_MESSAGES))


def device_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    return messages.device_traffic_share(_read(spark, folder, T.DEVICE_MESSAGES))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return messages.arrival_delay_profile(_read(spark, folder, T.DEVICE_MESSAGES))


def arrival_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return messages.arrival_delay_percentiles(_read(spark, folder, T.DEVICE_MESSAGES))


def clock_ahead_devices(spark: SparkSession, folder: str) -> DataFrame:
    return messages.clock_ahead_devices(_read(spark, folder, T.DEVICE_MESSAGES))


def unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    return messages.unknown_payload_keys(_read(spark, folder, T.DEVICE_MESSAGES))


def offset_continuity_check(spark: SparkSession, folder: str) -> DataFrame:
    return messages.offset_continuity_check(_read(spark, folder, T.DEVICE_MESSAGES))


def retried_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return messages.retried_payloads(_read(spark, folder, T.DEVICE_MESSAGES))


def topic_start_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return messages.topic_start_offsets(_read(spark, folder, T.DEVICE_MESSAGES))


# Minute averages ---------------------------------------------------------------


def minute_averages_batch(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.minute_averages_batch(_read(spark, folder, T.EVENT_STORE))


def tumbling_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.tumbling_window_averages(_read(spark, folder, T.EVENT_STORE))


def sliding_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.sliding_window_averages(_read(spark, folder, T.EVENT_STORE))


def minute_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.minute_series_gaps(_read(spark, folder, T.MINUTE_AVERAGES))


def hourly_rollup_of_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.hourly_rollup_of_minute_averages(_read(spark, folder, T.MINUTE_AVERAGES))


def reconcile_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.reconcile_minute_averages(
        _read(spark, folder, T.MINUTE_AVERAGES), _read(spark, folder, T.EVENT_STORE)
    )


def inspect_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.inspect_minute_averages(_read(spark, folder, T.MINUTE_AVERAGES))


# Device registry ------------------------------------------------------------------


def enrich_events_with_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events with the site and model of their device at that time,
    written as an event table."""
    path = work_dir(spark, "enriched_events")
    registry.with_installation(_read(spark, folder, T.EVENT_STORE), _read(spark, folder, T.DEVICE_REGISTRY)).write.parquet(path)
    return spark.read.parquet(path)


def hardware_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    return registry.hardware_fault_rates(_read(spark, folder, T.DEVICE_MESSAGES), _read(spark, folder, T.DEVICE_REGISTRY))


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_audit(_full_history(spark, folder), _read(spark, folder, T.DEVICE_REGISTRY))


def device_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.device_value_drift(_read(spark, folder, T.EVENT_STORE))


# Streams -----------------------------------------------------------------------
#
# Each stream job reads the stored topic records as a file stream, drains
# what is there (available-now trigger) into outputs with their own
# checkpoints below a fresh work folder, and returns the final output.


def _message_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, folder, T.DEVICE_MESSAGES, MESSAGE_SCHEMA, max_files_per_trigger=max_files)


def _state_width(spark: SparkSession) -> int:
    """State partitions for a stream started by a job: one per core."""
    return spark.sparkContext.defaultParallelism


def _ingest(spark: SparkSession, folder: str) -> IngestPaths:
    paths = IngestPaths.under(work_dir(spark, "ingest"))
    await_all(start_ingest(_message_stream(spark, folder), paths, trigger=None, state_partitions=_state_width(spark)))
    return paths


def ingest_telemetry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The clean-event table the ingest stream writes from the topic."""
    return read_store(spark, _ingest(spark, folder).events)


def stream_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The closed one-minute averages the ingest stream writes."""
    return spark.read.parquet(_ingest(spark, folder).averages)


def stream_withheld_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Batch windows the averages stream still holds back."""
    return withheld_windows(messages.clean_events_batch(_read(spark, folder, T.DEVICE_MESSAGES)))


def stream_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running clean rows and distinct ids per (type, day), kept by a stream."""
    root = work_dir(spark, "daily_counts")
    counts = stateful.daily_event_counts(clean_stream(_message_stream(spark, folder)))
    await_all([stateful.start_table(counts, ["device_type", "event_date"], f"{root}/counts", f"{root}/checkpoint", None, _state_width(spark))])
    return stateful.read_table_of(spark, f"{root}/counts", ["device_type", "event_date"])


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading per device, kept by a stream."""
    root = work_dir(spark, "last_seen")
    clean = clean_messages(_message_stream(spark, folder), keep=stateful.POSITION_COLUMNS)
    await_all([stateful.start_table(stateful.last_seen(clean), ["device_id"], f"{root}/devices", f"{root}/checkpoint", None, _state_width(spark))])
    return stateful.read_table_of(spark, f"{root}/devices", ["device_id"])


def stream_deduplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with repeated sends removed, kept by a stream."""
    root = work_dir(spark, "dedup_stream")
    clean = clean_messages(_message_stream(spark, folder), keep=stateful.POSITION_COLUMNS)
    await_all([stateful.start_table(stateful.first_arrivals(clean), stateful.ARRIVAL_KEYS, f"{root}/events", f"{root}/checkpoint", None, _state_width(spark))])
    return stateful.read_first_arrivals(spark, f"{root}/events")


def ingest_health_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rate, faults, delay and newest offset per partition and minute of the
    topic, kept by a stream."""
    root = work_dir(spark, "ingest_health")
    health = messages.ingest_health(_message_stream(spark, folder))
    await_all([stateful.start_table(health, messages.HEALTH_KEYS, f"{root}/minutes", f"{root}/checkpoint", None, _state_width(spark))])
    return stateful.read_table_of(spark, f"{root}/minutes", messages.HEALTH_KEYS)


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records archived by a stream into folders by broker day."""
    root = work_dir(spark, "archive")
    archived = topics.archive_records(_message_stream(spark, folder))
    query = stateful.start_append(archived, f"{root}/records", f"{root}/checkpoint", trigger=None, partition_by=["broker_date"])
    await_all([query])
    return spark.read.parquet(f"{root}/records")


def publish_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON payloads a replay of the store would publish, one per row."""
    return topics.event_payloads(_read(spark, folder, T.EVENT_STORE))


# Open-ended analyses ------------------------------------------------------------


def late_rows_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that arrived after the averages stream closed their minute."""
    return lateness.late_rows_in_store(_read(spark, folder, T.EVENT_STORE))


def stream_emission_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long the averages stream waits before it writes a minute, per type and hour."""
    clean = clean_messages(_read(spark, folder, T.DEVICE_MESSAGES), keep=stateful.POSITION_COLUMNS)
    return lateness.stream_emission_delay(clean)


def device_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped into behaviour profiles, with distance to the profile."""
    return models.device_behaviour_clusters(_read(spark, folder, T.EVENT_STORE))


def forecast_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The next hour of minute averages per device type."""
    return models.forecast_minute_averages(_read(spark, folder, T.MINUTE_AVERAGES))


def duration_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit normal durations per (type, hour) on the store and score the
    topic's clean events against them."""
    model = models.duration_model(_read(spark, folder, T.EVENT_STORE))
    fresh = clean_messages(_read(spark, folder, T.DEVICE_MESSAGES), keep=["msg_partition", "msg_offset"])
    scored = models.score_durations(fresh, model)
    return scored.select(
        "msg_partition", "msg_offset", "event_id", "device_id", "device_type", "event_time",
        "event_duration", "score", "unusual",
    )
