"""Command line: ``python -m fleetlake <command> ...``.

Commands:

- ``ingest``  — stream a Kafka topic into the event store and minute averages,
  until stopped;
- ``report``  — build the daily trimmed p95 report from the event store and
  write it as one CSV (prints its schema and first 50 rows);
- ``inspect`` — print the schema and 20 rows of a stored dataset;
- ``repair``  — correct the stored minute averages from the event store, so that
  late events count in them;
- ``publish`` — send the stored events to a topic as JSON payloads;
- ``republish`` — send the clean events of one topic to another, until stopped.

If ``MINIO_BUCKET`` is set, every command can reach that bucket, and paths that
are not given are the bucket's own folders.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from fleetlake.plans.minutes import inspect_minute_averages
from fleetlake.plans.report import run_daily_report
from fleetlake.session import use_utc
from fleetlake.sources import kafka, object_store
from fleetlake.sources.averages import correct_averages
from fleetlake.sources.event_store import read_store
from fleetlake.streaming.ingest import IngestPaths, run_ingest
from fleetlake.streaming.topics import event_payloads, start_republish


def _arguments(argv: list[str] | None, bucket: str | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="fleetlake")
    sub = parser.add_subparsers(dest="command", required=True)

    def folder(command: argparse.ArgumentParser, flag: str, name: str, help: str) -> None:
        command.add_argument(flag, required=bucket is None, default=bucket and f"{bucket}/{name}".rstrip("/"), help=help)

    rep = sub.add_parser("report", help="daily trimmed p95 report")
    folder(rep, "--events", "raw_events", "event store")
    folder(rep, "--out", "analytics/p95_event_duration", "report folder (replaced)")
    rep.add_argument("--min-events", type=int, default=500)
    rep.add_argument("--p", type=float, default=0.95)
    rep.add_argument("--sigmas", type=float, default=3.0)

    ing = sub.add_parser("ingest", help="topic to event store and minute averages")
    folder(ing, "--root", "", "folder for outputs and checkpoints")
    ing.add_argument("--trigger", default="20 seconds")
    ing.add_argument("--state-partitions", type=int, default=None, help="width of the window state at first start")

    ins = sub.add_parser("inspect", help="schema and preview of a dataset")
    folder(ins, "--path", "stream_output", "stored dataset")
    ins.add_argument("--rows", type=int, default=20)

    fix = sub.add_parser("repair", help="correct the stored minute averages")
    folder(fix, "--averages", "stream_output", "stored minute averages")
    folder(fix, "--events", "raw_events", "event store")

    pub = sub.add_parser("publish", help="stored events to a topic")
    folder(pub, "--events", "raw_events", "event store")
    rpb = sub.add_parser("republish", help="clean events of a topic to another")
    rpb.add_argument("--to-topic", required=True)
    folder(rpb, "--checkpoint", "checkpoints/republish", "where the stream keeps its progress")

    for command in (ing, pub, rpb):
        command.add_argument("--servers", required=True)
        command.add_argument("--topic", default="iot-events")
    for command in (ing, rpb):
        command.add_argument("--starting-offsets", default="latest")
        command.add_argument("--max-offsets", type=int, default=None, help="bound on messages per micro-batch")
        command.add_argument("--min-partitions", type=int, default=None, help="split topic partitions over this many tasks")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    store = object_store.config_from_env() if os.environ.get(object_store.ENV_BUCKET) else None
    args = _arguments(argv, store and object_store.store_uri(store, "").rstrip("/"))
    spark = use_utc(SparkSession.builder.appName(f"fleetlake-{args.command}").getOrCreate())
    if store:
        object_store.configure(spark, store)

    if args.command == "report":
        run_daily_report(spark, args.events, args.out, min_events=args.min_events, p=args.p, sigmas=args.sigmas)
    elif args.command == "inspect":
        inspect_minute_averages(read_store(spark, args.path), preview=args.rows)
    elif args.command == "repair":
        correct_averages(args.averages, read_store(spark, args.events))
    elif args.command == "publish":
        kafka.publish(event_payloads(read_store(spark, args.events)), args.servers, args.topic)
    else:
        messages = kafka.read_topic(spark, args.servers, args.topic, args.starting_offsets, args.max_offsets, args.min_partitions)
        if args.command == "ingest":
            run_ingest(spark, messages, IngestPaths.under(args.root.rstrip("/")), trigger=args.trigger, state_partitions=args.state_partitions)
        else:
            start_republish(messages, args.servers, args.to_topic, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
