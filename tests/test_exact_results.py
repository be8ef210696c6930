"""Results on small rows with known answers: NaN, odd text and folder tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.plans.messages import single_json_object
from fleetlake.sources.files import write_single_csv


def test_csv_keeps_exact_text(spark, scratch):
    texts = ["t", " t\t", "", 'a "quoted" one', "back\\slash\\", "line\nbreak", "a,b", None, '"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    back = write_single_csv(df, f"{scratch}/report", ["i"])
    assert {r.i: r.t for r in back.collect()} == dict(enumerate(texts))


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/device_messages.parquet").repartition(3).write.parquet(f"{scratch}/device_messages.parquet")
    one, several = jobs.ingest_telemetry_stream(spark, sf0001), jobs.ingest_telemetry_stream(spark, scratch)
    assert one.count() > 0 and one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_only_a_single_json_object_counts(spark):
    cases = {'{"a": 1}': True, ' {"a": {"b": "}"}} ': True, '{"a": 1}}': False, '{"a": 1} junk}': False, '{"a": 1} {"b": 2}': False, "[1]": False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: bool(r.ok) for r in df.select("t", single_json_object(F.col("t")).alias("ok")).collect()} == cases
