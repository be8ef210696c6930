"""Intermediate tables that several steps of an operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read files, which outlive the executors that wrote
    them, and none of them repeats the work behind ``df``.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
