"""Device telemetry analytics on Spark.

Devices publish one JSON reading per event to a message topic. This package
decodes and cleans those readings, keeps them as Parquet, computes
watermarked one-minute averages as a stream, and builds daily
outlier-trimmed duration percentiles and data-quality views in batch.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can push filters into scans, prune columns and
plan partial aggregation; I/O stays at the edges (``sources``) and complete
jobs live in ``plans`` (batch) and ``streaming``.
"""

from fleetlake.session import use_utc, work_dir

__all__ = ["use_utc", "work_dir"]
