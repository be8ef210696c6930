"""Skew-safe per-group helpers: shares of a total, top-k and ordered scans.

A group key here may be hot (one device can send a third of all rows), so
no helper sends a whole raw group to one task: counts are partial
aggregates, top-k ranks first within hash slices of a group, and ordered
scans run within time buckets and carry state between buckets through a
small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_small

# Hash slices per group for the first ranking step of a top-k.
TOP_K_SLICES = 64
# Default time bucket of ordered scans, in seconds.
BUCKET_SECONDS = 3600


def share_of_total(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count_col`` divided by the total over all rows.

    The total is a scalar subquery, so no row is moved to compute it.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def share_within(counts: DataFrame, part: list[str], count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count_col`` divided by its total within ``part`` (e.g. a day).

    ``counts`` is already aggregated, so the per-part totals are a small
    table joined back by key.
    """
    totals = counts.groupBy(*part).agg(F.sum(count_col).alias("_total"))
    return join_small(counts, totals, part, null_safe=True).select(
        *counts.columns, (F.col(count_col) / F.col("_total")).alias(share_col)
    )


def top_k(counts: DataFrame, part: list[str], order: list[Column], k: int, slice_key: str) -> DataFrame:
    """The first ``k`` rows per ``part`` in ``order`` with their rank 1..k.

    Rows are first ranked within hash slices of each part (so a part with
    many members is spread over many tasks); only each slice's first ``k``
    compete in the final ranking, which therefore sees at most
    ``TOP_K_SLICES * k`` rows per part.
    """
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(slice_key), F.lit(TOP_K_SLICES)))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*part, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("_slice", "_r")


def _bucket(t: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000))


def with_previous_time(
    times: DataFrame,
    keys: list[str],
    t: str,
    prev: str = "prev_time",
    bucket_seconds: int = BUCKET_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add, to rows of distinct ``(keys, t)``, the previous ``t`` of the same
    key (null for the first).

    Rows are ordered within (key, time bucket); the first row of a bucket
    takes the last time of the key's latest earlier bucket, from a summary
    holding one row per (key, bucket). With ``keep_bucket`` the bucket
    column ``_b`` stays, so a following ordered scan over the same buckets
    reuses this one's partitioning instead of shuffling again.
    """
    b = times.withColumn("_b", _bucket(t, bucket_seconds))
    local = b.withColumn(prev, F.lag(t).over(Window.partitionBy(*keys, "_b").orderBy(t)))
    summary = b.groupBy(*keys, "_b").agg(F.max(t).alias("_last"))
    summary = summary.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
    joined = join_small(local, summary.select(*keys, "_b", "_carry"), keys + ["_b"])
    out = joined.withColumn(prev, F.coalesce(F.col(prev), F.col("_carry"))).drop("_carry")
    return out if keep_bucket else out.drop("_b")


def with_running_max(
    rows: DataFrame,
    keys: list[str],
    t: str,
    value: str,
    out: str,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add the running maximum of ``value`` over rows of the same key with
    time up to ``t`` (rows are distinct per (keys, t)).

    Within a bucket it is a window; across buckets the maximum of all
    earlier buckets comes from a per-(key, bucket) summary. An existing
    bucket column ``_b`` is reused.
    """
    b = rows if "_b" in rows.columns else rows.withColumn("_b", _bucket(t, bucket_seconds))
    w = Window.partitionBy(*keys, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn(out, F.max(value).over(w))
    summary = b.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(earlier))
    joined = join_small(local, summary.select(*keys, "_b", "_carry"), keys + ["_b"])
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_b", "_carry")
