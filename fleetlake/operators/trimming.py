"""Per-group duration statistics and the sigma outlier rule.

A group is usually (device type, UTC day). Statistics are partial
aggregates, so each task combines its rows before the shuffle and a hot
group never lands whole in one task. The distinct id count is exact: Spark
first de-duplicates (group, id) pairs, shuffled on the pair, then counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_small


def group_stats(
    events: DataFrame,
    keys: list[str],
    metric: str = "event_duration",
    id_col: str | None = "event_id",
    volume_name: str = "events_per_day",
) -> DataFrame:
    """Mean, sample standard deviation, exact distinct ids and row counts.

    Repeated rows and null ids weigh on the mean and deviation; the distinct
    count skips null ids. The deviation is null for a one-row group, and a
    NaN metric makes mean and deviation NaN. Without ``id_col`` the
    distinct count is left out. ``min_duration``,
    ``max_duration`` and ``has_nan`` support the retention rule.
    """
    m = F.col(metric)
    volume = [F.count_distinct(id_col).alias(volume_name)] if id_col else []
    return events.groupBy(*keys).agg(
        F.avg(m).alias("mean_duration"),
        F.stddev_samp(m).alias("std_duration"),
        *volume,
        F.count(F.lit(1)).alias("rows"),
        F.min(m).alias("min_duration"),
        F.max(m).alias("max_duration"),
        F.bool_or(F.isnan(m)).alias("has_nan"),
    )


def absolute_deviation(metric: str = "event_duration", sigmas: float = 3.0) -> tuple[Column, Column]:
    """A row's distance from its group mean, and the bound it is held to
    (``sigmas`` sample deviations)."""
    return F.abs(F.col(metric) - F.col("mean_duration")), F.lit(sigmas) * F.col("std_duration")


def retained(metric: str = "event_duration", sigmas: float = 3.0) -> Column:
    """Whether a row with attached group statistics survives trimming.

    Kept when the deviation is not null and the row lies within ``sigmas``
    deviations of the mean, bound included; or when the group holds two or
    more rows that all have one duration (a constant group whose mean picks
    up rounding error would otherwise lose every row); or when the group
    holds a NaN duration, which turns trimming off for it.
    """
    distance, bound = absolute_deviation(metric, sigmas)
    within = F.col("std_duration").isNotNull() & (distance <= bound)
    constant = (F.col("rows") >= 2) & (F.col("min_duration") == F.col("max_duration"))
    return F.col("has_nan") | constant | within


def z_score(metric: str = "event_duration") -> Column:
    """Distance from the group mean in deviations; null when it is 0 or null."""
    sd = F.col("std_duration")
    return F.when(sd != 0, (F.col(metric) - F.col("mean_duration")) / sd)


def attach_stats(
    events: DataFrame, stats: DataFrame, keys: list[str], null_safe: bool = False
) -> DataFrame:
    """Give every event its group's statistics (a many-to-one join)."""
    return join_small(events, stats, keys, null_safe=null_safe)


def trim_groups(
    events: DataFrame,
    keys: list[str],
    metric: str = "event_duration",
    id_col: str = "event_id",
    sigmas: float = 3.0,
    min_events: int | None = None,
    volume_name: str = "events_per_day",
) -> DataFrame:
    """Events of groups with a volume of ``min_events`` or more that survive
    the sigma rule, with their group statistics attached.

    The volume gate is applied to the statistics before the join, so groups
    that cannot be reported are neither joined nor trimmed.
    """
    stats = group_stats(events, keys, metric, id_col, volume_name)
    if min_events is not None:
        stats = stats.where(F.col(volume_name) >= min_events)
    return attach_stats(events, stats, keys).where(retained(metric, sigmas))
