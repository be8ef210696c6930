"""The sigma outlier rule applied over and over, until it removes nothing.

Each round's mean and deviation depend on what earlier rounds removed. Instead
of reading the events once per round, they are gathered into bins of nearby
values that keep their count, mean and sum of squared deviations. All rounds run
on the bins. Only bins that a round's bound cuts, or that hold the percentile,
are split further from the events; a few splits reach single values. The number
of scans therefore doesn't depend on the number of rounds.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_small
from fleetlake.session import cut_lineage

# Parts that a bin is split into.
PARTS = 1024
LARGEST = 1.7976931348623157e308
# Each group brings the ranges of its cut bins to every task.
BROADCAST_GROUPS = 100_000


def _rounds(sigmas: float, p: float):
    """A function that trims the bins of one group. It returns the number of
    rounds that removed rows, the rows left and their percentile, once for each
    bin that must be split before these are exact, or once without a bin."""
    share = Fraction(str(p))

    def trim(key, bins):
        kept = bins.sort_values("least")
        cut, rounds = {}, 0
        while kept["n"].sum() > 1 and kept["least"].iloc[0] != kept["greatest"].iloc[-1]:
            n, least, greatest = kept["n"], kept["least"], kept["greatest"]
            mean = (n * kept["mean"]).sum(skipna=False) / n.sum()
            squares = (kept["squares"] + n * (kept["mean"] - mean) ** 2).sum(skipna=False)
            deviation = (squares / (n.sum() - 1)) ** 0.5
            if not 0 < deviation < inf:
                break  # equal values, or a NaN or infinite one: nothing is an outlier
            within = lambda values: (values - mean).abs() <= sigmas * deviation
            inside = within(least) & within(greatest)
            outside = (greatest < mean) & ~within(greatest) | (least > mean) & ~within(least)
            divided = ~inside & ~outside
            cut.update(zip(least[divided], greatest[divided]))
            stays = inside | divided & within(kept["mean"])
            if stays.all():
                break
            kept, rounds = kept[stays], rounds + 1
        left, value = int(kept["n"].sum()), None
        if left:
            holder = kept[kept["n"].cumsum() >= max(1, ceil(share * left))].iloc[0]
            value = holder["least"]
            if not holder["single"]:
                cut[value] = holder["greatest"]
        found = [(*key, rounds, left, value, value != value, *bounds) for bounds in cut.items() or [(None, None)]]
        return type(bins)(found)

    return trim


def _part(value: Column, least: Column, greatest: Column) -> Column:
    """Which part of the range from ``least`` to ``greatest`` a value is in. Wide
    ranges are split by ratio. Infinity and NaN have parts of their own."""
    end = F.least(greatest, F.lit(LARGEST))
    scaled = lambda x: F.when(end > 2 * least, F.ln(x)).otherwise(x)
    place = F.try_divide(scaled(value) - scaled(least), scaled(end) - scaled(least))
    part = F.floor(F.coalesce(place, F.lit(0.0)) * PARTS)
    return F.when(F.isnan(value), PARTS + 2).when(value > LARGEST, PARTS + 1).otherwise(part)


def _split(events: DataFrame, keys: list[str], metric: str, cuts: DataFrame) -> DataFrame:
    """The bins that the events in the ranges ``cuts`` fall into."""
    ranges = cuts.groupBy(*keys).agg(F.collect_list(F.struct("cut_from", "cut_to")).alias("ranges"))
    value = F.col(metric)
    around = F.get(F.filter("ranges", lambda r: (value >= r["cut_from"]) & (value <= r["cut_to"])), 0)
    found = join_small(events.select(*keys, metric), ranges, keys, limit=BROADCAST_GROUPS)
    found = found.select(*keys, metric, around.alias("range")).where("range is not null")
    part = _part(value, F.col("range.cut_from"), F.col("range.cut_to"))
    bins = found.groupBy(*keys, F.col("range.cut_from").alias("range"), part.alias("part")).agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count("*")).alias("squares"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    return bins.drop("range", "part").withColumn("single", F.col("least") == F.col("greatest"))


def trim_repeatedly(
    events: DataFrame, stats: DataFrame, keys: list[str], metric: str = "event_duration", sigmas: float = 3.0, p: float = 0.95
) -> DataFrame:
    """``rounds`` that removed rows, ``remaining`` rows and their ``percentile``
    (nearest rank) for each group of ``stats``, which come from ``group_stats``.

    A round keeps the rows within ``sigmas`` sample deviations of the mean of
    those that are left. Trimming ends when a round removes nothing or fewer than
    two rows remain. Groups with a NaN or infinite value are not trimmed. Values
    must be positive; groups are those of ``stats``, and null keys match nothing.
    """
    fields = ", ".join(f"{k} {stats.schema[k].dataType.simpleString()}" for k in keys)
    result = f"{fields}, rounds int, remaining long, percentile double, is_nan boolean, cut_from double, cut_to double"
    ranges = stats.select(*keys, F.col("min_duration").alias("cut_from"), F.col("max_duration").alias("cut_to"))
    bins = _split(events, keys, metric, ranges)
    # pandas has no NaN beside null: a range that ends in NaN comes back with a
    # null end, and a percentile that is NaN comes with a mark.
    nan = F.lit(float("nan"))
    done = None
    while True:
        bins = cut_lineage(bins)
        tried = cut_lineage(bins.groupBy(*keys).applyInPandas(_rounds(sigmas, p), result))
        exact = tried.where("cut_from is null")
        cuts = tried.where("cut_from is not null").withColumn("cut_to", F.coalesce("cut_to", nan))
        done = exact if done is None else done.unionByName(exact)
        if cuts.isEmpty():
            percentile = F.when(F.col("is_nan"), nan).otherwise(F.col("percentile"))
            return done.select(*keys, "rounds", "remaining", percentile.alias("percentile"))
        whole = bins.join(cuts.select(*keys).distinct(), keys, "left_semi")
        whole = whole.join(cuts.select(*keys, F.col("cut_from").alias("least")), [*keys, "least"], "left_anti")
        bins = whole.unionByName(_split(events, keys, metric, cuts))
