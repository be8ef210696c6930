"""Repeated trimming against a plain loop over each group's rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators.repeated_trimming import trim_repeatedly
from fleetlake.operators.trimming import group_stats

RNG = np.random.default_rng(8)
GROUPS = {
    "heavy_tail": [*RNG.pareto(1.1, 3000) + 1],
    "two_decimals": [*np.round(RNG.lognormal(2, 1.5, 2000), 2) + 0.01],
    "far_outliers": [*RNG.normal(50, 1, 500), 1e6, 1e12, 1e100],
    "tiny": [5e-324, 1e-300, 2.0, 3.0],
    "one_row": [7.5],
    "two_rows": [1.0, 9.0],
    "equal": [0.1] * 40,
    "equal_but_one": [0.1] * 40 + [8.0],
    "nan": [*RNG.lognormal(1, 2, 50), math.nan, math.nan],
    "mostly_nan": [3.0] + [math.nan] * 30,
    "infinite": [*RNG.lognormal(1, 2, 50), math.inf],
}


def _loop(values: list[float], sigmas: float, p: float) -> tuple[int, int, float | None]:
    x, rounds = np.sort(np.array(values)), 0  # NaN last
    while len(x) > 1 and x[0] != x[-1] and np.isfinite(x).all() and x.std() > 0:
        kept = x[np.abs(x - x.mean()) <= sigmas * x.std(ddof=1)] if x.max() < 1e150 else x
        if len(kept) == len(x):
            break
        x, rounds = kept, rounds + 1
    return rounds, len(x), float(x[max(1, math.ceil(round(p * len(x), 9))) - 1]) if len(x) else None


@pytest.mark.parametrize("sigmas, p", [(3.0, 0.95), (1.0, 0.5), (0.1, 1.0)])
def test_every_group_equals_the_loop(spark, sigmas, p):
    rows = [(name, float(v)) for name, values in GROUPS.items() for v in values]
    events = spark.createDataFrame(rows, "kind string, event_duration double").repartition(5)
    stats = group_stats(events, ["kind"], id_col=None)
    found = trim_repeatedly(events, stats, ["kind"], sigmas=sigmas, p=p).collect()
    assert len(found) == len(GROUPS)
    for row in found:
        rounds, left, value = _loop(GROUPS[row.kind], sigmas, p)
        assert (row.rounds, row.remaining) == (rounds, left), row
        assert row.percentile == value or (math.isnan(value) and math.isnan(row.percentile)), row


def test_no_groups(spark):
    events = spark.createDataFrame([("a", 1.0)], "kind string, event_duration double")
    stats = group_stats(events, ["kind"], id_col=None).where(F.lit(False))
    assert trim_repeatedly(events, stats, ["kind"]).count() == 0
