"""Hard negatives against comparing everything, and the curve's properties."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import hard_negatives as module
from fleetlake.llm.hard_negatives import hard_negatives, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def brute(rows: list[tuple], step: int, positives: int = 5, negatives: int = 5) -> set[tuple]:
    whole = {
        i: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, vector, label in rows
        if None not in (i, vector, label) and len(vector) == 6 and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = set()
    for anchor, (label, vector) in whole.items():
        if anchor % step:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), i, own) for i, (own, other) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return out


def made_up(count: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(7, 6))
    rows = [(i, [float(x) for x in np.float32(centers[i % 7] + 0.4 * rng.normal(size=6))], int(rng.integers(0, 4))) for i in range(count)]
    copies = [(count + i, rows[3][1], i % 2) for i in range(40)]
    odd = [(None, rows[0][1], 1), (5000, None, 1), (5001, rows[0][1], None), (5002, [1.0], 1), (5003, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)]
    odd += [(5004, [float("nan")] * 6, 1), (5005, [float("inf")] * 6, 1), (5010, [0.0] * 6, 1), (5020, [3e5] * 6, 9), (5030, [-3e5] * 6, 0)]
    return rows + copies + odd


@pytest.mark.parametrize("block, anchors, windows", [(512, 8192, 1024), (16, 30, 7)])
def test_mining_equals_comparing_all(spark, monkeypatch, block, anchors, windows):
    for name, value in (("BLOCK_ROWS", block), ("ANCHOR_ROWS", anchors), ("WINDOW_ROWS", windows)):
        monkeypatch.setattr(module, name, value)
    rows = made_up(700)
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:5]], SCHEMA).repartition(4)
    got = [tuple(row) for row in hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, 10)


def test_empty_tables_and_single_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, "x", 1)], SCHEMA)
    for rows in (table, table.limit(0)):
        assert hard_negatives(rows, F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
