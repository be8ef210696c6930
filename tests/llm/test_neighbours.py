"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import neighbours
from fleetlake.llm.neighbours import fit_tree, leaves_of, nearest

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


def brute(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("case", ["spread", "lengths", "equal"])
def test_recall_and_exact_scores(spark, case):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 16))
    if case == "lengths":
        data *= rng.uniform(0.1, 4, (3000, 1))
    if case == "equal":
        data[::2] = data[0]
    data = data.astype(np.float32)
    vectors = {i * 3: v.astype(float) for i, v in enumerate(data)}
    docs = spark.createDataFrame([(i * 3, v.tolist(), "x", 1) for i, v in enumerate(data)], SCHEMA).repartition(5)
    got = {}
    for row in nearest(docs, F.col("id") % 60 == 0, k=10, leaf_rows=200, visits=40).collect():
        got.setdefault(row.query_id, []).append(row)
    assert set(got) == {i for i in vectors if i % 60 == 0}
    hits = 0
    for query, rows in got.items():
        rows.sort(key=lambda r: r["rank"])
        want = brute(vectors, query, 10)
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(r.score == pytest.approx(float((vectors[r.vec_id] * vectors[query]).sum()), abs=1e-12) for r in rows)
        hits += len({r.vec_id for r in rows} & {i for i, _ in want})
    assert hits >= 9 * len(got)


def test_rows_that_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (5, [1.0, 1.0]), (6, [2.0]), (None, [1.0, 2.0])]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    assert sorted((r.query_id, r.vec_id, r.score) for r in nearest(docs).collect()) == [(0, 5, 1.0), (5, 0, 1.0)]
    assert nearest(docs.limit(0)).count() == 0


@pytest.mark.parametrize("leaf_rows, cell_rows", [(10, 16_384), (200, 30)])
def test_visits_follow_from_the_wanted_recall(spark, monkeypatch, leaf_rows, cell_rows):
    """With leaves this small, a fixed number of visits misses most neighbours."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    data = np.random.default_rng(6).normal(size=(6000, 32)).astype(np.float32)
    vectors = {i: v.astype(float) for i, v in enumerate(data)}
    docs = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(data)], SCHEMA).repartition(5)
    got = {(r.query_id, r.vec_id) for r in nearest(docs, F.col("id") % 60 == 0, k=10, leaf_rows=leaf_rows).collect()}
    want = {(query, i) for query in range(0, 6000, 60) for i, _ in brute(vectors, query, 10)}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("case", ["copies", "farthest"])
def test_leaves_stay_small_among_equal_points(case):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(4000, 8))
    if case == "copies":
        points[::3] = points[0]
    else:  # distinct points, most of them at one end of many directions
        points = np.unique(rng.random((4000, 16)) < 0.05, axis=0).astype(float)
    distinct = np.unique(points, axis=0)
    for _ in range(8):
        assert np.bincount(leaves_of(fit_tree(points, 50, rng), distinct)).max() <= 60
