"""Hard negatives for contrastive training: rows of another label that are nearly
as close to an anchor as its positives.

Candidates are written in blocks along a Hilbert curve, so that a block holds
neighbours, each with the least and largest value of every dimension (its zone).
All that is searched for is stated as windows: an anchor, the range in which its
score must lie, and whether the label must be its own. Interval arithmetic on a
zone bounds the scores of a block, which is read only for windows that it can
serve. Each search first reads the anchors' own blocks; what it finds there
narrows the windows for all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.stored import stored
from fleetlake.session import work_dir

# The curve runs through the dimensions that vary most; the key has 64 bits.
CURVE_DIMENSIONS = 16
CURVE_BITS = 4
BLOCK_ROWS = 512
# Anchors searched at a time, and windows compared with a block at a time.
ANCHOR_ROWS = 8192
WINDOW_ROWS = 1024
# Components are kept within this range, so that scores fit a long.
LARGEST = 1 << 27
FAR = np.iinfo(np.int64).max


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) on a grid with ``bits``
    bits in each dimension; their product is at most 64.

    From the highest bit down, each cell's own turn and reflection of the curve
    is undone, which leaves the Gray code of the place.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            upper = (axis >> np.uint64(bit)) & one == one
            swap = np.where(upper, 0, (axes[0] ^ axis) & below).astype(np.uint64)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ swap ^ np.where(upper, below, 0).astype(np.uint64)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << one) | (((axis ^ turn) >> np.uint64(bit)) & one)
    return key


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``.

    Rows with a null, a non-finite component or another length than most take no
    part; repeated rows count once.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    rows = rows.where("id is not null and label is not null and vector is not null").where(~bad)
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    rows = rows.withColumn("vector", whole).distinct()
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def write_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks along the curve: ``low`` and ``high`` (the zone),
    ``labels`` in the block, and its ``ids``, ``own_labels`` and ``vectors``."""
    spread = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x"), F.stddev_pop("x")).collect()
    spread = sorted((row for row in spread if row[2]), key=lambda row: (-row[2], row[0]))[:CURVE_DIMENSIONS]
    at, mean, width = (np.array([row[i] for row in spread]) for i in range(3))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = 1 << (CURVE_BITS - 1)
        for batch in batches:
            key = np.zeros(batch.num_rows, np.uint64)
            if len(at) and batch.num_rows:
                cells = np.floor((_matrix(batch.column("vector"))[:, at] - mean) / width * (half / 2)) + half
                key = hilbert_keys(np.clip(cells, 0, 2 * half - 1), CURVE_BITS)
            signed = (key ^ np.uint64(1 << 63)).view(np.int64)  # in the same order
            yield pa.RecordBatch.from_arrays([pa.array(signed), *batch.columns], ["key", *batch.schema.names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors, labels = _matrix(part.column("vector")), part.column("label").to_numpy()
                row = {
                    "block": number, "low": vectors.min(axis=0), "high": vectors.max(axis=0), "labels": np.unique(labels),
                    "ids": part.column("id").to_numpy(), "own_labels": labels, "vectors": vectors.ravel(),
                }
                yield pa.RecordBatch.from_pylist([row])
                number += 1

    placed = rows.mapInArrow(place, "key long, id long, label long, vector array<int>")
    placed = placed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").drop("key")
    schema = "block long, low array<int>, high array<int>, labels array<long>, ids array<long>, own_labels array<long>, vectors array<int>"
    return stored(placed.mapInArrow(cut, schema), "blocks")


@dataclass
class Windows:
    """Searches for rows with a score from ``low`` to ``high`` for an anchor.
    ``anchor`` is the number of its row in ``ids``, ``labels`` and ``vectors``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def served_by(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Windows that rows within a zone and with these labels can serve."""
        up, down = np.maximum(self.vectors, 0).astype(np.float64), np.minimum(self.vectors, 0).astype(np.float64)
        most, least = up @ high + down @ low, up @ low + down @ high
        slack = 1e-9 * (1 + np.maximum(abs(most), abs(least)))
        own = np.isin(self.labels, labels)
        able = own if self.same_label else ~own | (len(labels) > 1)
        return np.flatnonzero(able[self.anchor] & ((most + slack)[self.anchor] >= self.low) & ((least - slack)[self.anchor] <= self.high))


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    largest = float(abs(anchors).max(initial=0)) * float(abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (anchors.astype(kind) @ vectors.T.astype(kind)).astype(np.int64)


def first_of_each(window: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each window, ties to smaller ids, and their ranks."""
    order = np.lexsort((ids, -score, window))
    window = window[order]
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    order = order[rank < k]
    return window[rank < k], ids[order], score[order], rank[rank < k]


def _search(blocks: DataFrame, windows: Windows, k: int, own_blocks: bool) -> pa.Table:
    """``window``, ``id`` and ``score`` of the ``k`` best rows of each window, in
    all blocks or only in those that hold the window's anchor."""
    asked = blocks.sparkSession.sparkContext.broadcast(windows)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zones = zip(batch.column("block").to_pylist(), _matrix(batch.column("low")), _matrix(batch.column("high")), batch.column("labels"))
            read = [block for block, low, high, labels in zones if len(asked.value.served_by(low, high, labels.values.to_numpy()))]
            yield pa.RecordBatch.from_arrays([pa.array(read, pa.int64())], ["block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = asked.value
        least = windows.low.copy()
        found = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for row in range(batch.num_rows):
                low, high, labels, ids, own_labels, vectors = (
                    batch.column(name)[row].values.to_numpy() for name in ("low", "high", "labels", "ids", "own_labels", "vectors")
                )
                served = windows.served_by(low, high, labels)
                if own_blocks:
                    served = served[np.isin(windows.ids, ids)[windows.anchor[served]]]
                new = [found]
                for start in range(0, len(served), WINDOW_ROWS):
                    some = served[start : start + WINDOW_ROWS]
                    anchors, at = np.unique(windows.anchor[some], return_inverse=True)
                    score = scores(windows.vectors[anchors], vectors.reshape(len(ids), -1))
                    fits = (windows.labels[anchors][:, None] == own_labels) == windows.same_label
                    fits &= windows.ids[anchors][:, None] != ids
                    score = score[at]
                    window, column = np.nonzero(fits[at] & (score >= least[some][:, None]) & (score <= windows.high[some][:, None]))
                    new.append([some[window], ids[column], score[window, column]])
                *found, rank = first_of_each(*map(np.concatenate, zip(*new)), k)
                full = rank == k - 1
                least[found[0][full]] = found[2][full]
        yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["window", "id", "score"])

    if not own_blocks:
        chosen = stored(blocks.select("block", "low", "high", "labels").mapInArrow(choose, "block long"), "chosen_blocks")
        blocks = blocks.join(chosen, "block", "left_semi")
    rows = blocks.drop("block").mapInArrow(read, "window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).toArrow().sort_by([("window", "ascending"), ("rank", "ascending")])


def best_in_windows(blocks: DataFrame, windows: Windows, k: int) -> pa.Table:
    """``window``, ``id``, ``score`` and ``rank`` of the ``k`` best rows of each."""
    near = _search(blocks, windows, k, own_blocks=True)
    kth = near.filter(pc.equal(near["rank"], k))
    windows.low[kth["window"].to_numpy()] = kth["score"].to_numpy()
    return _search(blocks, windows, k, own_blocks=False)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``id``. Scores are inner products of components
    ``floor(scale * x)``. An anchor's positives are the ``positives`` best rows of
    its label. The negatives of a positive are the ``negatives`` best rows of other
    labels with at least ``least_percent`` % of its score and at most all of it.
    Ties go to smaller ids. Fewer rows, or none, are returned where fewer fit; see
    ``usable_rows`` for rows that take no part.
    """
    spark = vectors.sparkSession
    rows = stored(usable_rows(vectors, scale), "vectors")
    blocks = write_blocks(rows)
    anchors = rows.where(is_anchor)
    rounds = anchors.count() // ANCHOR_ROWS + 1
    path = work_dir(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(rounds):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).toArrow()
        if not own.num_rows:
            continue
        ids, labels, matrix = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"])
        every = np.arange(len(ids))
        near = best_in_windows(blocks, Windows(ids, labels, matrix, every, np.full(len(ids), -FAR), np.full(len(ids), FAR), True), positives)
        anchor, positive, score = (near[name].to_numpy() for name in ("window", "id", "score"))
        low = -(-least_percent * score // 100)
        found = best_in_windows(blocks, Windows(ids, labels, matrix, anchor, low, score.copy(), False), negatives)
        window = found["window"].to_numpy()
        result = pa.table(
            [ids[anchor[window]], positive[window], found["rank"].cast(pa.int32()), found["id"], score[window], found["score"]],
            names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
        )
        spark.createDataFrame(result, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
