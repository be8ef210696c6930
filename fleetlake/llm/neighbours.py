"""Approximate nearest neighbours by inner product in a forest of
random-projection trees.

Each inner node of a tree divides vectors by a random direction at the median.
The trees are fitted on a bounded sample of distinct vectors; every vector is
then filed under one leaf of each tree. A query visits the leaves of all trees
in one order, nearest cells first. Vectors met there are ranked by their exact
inner product.

How many leaves must be visited depends on the vectors and their number. It is
measured: some queries are compared with every vector, and as many leaves are
visited as hold the wanted share of their true neighbours.

Inner products depend on lengths, so vectors are scaled into the unit ball and
given one more component that puts them on its surface. Nearest by angle is
then largest by inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.shingles import mixed
from fleetlake.llm.stored import stored

TREES = 8
LEAF_ROWS = 512
# Leaves of a tree; those of larger tables hold more rows instead, as each query
# is sent to every leaf that it visits.
LEAVES = 256
# Rows of a leaf that one task scores; larger leaves are cut into blocks.
CELL_ROWS = 16_384
SAMPLE_ROWS = 50_000
# Share of the true neighbours to find, and the queries that it is measured on.
RECALL = 0.95
MEASURED_QUERIES = 100
# Queries scored at a time within a leaf.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Tree:
    """Nodes in breadth-first order: direction, median and children. A leaf has
    no children; its own number takes the place of the left one."""

    directions: np.ndarray
    medians: np.ndarray
    left: np.ndarray
    right: np.ndarray


def fit_tree(points: np.ndarray, leaf_points: int, rng: np.random.Generator) -> Tree:
    """A tree over the distinct ones of ``points`` with leaves of at most
    ``leaf_points`` of them."""
    points = np.unique(points, axis=0)
    nodes, todo = [], [np.arange(len(points))]
    while len(nodes) < len(todo):
        own = todo[len(nodes)]
        if len(own) <= leaf_points:
            nodes.append((np.zeros(points.shape[1]), 0.0, len(nodes), -1))
            continue
        a, b = rng.choice(own, 2, replace=False)
        direction = points[a] - points[b]
        at = points[own] @ direction
        median = np.median(at)
        if not (at > median).any():  # many lie farthest out together
            median = at[at < median].max()
        nodes.append((direction, float(median), len(todo), len(todo) + 1))
        todo += own[at <= median], own[at > median]
    return Tree(*[np.array(column) for column in zip(*nodes)])


def leaves_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of each point."""
    node = np.zeros(len(points), np.int64)
    while (inner := tree.right[node] >= 0).any():
        at = node[inner]
        above = np.einsum("ij,ij->i", points[inner], tree.directions[at]) > tree.medians[at]
        node[inner] = np.where(above, tree.right[at], tree.left[at])
    return node


def leaf_distances(tree: Tree, points: np.ndarray) -> np.ndarray:
    """How far each node's cell is from each point: the largest distance to a
    plane that lies between them."""
    sides = tree.directions @ points.T - tree.medians[:, None]
    far = np.zeros(sides.shape)
    for node in np.flatnonzero(tree.right >= 0):
        far[tree.left[node]] = np.maximum(far[node], sides[node])
        far[tree.right[node]] = np.maximum(far[node], -sides[node])
    return far


class Forest:
    """Trees whose nodes are numbered through; leaves are named by that number."""

    def __init__(self, trees: list[Tree]):
        self.trees = trees
        self.first = np.cumsum([0, *[len(tree.left) for tree in trees]])
        self.leaves = np.flatnonzero(np.concatenate([tree.right for tree in trees]) < 0)

    def own_leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point (columns) in each tree (rows)."""
        return np.array([first + leaves_of(tree, points) for first, tree in zip(self.first, self.trees)])

    def nearest_leaves(self, points: np.ndarray) -> np.ndarray:
        """All leaves in the order in which each point (rows) visits them."""
        far = np.concatenate([leaf_distances(tree, points) for tree in self.trees])[self.leaves]
        return self.leaves[np.argsort(far.T, axis=1, kind="stable")]


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled into the unit ball and lifted to its surface."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: not null, without
    null or non-finite components, not zero, and of the usual length.
    Repeated rows count once."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)).distinct()
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def best_of(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products, ties to smaller ids.

    ``rough`` holds the products from a matrix product, whose last bits may
    differ between equal vectors; those near the top are computed again.
    """
    rough = np.where(ids == query_id, -np.inf, rough)
    if len(rough) > k:
        kth = np.partition(rough, -k)[-k]
        near = np.flatnonzero(rough >= kth - 1e-9 * max(1.0, abs(kth)))
    else:
        near = np.arange(len(rough))
    near = near[ids[near] != query_id]
    exact = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return ids[near][order], exact[order]


def nearest(
    vectors: DataFrame,
    is_query: Column | None = None,
    k: int = 20,
    id_column: str = "vec_id",
    column: str = "embedding",
    trees: int = TREES,
    leaf_rows: int | None = None,
    visits: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision.

    ``is_query`` is a condition on ``id`` that picks the queries (default:
    all); every other row is a candidate. Ties go to smaller ids. The trees are
    fitted on at most ``sample_rows`` vectors, but hold every one. Each query
    visits as many leaves as the share ``recall`` of the true neighbours needs,
    or ``visits`` if given. Vectors that cannot be compared take no part (see
    ``usable``); an empty table gives no rows.
    """
    rows = stored(usable(vectors, id_column, column), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    longest = rows.agg(F.max(length)).first()[0]
    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"cell long, id long, vector {kind}"
    rows = rows.withColumn("id", F.col("id").cast("long"))
    # Of equal vectors, only those with the smallest ids can be among the k
    # nearest of any query (itself left out).
    same = Window.partitionBy("vector").orderBy("id")
    candidates = stored(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1), "candidates")
    distinct = candidates.where("n = 1")
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    rng = np.random.default_rng(0)
    points = _on_sphere(_matrix(sample["vector"]), longest) if count else np.zeros((1, 1))
    leaf_points = max(2, (leaf_rows or max(LEAF_ROWS, count // LEAVES)) * len(points) // max(1, count))
    context = rows.sparkSession.sparkContext
    forest = context.broadcast(Forest([fit_tree(points, leaf_points, rng) for _ in range(trees)]))
    queries = rows if is_query is None else rows.where(is_query)

    def unit(block: np.ndarray) -> np.ndarray:
        """Queries on the sphere; their length does not matter."""
        return np.column_stack([block / np.sqrt((block**2).sum(axis=1, keepdims=True)), np.zeros(len(block))])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, held = np.unique(forest.value.own_leaves(_on_sphere(_matrix(batch.column("vector")), longest)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(held)], ["leaf", "held"])

    # Blocks of each leaf.
    blocks = np.ones(forest.value.first[-1], np.int64)
    for leaf, held in candidates.select("vector").mapInArrow(sizes, "leaf long, held long").groupBy("leaf").agg(F.sum("held")).collect():
        blocks[leaf] = -(-held // CELL_ROWS)

    def file_under(cells_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]):
        """Rows repeated for each cell (leaf and block) that ``cells_of`` names."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(start, BLOCK_ROWS)
                    row, cell = cells_of(part)
                    # Queries with many cells leave in several batches.
                    for at in range(0, len(row), 64 * BLOCK_ROWS):
                        taken = part.take(pa.array(row[at : at + 64 * BLOCK_ROWS]))
                        yield pa.RecordBatch.from_arrays([pa.array(cell[at : at + 64 * BLOCK_ROWS], pa.int64()), *taken.columns], ["cell", "id", "vector"])

        return run

    def own_cells(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        leaves = forest.value.own_leaves(_on_sphere(_matrix(part.column("vector")), longest))
        dealt = mixed(part.column("id").to_numpy().view(np.uint64)) >> np.uint64(32)
        return np.tile(np.arange(part.num_rows), len(leaves)), ((leaves << 32) + dealt.astype(np.int64) % blocks[leaves]).ravel()

    def visited_cells(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        leaves = forest.value.nearest_leaves(unit(_matrix(part.column("vector"))))[:, :visits]
        row, leaf = np.repeat(np.arange(len(leaves)), leaves.shape[1]), leaves.ravel()
        copies = blocks[leaf]
        block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(row, copies), (np.repeat(leaf, copies) << 32) + block

    def score(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if held.num_rows and asking.num_rows:
            ids, matrix = held["id"].to_numpy(), _matrix(held["vector"])
            for start in range(0, asking.num_rows, BLOCK_ROWS):
                part = asking.slice(start, BLOCK_ROWS)
                queries = _matrix(part["vector"])
                for query_id, query, rough in zip(part["id"].to_pylist(), queries, queries @ matrix.T):
                    out.append((query_id, *best_of(ids, matrix, query_id, query, rough, k)))
        return pa.table(
            {
                "query_id": pa.array([o[0] for o in out], pa.int64()),
                "ids": pa.array([o[1] for o in out], pa.list_(pa.int64())),
                "scores": pa.array([o[2] for o in out], pa.list_(pa.float64())),
            }
        )

    def best(found: DataFrame) -> DataFrame:
        """The ``k`` best of the short lists that were found for each query."""
        pairs = F.transform(F.arrays_zip("ids", "scores"), lambda p: F.struct((-p["scores"]).alias("down"), p["ids"].alias("vec_id")))
        merged = found.select("query_id", pairs.alias("pairs")).groupBy("query_id").agg(F.flatten(F.collect_list("pairs")).alias("pairs"))
        # A vector is found at most once in each tree.
        top = F.slice(F.array_distinct(F.slice(F.array_sort("pairs"), 1, k * trees)), 1, k)
        return merged.select("query_id", F.posexplode(top).alias("at", "pair")).select(
            "query_id", (F.col("at") + 1).alias("rank"), "pair.vec_id", (-F.col("pair.down")).alias("score")
        )

    lists = "query_id long, ids array<long>, scores array<double>"

    def needed_visits() -> int:
        """Leaves to visit for the wanted share of some queries' true neighbours."""
        asked = queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED_QUERIES).select("id", "vector").toArrow()

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from score(pa.Table.from_batches([batch]), asked).to_batches()

        true = best(candidates.select("id", "vector").mapInArrow(compare, lists)).select("query_id", "vec_id").toArrow()
        if not true.num_rows:
            return 1
        near = candidates.where(F.col("id").isin(true["vec_id"].unique().to_pylist())).select("id", "vector").toArrow()
        leaves = dict(zip(near["id"].to_pylist(), forest.value.own_leaves(_on_sphere(_matrix(near["vector"]), longest)).T))
        # The place of every leaf in the order of each query.
        order = forest.value.nearest_leaves(unit(_matrix(asked["vector"])))
        place = np.zeros((len(order), len(blocks)), np.int64)
        np.put_along_axis(place, order, np.arange(order.shape[1])[None, :], axis=1)
        row = {query: at for at, query in enumerate(asked["id"].to_pylist())}
        first = [place[row[query], leaves[vector]].min() for query, vector in zip(true["query_id"].to_pylist(), true["vec_id"].to_pylist())]
        return int(np.quantile(first, recall, method="higher")) + 1

    visits = visits or needed_visits()
    held = candidates.select("id", "vector").mapInArrow(file_under(own_cells), schema).groupBy("cell")
    asking = queries.select("id", "vector").mapInArrow(file_under(visited_cells), schema).groupBy("cell")
    return best(held.cogroup(asking).applyInArrow(score, lists))
