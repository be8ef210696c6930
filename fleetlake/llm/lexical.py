"""Ranked lexical search: the documents that fit each of many short texts best.

A document is a vector of impacts, one for each term that any item asks for; its
score for an item is an inner product. The search prunes by lengths:

1. Vectors are ordered by length and cut into buckets.
2. By the inequality of Cauchy and Schwarz, an item skips all vectors that are
   too short to reach the scores that it has found already.
3. Within a bucket, an item's weightiest coordinates are added up. What the others
   can add is bounded by the length that is left and by their largest values.
   Documents are taken by falling bound, until none reaches the scores found.
4. Those taken are scored exactly, in integers.

The longest vectors are searched first, so that every task starts with scores to
beat. Items are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.stored import stored

# A-Z count as a-z; all other ASCII characters but digits and letters end a term.
LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))
# Text whose terms are held at a time, and item text that is searched at a time.
TEXT_BYTES = 1 << 20
ITEM_BYTES = 8 << 20
BUCKET_ROWS = 2048
# Vectors that are searched before all others.
FIRST_ROWS = 2 * BUCKET_ROWS
# Share of the largest possible score whose coordinates are added up to bound the
# scores, and documents scored between two looks at the bound.
ADDED_SHARE = 0.9
SCORED_ROWS = 64
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a bounded number at a time."""
    start = 0
    while start < len(text):
        part = text[start : start + TEXT_BYTES].translate(LETTERS)
        start += len(part)
        while start < len(text) and part[-1:] != b" ":  # finish the last term
            more = text[start : start + 64].translate(LETTERS)
            cut = more.find(b" ") + 1 or len(more)
            part += more[:cut]
            start += cut
        yield part.split()


def _binary(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


@dataclass(frozen=True)
class Items:
    """A block of items: their ids, and the distinct terms of each by number with
    how often it has them."""

    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    numbers: dict[bytes, int]

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        numbers: dict[bytes, int] = {}
        own, repeats = [], []
        for text in _binary(table["text"].combine_chunks()):
            found = Counter(numbers.setdefault(term, len(numbers)) for part in terms(text) for term in part)
            own.append(np.fromiter(found.keys(), np.int64, len(found)))
            repeats.append(np.fromiter(found.values(), np.int64, len(found)))
        return cls(table["item_id"].to_pylist(), own, repeats, numbers)


class Bucket:
    """Vectors in falling order of length, by document and by coordinate."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        self.length = batch.column("length").to_numpy()
        at, value = batch.column("terms"), batch.column("impacts")
        self.ends = np.cumsum(at.value_lengths().to_numpy())
        self.at, self.value = at.flatten().to_numpy(), value.flatten().to_numpy()
        self.order = np.argsort(self.at, kind="stable")
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.ends, prepend=0))[self.order]
        self.first = np.searchsorted(self.at[self.order], np.arange(width + 1))
        # The largest impact of each term.
        self.peak = np.zeros(width, np.int64)
        held = np.flatnonzero(np.diff(self.first))
        self.peak[held] = np.maximum.reduceat(self.value[self.order], self.first[held])

    def coordinate(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that have ``term``, and their impacts."""
        own = slice(self.first[term], self.first[term + 1])
        return self.row[own], self.value[self.order[own]].astype(np.float64)

    def score(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``; ``wanted`` has the repeats of every term."""
        starts = np.concatenate([[0], self.ends])
        spans = [slice(starts[row], starts[row + 1]) for row in rows]
        return np.array([int((wanted[self.at[span]] * self.value[span]).sum()) for span in spans], np.int64)


@dataclass
class Best:
    """The ``k`` best documents found for an item; equal scores go to smaller ids."""

    k: int
    least: int = 1
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        order = order[scores[order] >= self.least][: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search_bucket(bucket: Bucket, own: np.ndarray, repeats: np.ndarray, wanted: np.ndarray, best: Best) -> None:
    """Add the documents of ``bucket`` that can be among the ``best`` of an item."""
    slack = 1 + 1e-9  # bounds are computed in doubles
    most = repeats * bucket.peak[own]
    order = np.argsort(-most, kind="stable")[: np.count_nonzero(most)]
    asked = math.sqrt(float((repeats[order] ** 2).sum()))
    long_enough = int(np.searchsorted(-bucket.length * asked * slack, -best.least, "right"))
    if not long_enough or most.sum() < best.least:
        return
    added = int(np.searchsorted(np.cumsum(most[order]), ADDED_SHARE * most.sum())) + 1
    sure, used = np.zeros(len(bucket.ids)), np.zeros(len(bucket.ids))
    for at in order[:added]:
        rows, impacts = bucket.coordinate(own[at])
        sure[rows] += repeats[at] * impacts
        used[rows] += impacts**2
    rest = order[added:]
    by_length = math.sqrt(float((repeats[rest] ** 2).sum())) * np.sqrt(np.maximum(bucket.length**2 * slack - used, 0))
    bound = (sure + np.minimum(by_length, float(most[rest].sum())))[:long_enough] * slack
    able = np.flatnonzero(bound >= best.least)
    able = able[np.argsort(-bound[able], kind="stable")]
    for start in range(0, len(able), SCORED_ROWS):
        rows = able[start : start + SCORED_ROWS]
        if bound[rows[0]] < best.least:
            return
        best.add(bucket.score(rows, wanted), bucket.ids[rows])


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` (all terms, with repeats), and ``terms`` and
    ``counts`` of those that are in ``numbers``."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, ends, own, counts = [], [0], [], []
            for text in _binary(batch.column("text")):
                size, found = 0, Counter()
                for part in terms(text):
                    size += len(part)
                    found.update(map(number, part))
                found.pop(None, None)
                sizes.append(size)
                own.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(own))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (own, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def impact_vectors(counts: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """``doc_id``, ``length``, ``terms`` and ``impacts`` of documents with any."""
    weight = counts.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, tf = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            held = own.value_lengths().to_numpy()
            m = 75 + 25 * batch.column("n_terms").to_numpy() * documents // total
            impacts = weight.value[own.flatten().to_numpy()] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, held)))
            ends = np.concatenate([[0], np.cumsum(held)])
            length = np.array([math.sqrt(float((impacts[a:b].astype(np.float64) ** 2).sum())) for a, b in zip(ends[:-1], ends[1:])])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length, pa.float64()), own, lists], ["doc_id", "length", "terms", "impacts"])

    return counts.where(F.size("terms") > 0).mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item`` (its number in the block), ``doc_id`` and ``score`` of the best."""
    counts = stored(term_counts(docs, items.numbers), "term_counts")
    documents, total = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.zeros(len(items.numbers), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    # Ids spread vectors of one length, such as those of copies, over many tasks.
    ordered = impact_vectors(counts, weights, documents, total).repartitionByRange(F.desc("length"), "doc_id")
    vectors = stored(ordered.sortWithinPartitions(F.desc("length")), "impact_vectors")
    context = docs.sparkSession.sparkContext
    asked = context.broadcast(items)

    def searched(rows: DataFrame, least: dict[int, int]) -> DataFrame:
        floors = context.broadcast(least)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = asked.value
            best = [Best(k, floors.value.get(item, 1)) for item in range(len(items.ids))]
            wanted = np.zeros(len(items.numbers), np.int64)
            for batch in batches:
                for start in range(0, batch.num_rows, BUCKET_ROWS):
                    bucket = Bucket(batch.slice(start, BUCKET_ROWS), len(wanted))
                    for own, repeats, found in zip(items.terms, items.repeats, best):
                        if len(own):
                            wanted[own] = repeats
                            search_bucket(bucket, own, repeats, wanted, found)
                            wanted[own] = 0
            item = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
            ids, scores = (np.concatenate([np.empty(0, np.int64), *columns]) for columns in ([b.ids for b in best], [b.scores for b in best]))
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

        return rows.mapInArrow(run, "item long, doc_id long, score long")

    first = searched(vectors.orderBy(F.desc("length")).limit(FIRST_ROWS), {})
    least = first.groupBy("item").agg(F.min("score"), F.count("*").alias("found")).where(F.col("found") == k).collect()
    return searched(vectors, {row[0]: row[1] for row in least})


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Rare terms weigh more, and repeats of a term count less the longer
    the document is. Documents without a common term are left out; equal scores
    go to smaller ids, null ones last. Texts that are null or have no terms are
    found by no item and find nothing. Repeated items count once, repeated
    documents each time.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = []
    for block in range(blocks):
        own = Items.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = _search(docs, own, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        kind = items.schema["item_id"].dataType.simpleString()
        names = items.sparkSession.createDataFrame(list(enumerate(own.ids)), f"item long, item_id {kind}")
        found.append(top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
