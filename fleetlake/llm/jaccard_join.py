"""Similarity join of texts by the Jaccard similarity of their word shingles.

The join is exact and proceeds in three steps.

1. Texts with equal shingle sets collapse into one node.
2. Each set is dealt by hash to more parts than two linked sets can differ in,
   so linked sets have several parts in common. Each set leaves out as many of
   its most frequent parts as it can do without. Nodes that share a part still
   form groups, which are small and hold every link.
3. Within a group, a signature tree finds the links. A tree node holds the
   combined bitmap and the size range of the sets below it. Two trees are
   walked together, and pairs of nodes whose largest possible overlap is too
   small are left out, as are those that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.components import components
from fleetlake.llm.shingles import ODD, mixed, shingle_sets
from fleetlake.llm.stored import stored

LEAF_SETS = 16
FAN_OUT = 8
# Shingles that one task holds at a time (8 bytes each).
TASK_SHINGLES = 4_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; linked from ``percent`` % similarity on."""

    words: int = 5
    percent: int = 80

    def linked(self, overlap, sizes):
        """Whether sets with this overlap and sum of sizes are linked."""
        return (100 + self.percent) * overlap >= self.percent * sizes


def size_classes() -> np.ndarray:
    """Least set size of each class; classes grow by half."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


CLASSES = size_classes()


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys such that two linked, unequal sets have enough of them in common.

    A set of s shingles differs from a linked larger one in at most
    s * (100 - percent) / percent of them. Dealt to more parts than that, the
    sets have equal parts. Each key comes with the size class that it is made
    for, and with the number of that class's shared keys which the set can do
    without: of linked sets, each has at least one more than that in common with
    the other. Sets with very few filled parts also get a key of their class.
    """
    keys, classes, spares = [shingles[:0]], [np.empty(0, np.int8)], [np.empty(0, np.int32)]
    smallest = -(-len(shingles) * percent // 100)
    low, high = np.searchsorted(CLASSES, [smallest, len(shingles)], "right") - 1
    for size_class in range(low, high + 1) if len(shingles) else ():
        differ = int(CLASSES[size_class + 1] - 1) * (100 - percent) // percent
        if differ:
            parts = np.uint64(differ + 3 + differ // 8)
            part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sums = np.add.reduceat(mixed(shingles ^ ODD[1]), first)
            own = mixed(sums + part[first] * ODD[2] + np.uint64(size_class))
            if len(first) <= differ:
                own = np.concatenate([own, mixed(np.array([size_class], np.uint64) * ODD[0])])
            keys.append(own)
            classes.append(np.full(len(own), size_class, np.int8))
            spares.append(np.full(len(own), max(0, len(first) - differ - 1), np.int32))
    return np.concatenate(keys), np.concatenate(classes), np.concatenate(spares)


class SignatureTree:
    """Bitmaps, size ranges and collisions of sets, and of groups of them.

    Level 0 holds the sets in ascending order of size. ``spare`` is how many
    shingles of a set fell on bits already taken: two sets share at most the
    bits they have in common plus the smaller spare.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array(list(map(len, sets)))
        bits = 1 << max(10, int(8 * sizes.max()).bit_length())
        marks = np.zeros((len(sets), bits // 64), np.uint64)
        flags = np.zeros(bits, bool)
        for row, own in enumerate(sets):
            at = (own >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
            flags[at] = True
            marks[row] = np.packbits(flags).view(np.uint64)
            flags[at] = False
        spare = sizes - np.bitwise_count(marks).sum(axis=1)
        self.levels = [(marks, sizes, sizes, spare)]
        self.width = [1]
        while len(self.levels[-1][0]) > 1:
            fan = LEAF_SETS if len(self.levels) == 1 else FAN_OUT
            marks, least, most, spare = self.levels[-1]
            first = np.arange(0, len(marks), fan)
            self.levels.append(
                (np.bitwise_or.reduceat(marks, first), np.minimum.reduceat(least, first), np.maximum.reduceat(most, first), np.maximum.reduceat(spare, first))
            )
            self.width.append(self.width[-1] * fan)

    def overlap(self, level: int, i, j) -> tuple[np.ndarray, np.ndarray]:
        """Largest possible overlap of nodes ``i`` and ``j``, and their least
        sum of sizes."""
        marks, least, most, spare = self.levels[level]
        shared = np.bitwise_count(marks[i] & marks[j]).sum(axis=-1) + np.minimum(spare[i], spare[j])
        return np.minimum(shared, np.minimum(most[i], most[j])), least[i] + least[j]


def spanning_links(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Linked pairs of ``sets`` that connect all sets which links connect, found
    by walking their signature tree against itself."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    tree, group, links = SignatureTree(sets), np.arange(len(sets)), []
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        width = tree.width[level]
        own, other = group[i * width : (i + 1) * width], group[j * width : (j + 1) * width]
        if (own == own[0]).all() and (other == own[0]).all() and level:
            continue
        if not similarity.linked(*tree.overlap(level, i, j)):
            continue
        if level > 1:
            fan = width // tree.width[level - 1]
            last = len(tree.levels[level - 1][0])
            below = lambda k: range(k * fan, min(last, (k + 1) * fan))
            pairs = [(level - 1, a, b) for a in below(i) for b in below(j) if a <= b]
            todo += sorted(pairs, key=lambda p: p[1] != p[2], reverse=True)  # a node with itself comes first
            continue
        a, b = np.meshgrid(np.arange(i * width, i * width + len(own)), np.arange(j * width, j * width + len(other)), indexing="ij")
        a, b = a[a < b], b[a < b]
        overlap, total = tree.overlap(0, a, b)
        able = np.flatnonzero(similarity.linked(overlap, total))
        for at in able[np.argsort(-overlap[able], kind="stable")]:
            x, y = a[at], b[at]
            if group[x] != group[y]:
                both = np.concatenate([sets[x], sets[y]])
                both.sort()
                if similarity.linked(int((both[1:] == both[:-1]).sum()), total[at]):
                    group[group == group[y]] = group[x]
                    links.append((int(order[x]), int(order[y])))
    return links


def _profiles_and_links(docs: DataFrame, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``n_shingles`` and ``node`` (a hash of the shingle set) of each
    row, and linked nodes ``a`` and ``b`` that connect all that links connect."""
    words, percent = similarity.words, similarity.percent

    def hashed(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
        for own in shingle_sets(batch.column("text").fill_null(""), words):
            yield mixed(np.sum(mixed(own ^ ODD[0]), keepdims=True) + np.uint64(len(own))).view(np.int64)[0] if len(own) else None, own

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), node) for node, own in hashed(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array([f[i] for f in found], pa.int64()) for i in range(2)]], ["doc_id", "n_shingles", "node"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}  # a task names the keys of equal sets once
        for batch in batches:
            found = [(*part_keys(own, percent), node) for node, own in hashed(batch) if not (node in seen or seen.add(node))]
            if found:
                keys, classes, spares = (np.concatenate([f[i] for f in found]) for i in range(3))
                nodes = np.repeat(np.array([f[3] for f in found]), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes), pa.array(classes), pa.array(spares)], ["key", "node", "class", "spare"])

    def link(task: pa.Table) -> pa.Table:
        task = task.combine_chunks().sort_by("group")
        nodes, groups = task["node"].to_numpy(), task["group"].to_numpy()
        sets = list(shingle_sets(task["text"].combine_chunks(), words))
        firsts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        links = [(first + a, first + b) for first, end in zip(firsts, [*firsts[1:], len(nodes)]) for a, b in spanning_links(sets[first:end], similarity)]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    rows = stored(texts.mapInArrow(profile, f"doc_id {kind}, n_shingles long, node long"), "profile")

    # Linked sets share more keys than either can do without, so each leaves out
    # its most frequent ones: those of passages that many texts have.
    with_key = Window.partitionBy("key")
    keys = texts.mapInArrow(parts, "key long, node long, class byte, spare int")
    keys = keys.repartition("key").dropDuplicates(["key", "node"])
    shared = keys.withColumn("nodes", F.count("*").over(with_key)).where("nodes > 1")
    place = F.row_number().over(Window.partitionBy("node", "class").orderBy(F.desc("nodes"), "key"))
    kept = shared.withColumn("place", place).where("place > spare")
    first = F.min("node").over(with_key)
    shared = kept.select("node", first.alias("first")).where("node <> first")
    groups = stored(components(shared.select(F.col("node").alias("a"), F.col("first").alias("b"))), "groups")

    # One text for each node in a group. Small groups share tasks; a large one
    # is cut into blocks, and every two blocks meet in a task.
    chosen = rows.join(groups, "node").groupBy("node", "n_shingles", F.col("component").alias("group")).agg(F.min("doc_id").alias("id"))
    chosen = stored(chosen, "chosen")
    half = TASK_SHINGLES // 2
    sizes = chosen.groupBy("group").agg(F.sum("n_shingles").alias("size"))
    sizes = sizes.select("group", F.ceil(F.col("size") / half).alias("blocks"))
    tasks = max(1, (chosen.agg(F.sum("n_shingles")).first()[0] or 0) * 4 // TASK_SHINGLES + 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.concat_ws(":", F.col("group"), F.least(other, F.col("block")), F.greatest(other, F.col("block"))),
    )
    own_tasks = F.filter(others, lambda t: F.element_at(F.split(t, ":"), 2) != F.element_at(F.split(t, ":"), 3))
    small = F.array(F.pmod(F.xxhash64("group"), F.lit(tasks)).cast("string"))
    dealt = chosen.join(sizes, "group").withColumn("block", block)
    dealt = dealt.select("node", "group", "id", F.when(F.col("blocks") > 1, own_tasks).otherwise(small).alias("tasks"))
    # The chosen ids grow with the corpus, so this is a shuffle join at any size.
    with_text = texts.join(dealt.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "group", F.explode("tasks").alias("task"), F.coalesce("text", F.lit("")).alias("text"))
    links = with_text.groupBy("task").applyInArrow(link, "a long, b long")
    return rows, links


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Pairs of linked documents with different shingle sets, ``doc_id`` and
    ``other_id``: enough to connect all that links connect. Documents with equal
    sets are represented by the smallest ``doc_id``."""
    rows, links = _profiles_and_links(docs, similarity)
    names = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
    first, second = (names.select(F.col("node").alias(side), F.col("id").alias(f"{side}_id")) for side in ("a", "b"))
    pairs = links.distinct().join(first, "a").join(second, "b")
    return pairs.select(F.least("a_id", "b_id").alias("doc_id"), F.greatest("a_id", "b_id").alias("other_id"))


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked if their shingle sets are similar enough; a component
    holds what links connect, and is named by its smallest ``doc_id``. Words
    are compared with A-Z in lower case. Texts without words, null ones
    included, are linked with nothing. Repeated rows are all returned. Only
    ``doc_id`` and ``text`` of ``docs`` are used.
    """
    rows, links = _profiles_and_links(docs, similarity)
    connected = components(links)
    rows = rows.join(connected, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
