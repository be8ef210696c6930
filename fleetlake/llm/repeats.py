"""Removal of long byte strings that occur earlier in a corpus.

A suffix array over the whole corpus would show every repeated string, but
sorting all suffixes needs memory for all of them. Here they are sorted one
bucket at a time:

- A cover samples positions by content: each string of ``length`` bytes names
  the position in it with the smallest hash. Equal strings name it at the same
  distance from their start, so one sampled position settles the comparison of
  all strings that name it.
- Suffixes are dealt to buckets by the bytes at their sampled position.
  Sampled positions whose surroundings are equal as a whole are settled by a
  digest, and buckets with one surrounding hold no repeats.
- In the buckets that are left, the surroundings are ranked, the bytes from the
  sampled position on in one order and those before it in another. Two strings
    if the ranks agree on both sides as far as the strings reach.
- A bucket too large for one task, as that of a common phrase, is not ranked.
  Its strings are dealt out one by one, by a digest of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.shingles import mixed, powers, text_blocks
from fleetlake.llm.stored import stored

LENGTH = 100
# Bytes that are hashed at each position.
GRAM = 32
# Surroundings that one task ranks at a time.
TASK_ROWS = 150_000
# Strings of large buckets that are compared before they are dealt out.
BLOCK_STRINGS = 200_000


@lru_cache(maxsize=1)
def _values() -> np.ndarray:
    return np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)


def sampled(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Sampled positions of texts that lie end to end in ``data``.

    For each one: its text, position, first and last start of the strings that
    name it (all counted in ``data``), the hash of the bytes at the position,
    and a digest of all bytes of those strings.
    """
    starts = np.concatenate([[0], ends[:-1]])
    count = len(data) - length + 1
    if count <= 0 or (ends - starts).max() < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    power, inverse = powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_values()[data] * power[: len(data)], out=total[1:])
    grams = mixed((total[gram:] - total[:-gram]) * inverse[: len(data) - gram + 1])
    # The smallest hash in each window; among equal ones the leftmost counts.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, length - gram + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(count, bool)
    for end in ends:  # strings that would reach into the next text
        inside[max(0, end - length + 1) : end] = False
    change = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])]))
    last = np.concatenate([change[1:], [count]]) - 1
    change, last = change[inside[change]], last[inside[change]]
    position = at[change]
    digest = mixed((total[last + length] - total[change]) * inverse[change] + (last - change).astype(np.uint64))
    return np.searchsorted(ends, change, "right"), position, change, last, grams[position], digest


def _ranks(parts: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of bytes within their buckets, and for each row in that
    order the number of bytes it shares with the one before (-1: other bucket)."""
    keys = np.ascontiguousarray(np.pad(parts, ((0, 0), (0, -parts.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order = np.lexsort([*keys.T[::-1], bucket])
    ahead = parts[order]
    differ = ahead[1:] != ahead[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), parts.shape[1])
    shared[bucket[order][1:] != bucket[order][:-1]] = -1
    return order, np.concatenate([[-1], shared])


def repeated_starts(bucket: np.ndarray, place: np.ndarray, before: np.ndarray, after: np.ndarray, reach: np.ndarray, length: int) -> np.ndarray:
    """Which strings also start earlier, for each row and distance to its sampled
    position.

    ``before`` and ``after`` hold the bytes ahead of that position (backwards)
    and from it on; ``reach`` the least and the largest distance of each row's
    strings; ``place`` the order of the rows in the corpus.
    """
    found = np.zeros((len(bucket), before.shape[1] + 1), bool)
    (left, left_shared), (right, right_shared) = _ranks(before, bucket), _ranks(after, bucket)
    left_class, right_class = np.empty(len(bucket), np.int64), np.empty(len(bucket), np.int64)
    for distance in range(found.shape[1]):
        left_class[left] = np.cumsum(left_shared < distance)
        right_class[right] = np.cumsum(right_shared < length - distance)
        rows = np.flatnonzero((reach[:, 0] <= distance) & (distance <= reach[:, 1]))
        same = left_class[rows] * (len(bucket) + 1) + right_class[rows]
        order = np.lexsort([place[rows], same])
        head = np.concatenate([[True], same[order][1:] != same[order][:-1]])[: len(order)]
        first = place[rows][order][np.flatnonzero(head)][np.cumsum(head) - 1]
        found[rows[order], distance] = place[rows][order] > first
    return found


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) joined where they touch or overlap, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    until = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    head = np.concatenate([[True], spans[1:, 0] > until[:-1]])[: len(spans)]
    return np.column_stack([spans[head, 0], until[np.concatenate([head[1:], [True]])[: len(spans)]]])


def _later_copies(ids: np.ndarray, hashes: np.ndarray, places: np.ndarray, bucket: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Rows whose bucket and digest another row has that comes earlier by id,
    hash and place."""
    order = np.lexsort([places, hashes, ids, digest, bucket])
    head = np.ones(len(order), bool)
    head[1:] = (bucket[order][1:] != bucket[order][:-1]) | (digest[order][1:] != digest[order][:-1])
    first = order[np.flatnonzero(head)][np.cumsum(head) - 1] if len(order) else order
    return order[(ids[order] != ids[first]) | (hashes[order] != hashes[first]) | (places[order] != places[first])]


def dealt_strings(strings: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Strings given by id, hash, start and digest, to be compared by ``key``.

    Those that occur earlier among ``strings`` are ``sure`` to be repeats and get
    a key of their own, so that no key grows with every copy.
    """
    first: dict[bytes, tuple] = {}
    for *at, digest in strings:
        first[digest] = min(first.get(digest, tuple(at)), tuple(at))
    sure = [tuple(at) != first[digest] for *at, digest in strings]
    keys = [b"%d %d %d" % tuple(at) if known else digest for (*at, digest), known in zip(strings, sure)]
    columns = [pa.array([s[i] for s in strings], pa.int64()) for i in range(3)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.binary()), pa.array(sure, pa.bool_())], ["id", "hash", "start", "key", "sure"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same one.

    Strings never span documents and are judged on the texts as given. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, if asked for, the remaining bytes as ``kept``. Null
    texts count as empty. Repeated rows (equal id and text) are one document and
    all get its result; texts that share an id are ordered by a hash; null ids
    come last. Other columns of ``docs`` are ignored. ``length`` may exceed
    ``gram`` by at most 255; other values raise ``ValueError``.
    """
    if not 0 <= length - gram <= 255:  # distances are stored in 8 bits
        raise ValueError(f"length must be from {gram} to {gram + 255} for a gram of {gram} bytes, not {length}")
    text = F.coalesce("text", F.lit(""))
    last_id = F.lit(2**63 - 1)
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), last_id).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    reach = length - gram + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, ends in text_blocks(batch.column("text")):
                own, at, first, last, bucket, digest = sampled(data, ends, length, gram)
                base = np.concatenate([[0], ends])[own]
                place = ((first - base) << 16) | ((last - first) << 8) | (at - first)
                key = batch.select(["id", "hash"]).take(pa.array(own + start))
                # What occurs earlier in this very block is a repeat for sure.
                # It gets a bucket of its own, so that no bucket grows with
                # every copy of a passage; equal bucket and digest mark it.
                sure = _later_copies(key.column("id").to_numpy(), key.column("hash").to_numpy(), place, bucket, digest)
                bucket[sure] = digest[sure] = mixed(digest[sure] + place[sure].astype(np.uint64) * digest[sure])
                yield pa.RecordBatch.from_arrays(
                    [*key.columns, pa.array(place), pa.array(bucket.view(np.int64)), pa.array(digest.view(np.int64))], ["id", "hash", "place", "bucket", "digest"]
                )

    anchors = rows.select("id", "hash", "text").mapInArrow(sample, "id long, hash long, place long, bucket long, digest long")
    in_bucket = Window.partitionBy("bucket")
    ranked = Window.partitionBy("bucket", "digest").orderBy("id", "hash", "place")
    judged = anchors.withColumn("rank", F.rank().over(ranked)).withColumn("alone", F.min("digest").over(in_bucket) == F.max("digest").over(in_bucket))
    # Later copies of a surrounding are repeats as a whole; first ones must be
    # compared with the others in their bucket.
    judged = judged.withColumn("whole", F.expr("rank > 1 or bucket = digest")).where("whole or not alone")
    judged = judged.groupBy("id", "hash").agg(F.collect_set(F.struct("place", "bucket", "whole")).alias("marks"))
    touched = stored(rows.select("id", "hash", "text").join(judged, ["id", "hash"]), "touched")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                marks = batch.column("marks")[row].values
                place, bucket = marks.field("place").to_numpy(), marks.field("bucket").to_numpy()
                open_ = ~marks.field("whole").to_numpy(zero_copy_only=False) & ~np.isin(bucket, large)
                if not open_.any():
                    continue
                place, bucket = place[open_], bucket[open_]
                data = batch.column("text")[row].as_buffer().to_pybytes()
                first, extent = place >> 16, (place >> 8) & 255
                parts = [data[a : a + n + length] for a, n in zip(first.tolist(), extent.tolist())]
                key = batch.select(["id", "hash"]).take(pa.array(np.full(len(parts), row)))
                yield pa.RecordBatch.from_arrays([*key.columns, pa.array(place), pa.array(bucket), pa.array(parts, pa.binary())], ["id", "hash", "place", "bucket", "bytes"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of surroundings in large buckets."""
        out = []
        for batch in batches:
            for row in range(batch.num_rows):
                marks = batch.column("marks")[row].values
                own = ~marks.field("whole").to_numpy(zero_copy_only=False) & np.isin(marks.field("bucket").to_numpy(), large)
                if not own.any():
                    continue
                data, key = batch.column("text")[row].as_buffer().to_pybytes(), (batch.column("id")[row].as_py(), batch.column("hash")[row].as_py())
                for place in marks.field("place").to_numpy()[own].tolist():
                    for start in range(place >> 16, (place >> 16) + ((place >> 8) & 255) + 1):
                        out.append((*key, start, hashlib.blake2b(data[start : start + length], digest_size=16).digest()))
                    if len(out) >= BLOCK_STRINGS:
                        yield dealt_strings(out)
                        out = []
        if out:
            yield dealt_strings(out)

    def compare(task: pa.Table) -> pa.Table:
        task = task.sort_by([("id", "ascending"), ("hash", "ascending"), ("place", "ascending")]).combine_chunks()
        ids, hashes, places = (task[name].to_numpy() for name in ("id", "hash", "place"))
        first, extent, lead = places >> 16, (places >> 8) & 255, places & 255
        column = task["bytes"].combine_chunks()
        size = extent + length
        data = np.frombuffer(b"".join(column.to_pylist()) + bytes(length), np.uint8)
        anchor = np.cumsum(size) - size + lead
        after = data[np.minimum(anchor[:, None] + np.arange(length), len(data) - 1)] * (np.arange(length) < (size - lead)[:, None])
        before = data[np.maximum(anchor[:, None] - 1 - np.arange(reach - 1), 0)] * (np.arange(reach - 1) < lead[:, None])
        changes = np.concatenate([[0], (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]) | (places[1:] != places[:-1])])
        found = repeated_starts(task["bucket"].to_numpy(), np.cumsum(changes), before, after, np.column_stack([lead - extent, lead]), length)
        # Runs of repeated starts, as spans of bytes.
        wide = np.zeros((len(found), found.shape[1] + 2), np.int8)
        wide[:, 1:-1] = found[:, ::-1]
        row, low = np.nonzero(np.diff(wide, axis=1) == 1)
        _, high = np.nonzero(np.diff(wide, axis=1) == -1)
        start = first[row] + lead[row] - (found.shape[1] - 1) + low
        return pa.table({"id": ids[row], "hash": hashes[row], "start": start, "end": start + (high - low - 1) + length})

    open_rows = touched.select(F.sum(F.size(F.filter("marks", lambda m: ~m["whole"])))).first()[0] or 0
    large = np.empty(0, np.int64)
    if open_rows > TASK_ROWS:
        buckets = touched.select(F.explode(F.filter("marks", lambda m: ~m["whole"])["bucket"]).alias("bucket"))
        large = np.array([r.bucket for r in buckets.groupBy("bucket").count().where(F.col("count") > TASK_ROWS).collect()], np.int64)
    task = F.pmod(F.xxhash64("bucket"), F.lit(open_rows // TASK_ROWS + 1))
    contexts = touched.mapInArrow(surroundings, "id long, hash long, place long, bucket long, bytes binary")
    spans = contexts.groupBy(task.alias("task")).applyInArrow(compare, "id long, hash long, start long, end long")
    if len(large):
        earlier = F.rank().over(Window.partitionBy("key").orderBy("id", "hash", "start")) > 1
        single = touched.mapInArrow(strings, "id long, hash long, start long, key binary, sure boolean").withColumn("earlier", earlier)
        spans = spans.unionByName(single.where("sure or earlier").select("id", "hash", "start", (F.col("start") + length).alias("end")))
    spans = spans.groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                data = batch.column("text")[row].as_buffer().to_pybytes()
                marks, more = batch.column("marks")[row].values, batch.column("spans")[row].values
                place = marks.field("place").to_numpy()[marks.field("whole").to_numpy(zero_copy_only=False)]
                found = [np.column_stack([place >> 16, (place >> 16) + ((place >> 8) & 255) + length])]
                if more is not None:
                    found.append(np.column_stack([more.field("start").to_numpy(), more.field("end").to_numpy()]))
                runs = merged(np.concatenate(found))
                edges = [0, *runs.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            types = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), *[pa.array([o[i] for o in out], t) for i, t in enumerate(types)]],
                ["id", "hash", "removed", "runs", "sha", "rest"],
            )

    results = touched.join(spans, ["id", "hash"], "left").select("id", "hash", "text", "marks", "spans")
    results = results.mapInArrow(cut, "id long, hash long, removed long, runs long, sha string, rest binary").dropDuplicates(["id", "hash"])
    content = F.encode("text", "UTF-8")
    whole = rows.select("doc_id", "id", "hash", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(content, 256).alias("own"), *[content.alias("all")] * with_text)
    return whole.join(results, ["id", "hash"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "own").alias("kept_sha256"),
        *([F.coalesce("rest", "all").alias("kept")] if with_text else []),
    )
