"""Token ids in compressed files, written and read in parallel.

Documents are tokenized in ascending order of their ids and stored in
segments. A segment is one Parquet row with

- a frequency table shared by all its blocks (ids and their shares of
  ``2 ** bits`` slots),
- blocks of an asymmetric numeral system with a static table. A block's
  tokens are dealt to interleaved lanes that are coded in step. The lanes'
  states at its start and its words are a checkpoint: decoding can begin at
  any block, and blocks can be decoded in parallel,
- a checksum of each block's ids, and the documents' ids and lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlake.llm.batch_tokens import batch_encoder
from fleetlake.llm.tokens import ID_TYPE

SEGMENT_TOKENS = 2_000_000
BLOCK_TOKENS = 262_144
LANES = 1024
LOW = np.uint64(1 << 32)
WORD = np.uint64(32)

BLOCK = pa.struct([("n_tokens", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
TABLE_COLUMNS = "part int, segment int, n_tokens long, bits int, symbols binary, shares binary, lengths binary"
BLOCKS_COLUMN = "blocks array<struct<n_tokens: long, states: binary, words: binary, crc32: long>>"


def shares_of(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Table bits, the distinct ids, and each one's share (at least 1) of the slots."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = min(24, max(12, int(len(symbols)).bit_length() + 3))
    shares = 1 + counts * ((1 << bits) - len(symbols)) // max(1, counts.sum())
    if len(shares):
        shares[np.argmax(shares)] += (1 << bits) - shares.sum()
    return bits, symbols.astype(ID_TYPE), shares.astype(np.uint32)


def encode_block(at: np.ndarray, bits: int, shares: np.ndarray, lanes: int = LANES) -> tuple[bytes, bytes]:
    """States and words of a block, given as indexes into the table."""
    share = shares.astype(np.uint64)
    first = np.cumsum(share) - share
    shift, top = np.uint64(bits), np.uint64(64 - bits)
    state, flushed = np.full(lanes, LOW, np.uint64), []
    for start in range((len(at) - 1) // lanes * lanes, -1, -lanes):
        step = at[start : start + lanes]
        x, f = state[: len(step)], share[step]
        full = (x >> top) >= f
        flushed.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        whole = x // f
        state[: len(step)] = (whole << shift) + (x - whole * f) + first[step]
    return state.astype("<u8").tobytes(), b"".join(part.tobytes() for part in reversed(flushed))


def decode_block(n: int, states: bytes, words: bytes, bits: int, shares: np.ndarray) -> np.ndarray:
    """The indexes into the table that ``encode_block`` was given."""
    share = shares.astype(np.uint64)
    first = np.cumsum(share) - share
    slots = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
    state, stream = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4")
    shift, mask, lanes, read = np.uint64(bits), np.uint64((1 << bits) - 1), len(state), 0
    out = np.empty(n, np.uint32)
    for start in range(0, n, lanes):
        x = state[: n - start]
        slot = x & mask
        found = slots[slot]
        out[start : start + lanes] = found
        x = share[found] * (x >> shift) + slot - first[found]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | stream[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
    return out


def encode_segment(ids: np.ndarray, block_tokens: int = BLOCK_TOKENS, lanes: int = LANES) -> dict:
    """The table and the blocks of one segment's ids."""
    bits, symbols, shares = shares_of(ids)
    at = pc.index_in(pa.array(ids), pa.array(symbols)).to_numpy()
    blocks = []
    for start in range(0, len(ids), block_tokens):
        part = ids[start : start + block_tokens]
        states, words = encode_block(at[start : start + block_tokens], bits, shares, lanes)
        blocks.append({"n_tokens": len(part), "states": states, "words": words, "crc32": zlib.crc32(part.tobytes())})
    return {"n_tokens": len(ids), "bits": bits, "symbols": symbols.tobytes(), "shares": shares.astype("<u4").tobytes(), "blocks": blocks}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` if a block is damaged."""
    symbols, shares = np.frombuffer(segment["symbols"], ID_TYPE), np.frombuffer(segment["shares"], "<u4")
    parts = [np.empty(0, ID_TYPE)]
    for number, block in enumerate(segment["blocks"]):
        ids = symbols[decode_block(block["n_tokens"], block["states"], block["words"], segment["bits"], shares)]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"block {number} does not match its checksum")
        parts.append(ids)
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Tokenize ``docs`` in ascending ``doc_id`` order into a new folder ``path``.

    ``end_id`` follows each document. A null text counts as empty. Rows that
    repeat an id stand side by side, ordered by their text; null ids come
    first. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = batch_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            row = encode_segment(np.frombuffer(b"".join(texts), ID_TYPE))
            lengths = np.array([len(t) // ID_TYPE.itemsize for t in texts], "<i8").tobytes()
            values = [part, number, row["n_tokens"], row["bits"], row["symbols"], row["shares"], lengths]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [*[pa.array([v], t) for v, t in zip(values, types)], pa.array([row["blocks"]], pa.list_(BLOCK)), pa.array([doc_ids], pa.list_(id_type))],
                ["part", "segment", "n_tokens", "bits", "symbols", "shares", "lengths", "blocks", "doc_ids"],
            )

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.id_bytes(batch.column("text"))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // ID_TYPE.itemsize
                if size >= segment_tokens:
                    yield segment()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"{TABLE_COLUMNS}, {BLOCKS_COLUMN}, doc_ids array<{kind.simpleString()}>"
    files = ordered.mapInArrow(encode, schema)
    files.write.option("compression", "uncompressed").option("parquet.block.size", 32 << 20).parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in the files at ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and ``ids``, little-endian unsigned 32-bit
    integers. Without ``with_ids``, ids are decoded and summed up in the tasks
    but not returned.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row].as_py() for name in batch.schema.names if name != "doc_ids"}
                ids = decode_segment(segment)
                lengths = np.frombuffer(segment["lengths"], "<i8")
                ends = np.cumsum(lengths)
                doc_ids = batch.column("doc_ids")[row].values
                parts = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), segment["part"], np.int32)),
                        pa.array(np.full(len(lengths), segment["segment"], np.int32)),
                        doc_ids,
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(map(zlib.crc32, parts), pa.int64()),
                        pa.array(parts if with_ids else [None] * len(parts), pa.binary()),
                    ],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32", "ids"],
                )

    schema = T.StructType().add("part", "integer").add("segment", "integer").add("doc_id", kind).add("within", "long").add("n_tokens", "long").add("ids_crc32", "long").add("ids", "binary")
    # Ids before each segment: first those of earlier parts (one row for each
    # writing task), then those of earlier segments in its part.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before_part = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("segment")
    before = files.select("part", "segment", (F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("before")).join(before_part, "part")
    return (
        files.mapInArrow(decode, schema)
        .join(before, ["part", "segment"])
        .select("doc_id", (F.col("before_part") + F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
    )
