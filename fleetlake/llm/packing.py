"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed from the longest to the
shortest, each into the open sequence that can still hold it under every
capacity and is left with the smallest weighted residual.

Pieces are dealt evenly into groups of bounded size, and each group is packed
by one task. A group leaves at most a few sequences partly filled, so the
total stays close to the fewest possible at any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.stored import stored
from fleetlake.llm.tokens import ID_TYPE, text_encoder

# Pieces that one task packs together.
GROUP_PIECES = 16_384


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each residual weighs.

    The default document and attention limits never bind before the token
    limit does. ``rule`` is ``"norm"`` (smallest weighted norm of what is left)
    or ``"dot"`` (largest weighted product of piece and what was left).
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights) / limits**2
    left = np.empty((3, max(1, len(lengths))))
    number = np.empty(len(left[0]), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_open = made = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=capacity.tokens)
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if need[2] > capacity.attention:
            raise ValueError("a single piece exceeds the attention capacity")
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            if capacity.rule == "norm":
                at = fits[np.argmin(scale @ rest[:, fits] ** 2)]
            else:
                at = fits[np.argmax((scale * need) @ left[:, fits])]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], number[at] = limits, made
            made += 1
        sequence[i], offset[i] = number[at], capacity.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < smallest or left[1, at] < 1:  # full: the last open one takes its place
            n_open -= 1
            left[:, at], number[at] = left[:, n_open], number[n_open]
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """Pieces of at most ``tokens`` ids of each document's ids and end id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        width = tokens * ID_TYPE.itemsize
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.id_bytes(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), width)):
                    part = ids[start : start + width]
                    rows.append(row)
                    pieces.append((piece, start // ID_TYPE.itemsize, len(part) // ID_TYPE.itemsize, zlib.crc32(part)))
            columns = list(zip(*pieces)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document into sequences of at most ``capacity.tokens`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Only
    documents longer than a sequence are cut. Returns a row for each piece
    with its place: ``sequence_id`` and the ``offset`` in it, gapless from 0.
    A null or empty text is a piece of its end id alone; repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, end_id, capacity.tokens), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["part"] * 2**32 + sequence, offset=offset).drop(columns="part")

    dealt = pieces.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("part").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
