"""Token counts of whole texts, long ones encoded in overlapping chunks.

A tokenizer's memory grows with the text it is given. Texts longer than a
chunk are therefore encoded chunk by chunk. Neighbouring chunks overlap, and
the two encodings are joined at a boundary where both of them start a word at
the same blank and agree on the tokens around it. If an overlap holds no such
boundary it is widened, at last to the rest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tokens import ID_TYPE, TextEncoder, text_encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Tokens on either side of a boundary that both encodings must share.
AGREEING_TOKENS = 4


def _tokens(encoder: TextEncoder, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and starting characters (in the whole text) of ``text[start:end]``."""
    found = encoder.encode_whole(text[start:end])
    offsets = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
    return np.array(found.ids, ID_TYPE), offsets + start


def _boundary(text: str, low: int, high: int, left, right) -> tuple[int, int] | None:
    """Where the left tokens can stop and the right ones go on, if anywhere in
    ``text[low:high]``: indexes into the two token lists."""
    (left_ids, left_at), (right_ids, right_at) = left, right
    middle = (low + high) // 2
    spots = [i for i in range(low + 1, high - 1) if text[i] in " \n" and not text[i - 1].isspace() and not text[i + 1].isspace()]
    for spot in sorted(spots, key=lambda i: abs(i - middle)):
        i, j = int(np.searchsorted(left_at, spot)), int(np.searchsorted(right_at, spot))
        n = AGREEING_TOKENS
        if i >= n and j >= n and np.array_equal(left_ids[i - n : i + n], right_ids[j - n : j + n]) and np.array_equal(
            left_at[i - n : i + n], right_at[j - n : j + n]
        ):
            return i, j
    return None


def chunked_ids(encoder: TextEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids of ``text``, encoded at most about ``chunk`` characters at a time.

    Equal to encoding the text whole. Only a stretch without any usable
    boundary makes a chunk longer.
    """
    if not encoder.by_word:
        return np.array(encoder.encode_whole(text).ids, ID_TYPE)
    parts, end = [], min(chunk, len(text))
    left = _tokens(encoder, text, 0, end)
    left_start = 0
    while end < len(text):
        width = overlap
        while True:
            low = max(left_start, end - width)
            next_end = min(len(text), low + max(chunk, 2 * width))
            right = _tokens(encoder, text, low, next_end)
            cut = _boundary(text, low, end, left, right)
            if cut:
                parts.append(left[0][: cut[0]])
                left, left_start, end = (right[0][cut[1] :], right[1][cut[1] :]), low, next_end
                break
            if low == left_start:
                # The chunk has no boundary at all: take it together with the next.
                end = min(len(text), 2 * end - left_start)
                start = int(left[1][0]) if parts else 0
                while start > 0 and text[start - 1].isspace():
                    start -= 1
                left, left_start = _tokens(encoder, text, start, end), start
                break
            width *= 2
    return np.concatenate([*parts, left[0]])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Bytes and tokens of each text, and whether the tokens exceed ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    is returned for each row given, repeated ones included. A null text counts
    as empty: no bytes and no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            sizes = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                ids = len(encoder.id_bytes(text)) // ID_TYPE.itemsize if len(text) <= chunk else len(chunked_ids(encoder, text, chunk, overlap))
                sizes.append(ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
