"""Hashes of word sequences, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed together.
BLOCK_BYTES = 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits well mixed (a bijection on 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, A-Z as a-z, and which bytes are blanks
    (space, tabs and line breaks)."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    blank = np.zeros(256, bool)
    blank[[0x20, *range(0x09, 0x0E)]] = True
    return values, blank


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = int(ODD[0])
    inverse = pow(base, -1, 2**64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]), dtype=np.uint64) for b in (base, inverse))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie end to end in ``data``, and the
    number of words up to each text's end."""
    values, blank = _byte_values()
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~blank[data]
    before = np.concatenate([[False], inside[:-1]])
    before[ends] = False  # a text's first byte continues no word
    first = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[ends[ends > 0] - 1] = False
    last = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = powers(size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)], dtype=np.uint64)])
    words = mixed((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
    return words, np.searchsorted(first, ends)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts that lie end to end, about ``BLOCK_BYTES`` at a time: the number of
    the first one, their UTF-8 bytes and where each text ends in them."""
    texts = texts.cast(pa.large_binary())
    start = 0
    while start < len(texts):
        at = np.frombuffer(texts.buffers()[1], np.int64, min(4096, len(texts) - start) + 1, (texts.offset + start) * 8)
        count = max(1, int(np.searchsorted(at[1:] - at[0], BLOCK_BYTES)))
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[count]]
        yield start, data, at[1 : count + 1] - at[0]
        start += count


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its sequences of ``words``
    words (a shorter text is one sequence; without words there is none)."""
    for _, data, ends in text_blocks(texts):
        hashes, upto = _word_hashes(data, ends)
        factors = ODD[0] * (2 * np.arange(1, words + 1, dtype=np.uint64) + np.uint64(1))
        joined = sum((hashes[i : max(i, len(hashes) - words + 1 + i)] * factors[i] for i in range(words)), np.uint64(0))
        joined = mixed(joined) if len(hashes) >= words else hashes[:0]
        low = 0
        for high in upto:
            if high - low >= words:
                yield np.unique(joined[low : high - words + 1])
            elif high > low:
                yield mixed(np.sum(hashes[low:high] * factors[: high - low], keepdims=True) + np.uint64(high - low))
            else:
                yield hashes[:0]
            low = high
