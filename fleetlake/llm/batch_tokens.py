"""Token ids of many texts at once, for tokenizers that merge bytes.

Such a tokenizer encodes each word by itself. A batch of texts is cut into pieces
at places where a word always ends, each different piece is encoded once, and its
ids are put wherever it stands. Pieces are cut, compared and put back as columns.
The ids of new pieces come from the ``tokenizers`` library, many at a time: they
are joined by a byte that no text holds and no merge takes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.tokens import ID_TYPE, LETTERS, TextEncoder, text_encoder

# Bytes of text that are cut at once (a longer text is cut as a whole), bytes of pieces
# and ids kept between batches (some 500,000 words), and pieces that the library gets
# in one call.
BATCH_BYTES = 8 << 20
KNOWN_BYTES = 20 << 20
JOINED_PIECES = 100

# Kinds of bytes: white space, letters, digits, signs. All others, and the apostrophe,
# may belong to the word before or after them.
BLANK, OTHER, LETTER, DIGIT, SIGN = range(5)
KINDS = np.full(256, OTHER, np.uint8)
for _kind, _bytes in [
    (BLANK, b" \t\n\r"),
    (LETTER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (DIGIT, b"0123456789"),
    (SIGN, b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'),
]:
    KINDS[list(_bytes)] = _kind
# The first byte of the letters of Latin-1, and the end of a line.
LATIN, NEWLINE = 0xC3, 0x0A
# Whether a word ends between two bytes, by 8 * the first one's kind + the other's.
ENDS = np.array([b == BLANK != a or min(a, b) >= LETTER and a != b for a in range(5) for b in range(8)])
ONE_WORD = rf"\A(?: ?(?:[{LETTERS}]+|[0-9]+|[!-&(-/:-@\[-`{{-~]+)|\n)\z"
# White space that may join the blanks next to it.
OTHER_SPACE = r"[\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"

# The characters by which vocabularies of bytes write each byte.
SPELLED = np.arange(256, dtype="<u2")
_unprintable = [*range(33), *range(127, 161), 173]
SPELLED[_unprintable] = 256 + np.arange(len(_unprintable))
JOINT = b"\xff"
BYTES = pa.large_binary()


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a column of large strings begin and end, and its bytes."""
    _, bounds, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    return bounds - bounds[0], np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def _column(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(BYTES, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


class BatchEncoder:
    """Gives the ids that ``encoder`` gives, for batches of texts."""

    def __init__(self, encoder: TextEncoder, known_bytes: int = KNOWN_BYTES, batch_bytes: int = BATCH_BYTES):
        from tokenizers import Tokenizer

        self.encoder, self.known_bytes, self.batch_bytes = encoder, known_bytes, batch_bytes
        # Pieces, their ids, and which of them were met again.
        self.known, self.ids, self.again = pa.array([], BYTES), pa.array([], BYTES), np.empty(0, bool)
        self.encoded_whole = "|".join([OTHER_SPACE, *map(re.escape, encoder.added)])
        self.by_piece = encoder.by_run and encoder.byte_lengths is not None
        if self.by_piece:
            model, joint = encoder.model, JOINT.decode("latin-1")
            self.merger = Tokenizer(model)
            self.joint = self.merger.token_to_id(joint)
            # Only then do pieces that are joined for the library keep apart.
            self.by_piece = [token for token in self.merger.get_vocab() if joint in token] == [joint] and not (
                model.dropout or model.ignore_merges or model.end_of_word_suffix or model.continuing_subword_prefix
            )

    def id_bytes(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        if not self.by_piece:
            yield from (self.encoder.id_bytes(text.as_py()) for text in texts)
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        texts.validate(full=True)
        bounds, start = _parts(texts)[0], 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + self.batch_bytes, "right")) - 1)
            yield from self._batch(texts[start:stop])
            start = stop

    def _batch(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, self.encoded_whole)
        bounds, data = _parts(pc.if_else(whole, "", texts))
        starts = self._piece_starts(bounds, data)
        pieces = _column(starts, data).dictionary_encode()
        ends, ids = _parts(self._ids_of(pieces.dictionary).take(pieces.indices))
        for (start, end), text, is_whole in zip(pairwise(ends[np.searchsorted(starts, bounds)].tolist()), texts, whole.to_pylist()):
            yield np.array(self.encoder.encode_whole(text.as_py()).ids, ID_TYPE).tobytes() if is_whole else ids[start:end].tobytes()

    def _piece_starts(self, bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where the pieces of texts begin, and the end of the last one."""
        kinds, is_start = KINDS[data], np.zeros(len(data) + 1, bool)
        latin = np.flatnonzero(data[:-1] == LATIN)
        latin = latin[data[latin + 1] & 0x1F != 0x17]  # all but the signs for times and division
        kinds[latin] = kinds[latin + 1] = LETTER
        is_start[1:-1] = ENDS[kinds[:-1] << 3 | kinds[1:]]
        is_start[bounds] = True
        # A line's end in front of a word is a word by itself.
        lines = np.flatnonzero(data == NEWLINE)
        lines = lines[~is_start[lines + 1]]
        lines = lines[kinds[lines + 1] != BLANK]
        is_start[lines] = is_start[lines + 1] = True
        return np.flatnonzero(is_start)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces."""
        place = pc.index_in(pieces, self.known).fill_null(-1).to_numpy().copy()
        self.again[place[place >= 0]] = True
        new = np.flatnonzero(place < 0)
        is_word = pc.match_substring_regex(pieces.take(pa.array(new)).cast(pa.large_string()), ONE_WORD).to_numpy(zero_copy_only=False)
        words, others = pieces.take(pa.array(new[is_word])), pieces.take(pa.array(new[~is_word]))
        place[np.concatenate([new[is_word], new[~is_word]])] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, words, others])
        self.ids = pa.concat_arrays([self.ids, self._encode_words(words), self._encode_others(others)])
        self.again = np.append(self.again, np.zeros(len(new), bool))
        found = self.ids.take(pa.array(place))
        if self.known.nbytes + self.ids.nbytes > self.known_bytes:
            again = pa.array(self.again)
            self.known, self.ids, self.again = self.known.filter(again), self.ids.filter(again), np.zeros(self.again.sum(), bool)
        return found

    def _encode_words(self, words: pa.Array) -> pa.Array:
        bounds, data = _parts(pc.binary_join_element_wise(words, pa.scalar(b"", BYTES), pa.scalar(JOINT, BYTES)))
        spelled = SPELLED[data].tobytes().decode("utf-16-le")
        groups = pairwise([*bounds[:-1:JOINED_PIECES].tolist(), len(data)])
        found = [np.array(self.merger.encode_batch_fast([spelled[start:end]])[0].ids, ID_TYPE) for start, end in groups]
        ids = np.concatenate([np.empty(0, ID_TYPE), *found])
        ends = np.flatnonzero(ids == self.joint) - np.arange(len(words))
        return _column(ID_TYPE.itemsize * np.append(0, ends), ids[ids != self.joint])

    def _encode_others(self, pieces: pa.Array) -> pa.Array:
        texts, ids = pieces.cast(pa.large_string()).to_pylist(), []
        for start in range(0, len(texts), JOINED_PIECES):
            found = self.encoder.tokenizer.encode_batch_fast(texts[start : start + JOINED_PIECES], add_special_tokens=False)
            ids += [np.array(piece.ids, ID_TYPE).tobytes() for piece in found]
        return pa.array(ids, BYTES)


@lru_cache(maxsize=2)
def batch_encoder(path: str) -> BatchEncoder:
    """The encoder of this Python worker for the file at ``path``."""
    return BatchEncoder(text_encoder(path))
