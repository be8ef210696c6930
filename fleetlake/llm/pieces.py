"""SentencePiece ids of whole texts, and texts from ids.

A byte-pair model merges neighbouring pieces, best score first. Its result can
be found without merging: every prefix of a text has one last piece, and a piece
that ends at a place is the last one there exactly if it may stand next to the
last piece of the prefix in front of it. An automaton finds all pieces that end
at each place; a pair of pieces may stand side by side if undoing their merges,
latest first, never uncovers a better merge across their border. The ids are
then read off the table of last pieces from the end of the text to its start.

No piece reaches from one word into the next, or from letters to signs. Texts are
cut there, and the ids of parts met before are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BLANK = "▁"
# Parts of words that no piece reaches over: letters, signs, single digits.
SIGNS = r"!-/:-@\[-`{-~\r\xa1-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2010-\u203a"
PART = re.compile(f"▁*[^▁\n0-9{SIGNS}]+|▁*[{SIGNS}]+|▁*[0-9]|▁+|\n")
# Words, cut into such parts, and pairs kept per Python worker (about 250 bytes each).
KNOWN_WORDS = 300_000
KNOWN_PAIRS = 250_000
# Ids that leave a task in one batch.
BATCH_IDS = 1_000_000
ID_TYPE = np.dtype("<i4")


class Neighbours(dict):
    """Whether merging leaves two pieces side by side, worked out when asked for.

    ``rank`` has the pieces' merges by score, best first, and ``parts`` the two
    pieces that each one is merged from.
    """

    def __init__(self, rank: dict[str, float], parts: dict[str, tuple[str, str] | None]):
        self.rank, self.parts = rank, parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        return self.setdefault(pair, self._stay_apart(*pair))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges of both, latest first. Of equal scores the merge further
        left comes first."""
        rank, parts, never = self.rank, self.parts, float("inf")
        if left + right in rank:
            return False
        while parts[left] or parts[right]:
            if parts[right] and (not parts[left] or rank[right] >= rank[left]):
                latest, right = rank[right], parts[right][0]
                better = rank.get(left + right, never) <= latest
            else:
                latest, left = rank[left], parts[left][1]
                better = rank.get(left + right, never) < latest
            if better:
                return False
        return True


class PieceEncoder:
    """Encodes texts as the SentencePiece model file at ``path`` does, without
    begin or end ids.

    Raises ``ValueError`` for a model that does not merge pairs of pieces with
    byte fallback, or whose pieces reach over the places where texts are cut.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        rank = {piece: -model.get_score(i) for piece, i in self.pieces.items()}
        if len(self.bytes) < 256 or not {c for piece in rank for c in piece} <= rank.keys() or any(PART.findall(piece) != [piece] for piece in rank):
            raise ValueError(f"{path} is no byte-pair model with byte fallback whose pieces keep to words")
        parts: dict[str, tuple[str, str] | None] = {}
        for piece in rank:
            if len(piece) == 1:
                parts[piece] = None
            elif merged := self._last_merge(piece, rank):
                parts[piece] = merged
        if any(rank[part] > rank[piece] for piece, merged in parts.items() for part in merged or () if len(part) > 1):
            raise ValueError(f"{path} has pieces with better scores than those they are merged from")
        self.automaton = ahocorasick.Automaton()
        for piece in parts:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.neighbours = Neighbours(rank, parts)
        self.known_words = known_words
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _last_merge(piece: str, rank: dict[str, float]) -> tuple[str, str] | None:
        """The two parts that merge into ``piece``, if merging its characters
        yields it."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == float("inf"):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _encode_part(self, part: str) -> bytes:
        """Fill the table of last pieces, then read the ids backwards."""
        # last[i] is the last piece of the prefix that ends with character i.
        last: list[str | None] = [None] * (len(part) + 1)
        neighbours = self.neighbours
        for end, (size, piece) in self.automaton.iter(part):
            if last[end] is None:
                before = last[end - size]
                # Nothing merges with the start or with an unknown character.
                if before is None or neighbours[before, piece]:
                    last[end] = piece
        ids, end = [], len(part) - 1
        while end >= 0:
            if piece := last[end]:
                ids.append(self.pieces[piece])
                end -= len(piece)
            else:
                ids += [self.bytes[byte] for byte in reversed(part[end].encode())]
                end -= 1
        ids.reverse()
        return np.array(ids, ID_TYPE).tobytes()

    def id_bytes(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        parts = PART.findall(self.model.normalize(text))
        found = list(map(self.known.get, parts))
        if None in found:
            for at, part in enumerate(parts):
                if found[at] is None:
                    found[at] = self.known.get(part) or self._learn(part)
        return b"".join(found)

    def _learn(self, part: str) -> bytes:
        """Encode a new part and remember it. When too many are known, all are
        forgotten, also in the middle of a text."""
        if len(self.known) >= self.known_words:
            self.known.clear()
        return self.known.setdefault(part, self._encode_part(part))


class PieceDecoder:
    """Texts from the ids of the SentencePiece model file at ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.surface = {}
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                self.surface[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.surface[i] = model.id_to_piece(i).replace(BLANK, " ").encode()
        # The first blank is the model's own, not the text's.
        self.own_blank = model.normalize("a") == f"{BLANK}a" and model.normalize(" a ") == f"{BLANK * 2}a{BLANK}"

    def text(self, ids: list[int]) -> str:
        """What the library decodes ``ids`` to; it is asked itself about ids that
        are no plain text."""
        end = len(ids) - 1 if ids and self.model.is_control(ids[-1]) else len(ids)
        try:
            text = b"".join(map(self.surface.__getitem__, ids[:end])).decode()
        except (KeyError, UnicodeDecodeError):
            return self.model.decode(ids)
        return text.removeprefix(" ") if self.own_blank else self.model.decode(ids)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for the file at ``path``."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def piece_decoder(path: str) -> PieceDecoder:
    """The decoder of this Python worker for the file at ``path``."""
    return PieceDecoder(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of each whole text and an end id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    is returned for each row given, repeated ones included. A null text counts
    as empty and has the end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = np.array([encoder.model.eos_id()], ID_TYPE).tobytes()
        for batch in batches:
            texts, first, found, size = batch.column("text"), 0, [], 0
            for row in range(len(texts)):
                found.append(encoder.id_bytes(texts[row].as_py()) + end)
                size += len(found[-1])
                if size >= BATCH_IDS * ID_TYPE.itemsize or row + 1 == len(texts):
                    offsets = np.cumsum([0, *map(len, found)]) // ID_TYPE.itemsize
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), ID_TYPE)))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(found)), ids], ["doc_id", "ids"])
                    first, found, size = row + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Rows of ``encoded`` with their ``ids`` decoded to one more column, ``text``.

    Ids decode as the library does it: control ids to nothing, bytes that are no
    UTF-8 to replacement characters. Null ids give a null text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in batches:
            texts = [None if ids is None else decoder.text(ids) for ids in map(_values, batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))


def digests(decoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the decimal ids, joined by
    blanks, and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def _values(ids: pa.ListScalar) -> list[int] | None:
    return ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else None
