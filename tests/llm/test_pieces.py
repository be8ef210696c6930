"""SentencePiece ids and texts against the library itself."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from fleetlake.llm.pieces import ID_TYPE, PieceDecoder, PieceEncoder, decode_ids, digests, encode_texts

# Made up for the test: blank runs, signs, digits, special strings, rare scripts.
PIECES = [
    "the", " ", "  ", "▁", "\n", "a", "in", "ing", " t", "h", "e", "0", "12", "é", "ñ", "中", "文", "\0", "😀", "<s>", "</s>", "<0x41>", "\t",
    "==", "--", "...", " " * 4, " " * 17, "a" * 9, "er", "tion", "TH", "//", "\u200b", "र", "ी", "”", "»,", "\r\n", "²",
]
TEXTS = [None, "", " ", "\n", "x" * 9000, " " * 300, "Some words. " * 5000, "0123456789abcdef" * 40]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_ids_equal_the_library(model):
    encoder = PieceEncoder(model, known_words=500)
    for text in TEXTS + random_texts(8000):
        assert np.frombuffer(encoder.id_bytes(text), ID_TYPE).tolist() == encoder.model.encode(text or ""), text


def test_known_words_stay_few_within_a_long_text(model):
    encoder = PieceEncoder(model, known_words=500)
    text = " ".join(f"{a}{b}{c}, ({a}{c})" for a in "abcdefghijklmno" for b in "aeiouylrstmn" for c in "aeiouylrstmn")
    assert np.frombuffer(encoder.id_bytes(text), ID_TYPE).tolist() == encoder.model.encode(text)
    assert len(encoder.known) <= 500


def test_any_ids_decode_as_the_library_does(model):
    decoder, rng = PieceDecoder(model), random.Random(6)
    some = [0, 1, 2, 259, 29871, 68, 231, 187, 176]
    for _ in range(5000):
        ids = [rng.choice([*some, rng.randrange(32000)]) for _ in range(rng.randint(0, 6))]
        assert decoder.text(ids) == decoder.model.decode(ids)


def test_tables_round_trip(spark, model):
    texts = TEXTS + random_texts(40)
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)] + [(0, None, "x", 5)], "doc_id long, text string, ids string, n_tokens int")
    decoded = decode_ids(encode_texts(rows.repartition(3), model), model)
    library = PieceEncoder(model).model
    got = decoded.join(digests(decoded).distinct(), "doc_id").collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.text == library.decode(ids) and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
    assert decode_ids(encode_texts(rows.limit(0), model), model).count() == 0
