"""Token ids, counts, files and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm.batch_tokens import JOINED_PIECES, BatchEncoder
from fleetlake.llm.packing import Capacity, best_fit, pack
from fleetlake.llm.token_counts import chunked_ids, count_tokens
from fleetlake.llm.token_files import decode_segment, encode_segment, read_token_files, write_token_files
from fleetlake.llm.tokens import ID_TYPE, TextEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made up for the test: odd white space, special strings, accents, long runs.
TEXTS = [
    None, "", " ", "a", "  two  blanks\t\ttabs\r\n", "line \n next\n\n last\n", "x<|endoftext|> y <|startoftext|>z",
    "été ́x", "no break  space   end", "don't we'll 'll it's", "a\x1cb \x1c\x00 !", "word " * 3000, "x" * 9000, "ab. Cd" * 900,
]


@pytest.fixture(params=FILES)
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def whole(encoder, text):
    return np.array(encoder.encode_whole(text or "").ids, ID_TYPE)


def test_cached_words_equal_whole_texts(tokenizer):
    encoder = TextEncoder(tokenizer, known_words=20)
    for text in TEXTS * 2:
        assert encoder.id_bytes(text) == whole(encoder, text).tobytes(), text


def test_a_word_is_encoded_once_whatever_signs_surround_it(tokenizer):
    encoder = TextEncoder(tokenizer)
    encoder.id_bytes("an été, some words. Or more!")
    text = "an. some, été! Or, words! some. words, été"
    expected = whole(encoder, text).tobytes()
    encoder.tokenizer = encoder.model = None
    assert encoder.id_bytes(text) == expected


def test_batches_equal_whole_texts(tokenizer):
    # Made up for the test: random strings of characters that words may end at.
    parts = [*" \t\n\r'.-_#7aZéß×÷«ÿжñ中\u0301\xa0\u2003\x0b\x1f\0", "  ", "\n\n", "'s", "'ll", " the", "word", "<|endoftext|>", "😀"]
    random = np.random.default_rng(3)
    plain = [part for part in parts if not part[0].isspace() or part[0] in " \t\n\r"]
    texts = TEXTS + ["".join(random.choice(chosen, random.integers(0, 30))) for chosen in [parts, plain] * 1500]
    encoder = TextEncoder(tokenizer)
    batches = BatchEncoder(encoder, known_bytes=20_000, batch_bytes=2000)
    for column in [pa.array(texts), pa.array(texts)[7:900], pa.array([], pa.string()), pa.array([None, ""], pa.string())]:
        for text, ids in zip(column.to_pylist(), batches.id_bytes(column), strict=True):
            assert ids == whole(encoder, text).tobytes(), text


def test_new_words_of_a_batch_are_encoded_together():
    encoder = BatchEncoder(TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])))
    library, calls = encoder.merger, []

    class Counted:
        def encode_batch_fast(self, texts):
            calls.extend(texts)
            return library.encode_batch_fast(texts)

    encoder.merger = Counted()
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(3000)]
    texts = pa.array([" ".join(["", *words]), " " + ", ".join(reversed(words))])
    first = list(encoder.id_bytes(texts))
    assert 0 < len(calls) <= len(words) // JOINED_PIECES + 1
    calls.clear()
    assert list(encoder.id_bytes(texts)) == first and not calls


@pytest.mark.parametrize("chunk, overlap", [(64, 8), (300, 2), (5000, 256)])
def test_chunks_join_to_the_whole(tokenizer, chunk, overlap):
    encoder = TextEncoder(tokenizer)
    for text in TEXTS[1:] + ["Some words, then " + "z" * 700 + " and more words. " * 40]:
        assert np.array_equal(chunked_ids(encoder, text, chunk, overlap), whole(encoder, text)), text[:40]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, part int")


def test_counts(spark, tokenizer):
    encoder = TextEncoder(tokenizer)
    got = {r.doc_id: r for r in count_tokens(rows(spark), tokenizer, chunk=500, overlap=16).collect()}
    for i, text in enumerate(TEXTS):
        n = len(whole(encoder, text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048)


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (5000, 1), (5000, 3), (70_000, 20_000)])
def test_segments_round_trip(n, kinds):
    ids = (np.random.default_rng(1).zipf(1.3, n) % kinds).astype(ID_TYPE)
    segment = encode_segment(ids, block_tokens=3000, lanes=64)
    assert np.array_equal(decode_segment(segment), ids)
    if kinds > 1:
        segment["blocks"][0]["words"] = b"\1" * len(segment["blocks"][0]["words"])
        with pytest.raises(ValueError):
            decode_segment(segment)


def test_files_round_trip(spark, scratch, tokenizer):
    encoder = TextEncoder(tokenizer)
    docs = rows(spark).repartition(4)
    write_token_files(docs, f"{scratch}/ids", tokenizer, end_id=2, segment_tokens=700)
    start = 0
    for row in read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = whole(encoder, TEXTS[row.doc_id]).tobytes() + b"\2\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


def test_empty_tables(spark, scratch, tokenizer):
    none = rows(spark).limit(0)
    write_token_files(none, f"{scratch}/none", tokenizer, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert count_tokens(none, tokenizer).count() == pack(none, tokenizer).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_fills_sequences(spark, tokenizer, rule):
    encoder = TextEncoder(tokenizer)
    docs = rows(spark, TEXTS + TEXTS)
    placed = pack(docs, tokenizer, capacity=Capacity(tokens=512, attention=512**2, rule=rule)).toPandas()
    total = 0
    for i, group in placed.sort_values("piece").groupby("doc_id"):
        ids = whole(encoder, (TEXTS + TEXTS)[i]).tobytes() + b"\1\0\0\0"
        assert list(group["start"]) == list(range(0, len(ids) // 4, 512))
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(group["start"], group["length"])] == list(group["ids_crc32"])
        total += len(ids) // 4
    for _, group in placed.sort_values("offset").groupby("sequence_id"):
        assert list(group["offset"]) == [0, *group["length"].cumsum()[:-1]] and group["length"].sum() <= 512
    assert placed["sequence_id"].nunique() <= -(-total // 512) + 1


def test_every_capacity_holds():
    lengths = np.random.default_rng(2).integers(1, 60, 3000)
    limits = Capacity(tokens=100, documents=5, attention=3600)
    sequence, _ = best_fit(lengths, limits)
    assert np.bincount(sequence).max() <= 5
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence, lengths**2).max() <= 3600
