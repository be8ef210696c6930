"""Removal of repeated strings against a brute-force index of all of them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from fleetlake.llm import repeats
from fleetlake.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, hash string, marks int"


def brute(rows: list[tuple], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept)
    return out


def made_up(seed: int) -> list[tuple]:
    """Made-up texts with shared passages, copies, periodic and odd ones."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    passages = [words(rng.choice([8, 20, 60])) for _ in range(6)]
    texts = [None, "", "short", "a" * 500, "ab" * 300, "a" * 130, words(3000)]
    for _ in range(60):
        texts.append(words(rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 30) :] + words(rng.randint(0, 5)) + rng.choice(passages))
    texts += rng.sample(texts, 12)
    rng.shuffle(texts)
    return [(i * 7 % 997, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("length, gram, task_rows", [(100, 32, 150_000), (40, 8, 50), (100, 50, 20)])
def test_equals_brute_force(spark, monkeypatch, length, gram, task_rows):
    monkeypatch.setattr(repeats, "TASK_ROWS", task_rows)
    rows = made_up(length + gram)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in remove_repeats(docs, length, gram, with_text=True).collect()}
    want = brute(rows, length)
    assert got.keys() == want.keys() and [i for i in got if got[i] != want[i]] == []


def test_common_phrase_does_not_fill_one_task(spark, monkeypatch):
    rng, ranked = random.Random(4), repeats.repeated_starts
    words = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    # Made-up texts around one phrase; some share more than the phrase.
    phrase, sides = words(60), [words(150) for _ in range(40)]
    rows = [(i, (rng.choice(sides) if i % 3 else words(150)) + phrase + (rng.choice(sides) if i % 2 else words(150))) for i in range(600)]

    def limited(bucket, *rest):
        assert not len(bucket) or max(Counter(bucket.tolist()).values()) <= 100
        return ranked(bucket, *rest)

    monkeypatch.setattr(repeats, "TASK_ROWS", 100)
    monkeypatch.setattr(repeats, "repeated_starts", limited)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in remove_repeats(docs, with_text=True).collect()}
    assert got == brute(rows, 100)


def test_odd_tables(spark):
    passage = "Some words that are long enough to be found again in a later text, if it has them as well as this one has."
    rows = [(1, passage)] * 3 + [(2, passage + "!"), (None, passage), (None, None)]
    got = remove_repeats(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 9, r.n_removed > 0) for r in got) == [(1, False)] * 3 + [(2, True), (9, False), (9, True)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lengths_that_cannot_be_stored_are_refused(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for length in (31, 288):
        with pytest.raises(ValueError, match="from 32 to 287"):
            remove_repeats(docs, length=length)
