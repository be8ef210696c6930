"""Sketch fingerprints against plain set differences and plain edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.fingerprints import PARAGRAPH_END, differences, digests_of, fingerprint_edits, id_ranges, paragraph_digests, sketches


def test_peeling_recovers_every_difference(spark):
    random.seed(3)
    pairs = []
    for i in range(60):
        shared = [f"p{random.random()}" for _ in range(random.choice([0, 1, 5, 80]))]
        own = lambda: [f"q{random.random()}" for _ in range(random.choice([0, 1, 3, 30, 200]))]
        pairs.append((i, "\n".join(shared + own()), "\n".join(own() + shared)))
    a, b = paragraph_digests(F.col("a")), paragraph_digests(F.col("b"))
    both = spark.createDataFrame(pairs, "i int, a string, b string").select(a.alias("a"), b.alias("b"))
    both = both.withColumn("x", sketches(F.col("a"))).withColumn("y", sketches(F.col("b")))
    for row in both.select("a", "b", digests_of(F.col("x")).alias("found"), differences(F.col("x"), F.col("y")).alias("n")).collect():
        assert sorted(row.found) == sorted(row.a) and row.n == len(set(row.a) ^ set(row.b))


# Made up for the test.
TEXTS = [None, "", "a", "One. Two\nthree", "é́ ünï. " * 40, "x" * 5000, "Same text. Twice\n", "Same text. Twice\n"] + [
    " ".join(f"Line {i} of {j}." for i in range(j)) for j in range(30)
]


def test_ranges_follow_the_rows_not_the_numbers(spark):
    ids = [-(2**63), 2**63 - 1, 10**15, None, *range(3000)]
    ranges = id_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), 100).collect()
    ranges.sort(key=lambda r: (r.id is not None, r.id))
    assert [r.bucket for r in ranges] == sorted(r.bucket for r in ranges) and ranges[0].bucket == -1
    assert max(Counter(r.bucket for r in ranges).values()) < 300


@pytest.mark.parametrize("ids", ["plain", "sparse", "far"])
def test_edits_of_the_next_document(spark, ids):
    number = {"plain": lambda i: i, "sparse": lambda i: i**3 - 500, "far": lambda i: {0: -(2**63), 37: 2**63 - 1}.get(i, i)}[ids]
    rows = [(number(i), t, 1, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket int, id string").repartition(4)
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(got) == len(TEXTS)
    parts = lambda text: {p for p in re.split(PARAGRAPH_END, text) if p.strip(" ")}
    like = lambda a, b: 1 - len(parts(a) ^ parts(b)) / (len(parts(a)) + len(parts(b))) if parts(a) | parts(b) else 1
    for i, text in enumerate(TEXTS):
        text, following, row = text or "", TEXTS[i - 1] or "", got[number(i)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(like(text, edited)) and row.near_next == pytest.approx(like(text, following))
    assert got[number(6)].fingerprint == got[number(7)].fingerprint != got[number(5)].fingerprint


@pytest.mark.parametrize("end", [". The ", "! ", " "])
def test_kept_half_of_one_line_is_recognized(spark, end):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("bcdfgklmnprst", k=5))
    # Made-up texts of one line each, with and without sentence ends.
    rows = [(i, end.join(" ".join(word() for _ in range(8)) for _ in range(200))) for i in range(10)]
    for row in fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert 0.3 < row.near_edited < 0.7 and row.near_next < 0.1


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(7, "abcd")], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    repeated = fingerprint_edits(spark.createDataFrame([(7, "a b. c")] * 4 + [(None, "z")] * 2, schema))
    assert repeated.count() == 6
