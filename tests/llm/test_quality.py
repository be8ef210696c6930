"""Rule ensembles on made-up good and bad texts, by held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.llm.quality import fit_rules, score_quality, text_statistics


def made_up(n: int) -> list[tuple]:
    """Texts made up for the test; those with symbols or repeats are bad."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 120))]
        bad = rng.random() < 0.3
        if bad:
            words = [w + "$$$" for w in words] if i % 2 else [words[0]] * len(words)
        rows.append((i, " ".join(words), int(not bad), "x", 0.5))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, chars string, score double").repartition(4)
    model = fit_rules(docs, docs.where("doc_id % 3 != 0").select("doc_id", F.col("truth").alias("quality")))
    assert 0 < len(model.weights) < 100
    scored = score_quality(docs, model, ["doc_id", "truth", "chars"]).where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.truth) for r in scored) > 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x" * 40_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0), labels.where("quality = 1")):
        scores = [r.score for r in score_quality(docs, fit_rules(docs, given), ["doc_id"]).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), fit_rules(docs.limit(0), labels), ["doc_id"]).count() == 0
    empty = docs.where("text = ''").select(*text_statistics(F.col("text")).values()).first()
    assert set(empty) == {0.0}
