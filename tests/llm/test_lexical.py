"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetlake.llm import lexical
from fleetlake.llm.lexical import best_documents, terms


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in found]


def brute(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(words(text)), len(words(text))) for doc_id, text in docs]
    n_docs, total = sum(n > 0 for *_, n in counts), sum(n for *_, n in counts)
    held = Counter(term for _, own, _ in counts for term in own)
    out = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, own, n in counts:
            score = 0
            for term in words(text):
                if tf := own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * (100 - 25 + 25 * n * n_docs // total)))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up(seed: int, count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdé中9") for _ in range(rng.randint(1, 5))) for _ in range(400)]
    return [
        "".join(vocabulary[min(399, int(rng.paretovariate(0.6)))].upper() + rng.choice([" ", "\n", "_", ", "]) for _ in range(rng.randint(0, longest)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("bucket, item_bytes", [(2048, 8 << 20), (16, 900)])
def test_search_equals_scoring_all(spark, monkeypatch, bucket, item_bytes):
    for name, value in (("BUCKET_ROWS", bucket), ("FIRST_ROWS", 2 * bucket), ("ITEM_BYTES", item_bytes), ("ADDED_SHARE", 0.5)):
        monkeypatch.setattr(lexical, name, value)
    texts = made_up(1, 300, 120)
    docs = [*enumerate(texts), (300, None), (301, ""), (302, "\x7f--"), (303, texts[5]), (303, texts[5]), (None, texts[5]), (400, texts[6] * 400)]
    items = [*enumerate(made_up(2, 20, 25)), (20, None), (21, texts[5]), (21, texts[5]), (None, texts[7]), (22, "nowhere")]
    rows = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, score int, item_id string").repartition(5)
    asked = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, doc_id int")
    found = best_documents(rows, asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = [tuple(row) for row in found.collect()]
    assert set(got) == brute(docs, items, 7) and len(set((g[0], g[1]) for g in got)) == len(got)
    assert best_documents(rows.limit(0), asked).count() == best_documents(rows, asked.limit(0)).count() == 0


def test_terms_of_long_texts_stay_whole(monkeypatch):
    text = " ".join(made_up(3, 20, 60)) + "z" * 500 + " end"
    for size in (1, 7, 100, 1 << 20):
        monkeypatch.setattr(lexical, "TEXT_BYTES", size)
        assert [term.decode() for part in terms(text.encode()) for term in part] == words(text)
