"""Near duplicates against a brute-force join."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetlake.llm import jaccard_join
from fleetlake.llm.jaccard_join import Similarity, near_duplicates, part_keys, similar_pairs, spanning_links

SCHEMA = "doc_id long, text string, node string, component int"


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(rows: list[tuple], similarity: Similarity) -> dict[int, int]:
    sets = [shingles(t, similarity.words) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= similarity.percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]) for i in range(len(rows))}


def family_rows(seed: int) -> list[tuple]:
    """Made-up texts: families of ever more edited copies, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "a", "A", "a b", "a B", "b a", "Ünï Ünï ünï", "x" * 9000]
    for _ in range(25):
        words = [rng.choice("the of and to in a is that it was for on with".split()) + str(rng.randint(0, 60)) for _ in range(rng.choice([4, 9, 14, 30, 120, 700]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append((" " if rng.random() < 0.8 else "\n\t").join(words))
            for _ in range(rng.choice([0, 1, max(1, len(words) // 60)])):
                words[rng.randrange(len(words))] = str(rng.random())
            if rng.random() < 0.3:
                words = words + [str(rng.random())] * rng.randint(0, 2)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
@pytest.mark.parametrize("task_shingles", [4_000_000, 600])
def test_components_equal_brute_force(spark, monkeypatch, similarity, task_shingles):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    rows = family_rows(similarity.words)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = near_duplicates(docs, similarity).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, similarity.words)) for i, t in rows}
    assert {r.doc_id: r.component_id for r in got} == brute(rows, similarity)
    # Pairs between representatives are true links and connect the same documents.
    sets, label = {i: shingles(t, similarity.words) for i, t in rows}, {}
    first = {}
    for i, own in sets.items():
        label[i] = first.setdefault(frozenset(own), i) if own else i
    for a, b in similar_pairs(docs, similarity).collect():
        assert a < b and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
        label = {i: min(label[a], label[b]) if x in (label[a], label[b]) else x for i, x in label.items()}
    assert label == brute(rows, similarity)


def test_linked_sets_share_more_keys_than_they_can_spare():
    rng = np.random.default_rng(6)
    for percent in (80, 90):
        for size in [*range(4, 60), 300, 3000]:
            own = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            out = rng.integers(0, size * (100 - percent) // 100 + 1)
            other = np.unique(np.concatenate([own[out:], rng.integers(0, 2**64, rng.integers(0, 3), dtype=np.uint64)]))
            overlap = len(np.intersect1d(own, other))
            if Similarity(5, percent).linked(overlap, len(own) + len(other)) and overlap < max(len(own), len(other)):
                (keys, classes, spares), (others, _, other_spares) = part_keys(own, percent), part_keys(other, percent)
                common, at, other_at = np.intersect1d(keys, others, return_indices=True)
                spare = np.maximum(spares[at], other_spares[other_at])
                assert any((classes[at] == c).sum() > spare[classes[at] == c].max() for c in np.unique(classes[at]))


def test_large_groups_of_copies_stay_cheap():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**64, 200, dtype=np.uint64)
    sets = []
    for _ in range(3000):
        own = base.copy()
        own[rng.integers(0, 200, 3)] = rng.integers(0, 2**64, 3, dtype=np.uint64)
        sets.append(np.unique(own))
    assert len(spanning_links(sets, Similarity(5, 90))) == len(sets) - 1


def test_odd_tables(spark):
    rows = [(7, "a b c d", "", 1)] * 5 + [(None, "a b c d", "", 1), (None, None, "", 1), (3, "a b c D", "", 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3)] + [(7, 3)] * 5
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
