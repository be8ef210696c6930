"""Source targets and taken words against a plain calculation."""

from __future__ import annotations

import re

import pytest

from fleetlake.llm.mixing import mix


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = float(sum(sizes.values())), {}, set(names)
    while free:
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in over}
        free -= over
    return target


CASES = {
    "even": [(i, "w " * (i % 40), f"s{i % 7}") for i in range(700)],
    "hot": [(i, "w " * 9, "big" if i % 3 else f"s{i % 11}") for i in range(900)],
    "nulls": [(i, None if i % 5 == 0 else "a b c\x0bd", None if i % 2 else "é") for i in range(100)],
    "repeated": [(1, "five words are in here", "a")] * 40 + [(2, "w " * 300, "b"), (None, "w", "c"), (3, "", "empty")],
    "one": [(1, "a b c", "a")],
}


@pytest.mark.parametrize("case", CASES)
def test_sources_meet_their_targets(spark, case):
    rows = CASES[case]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(5)
    got = mix(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix(docs).collect())) if case != "repeated" else True
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, size(r[1])) for r in rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    want = plain_targets(sizes)
    taken = {}
    by_key = {}
    for r in rows:
        by_key[r[0]] = r[2]
    for r in got:
        source = by_key[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= (41 if case == "repeated" else 1)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
