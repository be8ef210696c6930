"""Each stage on a small dataset, and all of them together."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm.jaccard_join import near_duplicates
from fleetlake.llm.mixing import mix, mixed_documents
from fleetlake.tables import read_table


def test_stages_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns
        sizes.append(docs.count())
        if name == "near_duplicates":
            assert near_duplicates(before).select("component_id").distinct().count() == docs.count()
            assert near_duplicates(docs).where("doc_id <> component_id").isEmpty()
        if name == "secrets":
            assert docs.count() == before.count()
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    assert corpus_pipeline.run(spark, sf0001).count() >= sizes[4]


def test_mixed_documents_stay_whole_and_near_the_targets(spark):
    rows = [(i, "w  x\ty " * (1 + i % 9), f"s{i % 4}", 1) for i in range(200)] + [(None, None, None, 1), (7, "", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixed_documents(docs)
    assert got.columns == docs.columns
    times = Counter(got.collect())
    assert set(times) <= set(docs.collect()) and max(times.values()) <= 3
    words = Counter()
    for row, count in times.items():
        words[row.source] += count * len(row.text.split())
    targets = {r.source: r.target for r in mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()}
    assert all(abs(words[source] - target) <= 14 for source, target in targets.items())


def test_odd_tables_pass_every_stage(spark, scratch):
    """Made-up texts, with nulls, and extra columns that the stages use inside."""
    texts = [None, "", "a b c", "a b c", "Some plain words about nothing, line by line.\nAnd more of them. " * 9, "password = abcdefgh12345"]
    rows = [(i, text, "s" if i % 3 else None, 0.5, i, "x") for i, text in enumerate(texts * 3)] + [(None, texts[4], None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, first int, copy string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(0, 0), (4, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for table in (docs, docs.limit(0)):
        result = table
        for name, stage in corpus_pipeline.STAGES:
            result = corpus_pipeline.stored(stage(spark, result, scratch), name)
            assert name == "pack" or result.columns == docs.columns, name
        assert result.isEmpty() == table.isEmpty()
