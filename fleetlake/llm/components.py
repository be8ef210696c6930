"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``edges``, whose columns are ``a`` and ``b``.

    Each round first ties a node's larger neighbours, then its smaller ones, to
    the smallest it knows. Components turn into stars within a logarithmic
    number of rounds, and no round has more edges than the one before. Nodes
    with many neighbours meet plain joins only, which Spark can split.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a")
        inner = inner.select(F.col("b").alias("a"), F.col("least").alias("b")).union(inner.select("a", F.col("least").alias("b")))
        edges = stored(inner.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
