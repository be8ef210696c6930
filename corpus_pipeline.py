"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before kept. Its result is written and read again, so a stage that fails
can be repeated alone. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import jobs, packing, quality
from fleetlake.llm.jaccard_join import near_duplicates
from fleetlake.llm.mixing import mixed_documents
from fleetlake.llm.secrets import masked_documents
from fleetlake.llm.stored import stored
from fleetlake.session import work_dir
from fleetlake.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_rules(docs, read_table(spark, folder, "labels"))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return quality.score_quality(whole, model, ["doc"]).where(F.col("score") >= jobs.GOOD_SCORE).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = near_duplicates(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.alias("docs").join(first.alias("first"), F.col("docs.doc_id").eqNullSafe(F.col("first.doc_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts."""
    return masked_documents(docs, work_dir(spark, "secret_ledger")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources in their target shares; whole documents repeat or go."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
