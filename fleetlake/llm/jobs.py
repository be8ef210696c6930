"""One job per operator over a folder of tables: ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents`` (``doc_id``, ``text``, ``source``), ``labels``
(``doc_id``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``, ``label``)
and ``benchmark`` (``item_id``, ``text``). Jobs that need a tokenizer take the folder of tokenizer files from the environment
variable ``TOKENIZER_DIR`` unless they are given one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import fingerprints, hard_negatives, jaccard_join, lexical, mixing, neighbours, packing, pieces, quality, repeats, secrets, token_counts, token_files
from fleetlake.session import work_dir
from fleetlake.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# A text is good from this score on.
GOOD_SCORE = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 % similar sets of three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), jaccard_join.Similarity(words=3, percent=90))


def compressed_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back."""
    path = work_dir(spark, "token_ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER, tokenizers), end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place every document into training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0).alias("held_out")
    docs = read_table(spark, folder, "documents")
    model = quality.fit_rules(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a fresh ledger."""
    findings = secrets.secret_findings(read_table(spark, folder, "documents"), work_dir(spark, "secret_ledger"))
    return secrets.finding_digest(findings)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources at weights 1, 2, 3 takes of each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), is_query=F.col("id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier in the documents."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file(PIECE_MODEL, tokenizers)
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), model)
    return pieces.digests(pieces.decode_ids(encoded, model))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Where ``vec_id`` is divisible by 7 the label moves on by one, modulo 10, so
    that some near vectors have different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, is_anchor=F.col("id") % 100 == 0)


def best_documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their terms."""
    return lexical.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
