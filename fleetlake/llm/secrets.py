"""Secret scans with an incremental ledger of scanned contents.

Texts are addressed by their content (SHA-256). A ledger remembers which
contents were scanned with which version of the rules, and what was found.
A scan reads only contents that the ledger lacks for the present rules,
appends their findings, and joins findings back to every document, path or
historical version with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key reaches to the END line of its kind. If another block begins first or the
# text ends, it holds the lines of base64 that follow; the last may be short.
# Line breaks may be escaped, as in JSON, or blanks.
_BREAK = r"(?:\s|\\[nr])"
PRIVATE_KEY = (
    r"-----BEGIN ((?:[A-Z]+ )?)PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}++(?:(?:Proc-Type|DEK-Info): [^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))*+"
    rf"(?:{_BREAK}++[A-Za-z0-9+/=]++(?=[\x20\t]*(?:[\r\n\\\"']|\Z)))?)"
)
# Kind, pattern, the group whose length counts, and its least length. The
# first three kinds are the base ones. Changed rules need a new version.
RULES = (
    ("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", PRIVATE_KEY, 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")
RULES_VERSION = "2"
LEDGER_SCHEMA = "blob string, rules string, kinds array<string>, starts array<int>, ends array<int>"


def find_secrets(text: str, rules=RULES) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each secret in
    ``text``, by start and then by the order of the kinds."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        for match in re.finditer(pattern, text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_into_ledger(blobs: DataFrame, ledger: str, rules=RULES, version: str = RULES_VERSION) -> None:
    """Scan the texts of ``blobs`` (``blob``, ``text``) that the ledger folder
    lacks for this version of the rules, and append their findings."""
    spark = blobs.sparkSession

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "", rules) for text in batch.column("text")]
            columns = [pa.array([[secret[i] for secret in row] for row in found], pa.list_(kind)) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array([version] * len(found), pa.string()), *columns], ["blob", "rules", "kinds", "starts", "ends"])

    seen = read_ledger(spark, ledger).where(F.col("rules") == version).select("blob")
    fresh = blobs.join(seen, "blob", "left_anti") if not seen.isEmpty() else blobs
    fresh.select("blob", "text").mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger's rows; none if the folder does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def secret_findings(docs: DataFrame, ledger: str, rules=RULES, version: str = RULES_VERSION) -> DataFrame:
    """Findings of every row of ``docs`` (``doc_id``, ``text``), from the ledger
    folder after scanning what it lacked.

    Returns ``doc_id``, ``blob`` and the arrays ``kinds``, ``starts`` and
    ``ends``. Null texts count as empty; repeated rows and copies are scanned
    once and all returned; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = docs.select("doc_id", F.sha2(F.encode(text, "UTF-8"), 256).alias("blob"), text.alias("text"))
    # One row per content: copies collapse before their texts are shuffled.
    first = addressed.groupBy("blob").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    chosen = first.select(F.col("blob").alias("_blob"), F.col("first.doc_id").alias("_doc_id"))
    same = (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    blobs = addressed.join(chosen.hint("shuffle_hash"), same).select("blob", "text")
    scan_into_ledger(blobs, ledger, rules, version)
    known = read_ledger(docs.sparkSession, ledger).where(F.col("rules") == version).drop("rules")
    return addressed.select("doc_id", "blob").join(known.dropDuplicates(["blob"]), "blob", "left").select("doc_id", "blob", "kinds", "starts", "ends")


def finding_digest(findings: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of the base spans, and all spans as
    text (``kind:start:end``, joined by commas) for each row of findings."""
    spans = F.transform(
        F.arrays_zip("kinds", "starts", "ends"), lambda s: F.concat_ws(":", s["kinds"], s["starts"].cast("string"), s["ends"].cast("string"))
    )
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long")
    base = F.filter("all_spans", lambda s: F.substring_index(s, ":", 1).isin(*BASE_KINDS))
    return findings.withColumn("all_spans", spans).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join("all_spans", ",").alias("spans"),
    )


def mask_secrets(text: str, kinds: list[str], starts: list[int], ends: list[int]) -> str:
    """``text`` with each span replaced by its kind in angle brackets."""
    at, parts = 0, []
    for kind, start, end in zip(kinds, starts, ends):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def masked_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and columns stay."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(name).to_pylist() for name in ("text", "kinds", "starts", "ends")])
            masked = [mask_secrets(text, *spans) if spans[0] else text for text, *spans in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(masked, pa.string())], ["doc", "text"])

    blobs = secret_findings(docs, ledger).where(F.size("kinds") > 0).select("blob", "kinds", "starts", "ends").dropDuplicates(["blob"])
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    addressed = docs.select(F.struct(*rest).alias("doc"), "text", F.sha2(F.encode("text", "UTF-8"), 256).alias("blob"))
    found = addressed.join(blobs, "blob", "left").drop("blob")
    masked = found.mapInArrow(mask, found.select("doc", "text").schema)
    return masked.select(*[F.col("text") if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns])
