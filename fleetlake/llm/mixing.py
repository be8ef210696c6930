"""Mixing of sources to target weights by hash thresholds.

Every document has a place between 0 and 1, given by a hash of its id. A
source contributes the documents below its threshold, so a larger budget
always keeps what a smaller one took. The threshold is found from histograms:
sizes are summed by source and range of places, and only the range in which
the budget ends is divided further, until it holds a single document. Nothing
is sorted, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.stored import stored

# Each level divides the range at the threshold into this many parts.
LEVEL_BITS = 10
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``target`` size of each source: its weight's share of all sizes.

    ``sizes`` has one row for each source with its ``source_size``. Weights go
    to sources in code point order, null last, and repeat. No target exceeds
    ``most`` times its source's size: what is over is shared among the others
    by weight, and again until none is above.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    # The final shares are min(most * size, level * weight) for one common
    # level. In ascending order of the level at which a source fills up, it is
    # the first one that fills no further source.
    filled = sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full_at", F.encode("source", "UTF-8")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", F.encode("source", "UTF-8")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(most * F.col("source_size"), F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return filled.withColumn("level", level).select("source", "source_size", target.alias("target"))


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_thresholds(rows: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Where each source's budget ends. ``rows`` has ``source``, ``size`` and
    ``place``, and is read once for each level.

    Returns a row for each source: how often the target holds it whole
    (``repeats``), the range of places in which the rest of the budget ends
    (``low``, ``bits``), the words ``missing`` there and the ``words`` it has.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = stored(
        source_targets(sizes, weights, most)
        .withColumn("repeats", full.cast("long"))
        .withColumn("missing", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
        .withColumn("low", F.lit(0).cast("long")),
        "sources",
    )
    # Invariant: the budget ends in [low, low + 2 ** bits), and ``missing``
    # words must come from the documents in that range.
    bits = HASH_BITS
    while True:
        inside = rows.join(sources.select(F.col("source").alias("of"), "low", "missing"), rows["source"].eqNullSafe(F.col("of")))
        inside = inside.where((F.shiftright(F.col("place"), bits) == F.shiftright(F.col("low"), bits)) & (F.col("size") > 0))
        bits -= min(LEVEL_BITS, bits)
        part = F.shiftright(F.col("place"), bits)
        histogram = inside.groupBy("of", "missing", part.alias("part")).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("part"))
        ends = (
            histogram.withColumn("upto", upto)
            .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("words") < F.col("missing")))
            .select("of", F.shiftleft(F.col("part"), bits).alias("new_low"), (F.col("missing") - F.col("upto") + F.col("words")).alias("left"), "words", "documents")
        )
        sources = stored(
            sources.drop("words", "documents")
            .join(ends, sources["source"].eqNullSafe(ends["of"]) & ends["new_low"].isNotNull(), "left")
            .withColumn("low", F.coalesce("new_low", "low"))
            .withColumn("missing", F.coalesce("left", F.lit(0)).cast("long"))
            .drop("of", "new_low", "left"),
            "sources",
        )
        if bits == 0 or sources.where("documents > 1").isEmpty():
            return sources.drop("documents").withColumn("bits", F.lit(bits))


def _taken() -> Column:
    """Words taken of a document, from its size and place and its source's row."""
    once_more = (
        F.when(F.col("words").isNull() | (F.col("size") == 0), 0)
        .when(F.col("place") < F.col("low"), F.col("size"))
        .when(F.expr("shiftright(place, bits) = shiftright(low, bits)"), F.floor(F.col("size") * F.col("missing") / F.col("words")))
        .otherwise(0)
    )
    return (F.col("size") * F.col("repeats") + once_more).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (both of its source) and ``taken``: all its words as often as the target
    holds the source whole, and once more if the document lies below the
    source's threshold. The one document at the threshold gives just the words
    still missing. Rows with equal id and text have one place and share what is
    missing. Null sources form one source; empty texts give nothing.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place().alias("place")), "mix")
    sources = source_thresholds(rows, weights, most).withColumnRenamed("source", "of")
    return rows.join(sources, rows["source"].eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", _taken().alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, see ``mix``.

    Documents stay whole: the one at a source's threshold is taken once more if
    that comes nearer to the target than leaving it out.
    """
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), _place().alias("place"))
    sources = source_thresholds(stored(sized.drop("doc"), "mix"), weights, most).withColumnRenamed("source", "of")
    at_threshold = F.expr("shiftright(place, bits) = shiftright(low, bits)") & (2 * F.col("missing") >= F.col("words"))
    once_more = F.col("words").isNotNull() & ((F.col("place") < F.col("low")) | at_threshold)
    times = F.when(F.col("size") > 0, F.col("repeats") + once_more.cast("long")).otherwise(0)
    taken = sized.join(sources, sized["source"].eqNullSafe(F.col("of"))).withColumn("times", times.cast("int")).where("times > 0")
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")
