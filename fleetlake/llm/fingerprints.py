"""Document fingerprints from invertible Bloom lookup sketches.

A text's paragraphs (sentences and lines, the long ones cut further) are hashed
to digests.
Each digest is added by exclusive or to one cell in each of three thirds of a
sketch. Subtracting the sketches of two versions cancels what they share. A
cell that then holds a single digest shows it by the digest's check bits:
taking it out of its other cells uncovers further ones, until every differing
digest is recovered. Each text is sketched once, by groups of digests that are
small enough to be recovered from their own sketch too.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Lines are cut at every sentence end, so that texts of a few long lines have
# several parts too.
PARAGRAPH_END = r"\n|(?<=[.!?]) |(?<=[。！？])"
# Longer sentences, in characters, are cut after one in CUT_WORDS words. Their
# hash picks them, so an edit moves no cut but those beside it.
LONG_SENTENCE = 300
CUT_WORDS = 16
CHECK_BITS = 24
# Digests that are sketched together, on average at most, and the sizes of a
# third of their sketch: larger ones for groups that can't be recovered. They are
# odd, so that a digest's three places depend on all its bits.
GROUP_DIGESTS = 12
THIRDS = (15, 61, 1021)
# Documents that stand together in one window when looking for the next one.
BUCKET_ROWS = 2000
# Ranges at most, and so rows of the table that is broadcast to find their ends.
MOST_RANGES = 20_000


def _check(digest: Column) -> Column:
    return F.hash(digest).bitwiseAND((1 << CHECK_BITS) - 1)


def _cut(sentence: Column) -> Column:
    """The parts of a long sentence. Each character beyond A to Z ends a word, as
    not all scripts have blanks."""
    words = F.split(sentence, "(?<=[^A-Za-z])")
    marked = F.transform(words, lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(CUT_WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.split(F.array_join(marked, ""), "\n")


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of ``text`` that are not blank.
    The low bits check the others. A null text has none."""
    sentences = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    parts = F.flatten(F.transform(sentences, lambda p: F.when(F.length(p) > LONG_SENTENCE, _cut(p)).otherwise(F.array(p))))
    lines = F.filter(parts, lambda p: F.trim(p) != "")
    high = F.transform(lines, lambda p: F.shiftright(F.xxhash64(p), CHECK_BITS))
    return F.array_distinct(F.transform(high, lambda h: F.shiftleft(h, CHECK_BITS).bitwiseOR(_check(h).cast("long"))))


def _toggle(cells: Column, digest: Column, third: Column) -> Column:
    """``cells`` with ``digest`` added to, or taken from, its three cells."""
    high = F.shiftright(digest, CHECK_BITS)
    at = [F.pmod(F.shiftright(high, 9 * i), third).cast("int") + i * third + 1 for i in range(3)]
    same = [F.element_at(cells, i).bitwiseXOR(digest) for i in at]
    between = lambda a, b: F.slice(cells, a + 1, b - a - 1)
    return F.concat(
        between(F.lit(0), at[0]), F.array(same[0]), between(at[0], at[1]), F.array(same[1]), between(at[1], at[2]), F.array(same[2]), between(at[2], 3 * third + 1)
    )


def sketch(digests: Column, third: Column) -> Column:
    """The ``3 * third`` cells of the sketch of ``digests``."""
    return F.aggregate(digests, F.array_repeat(F.lit(0).cast("long"), 3 * third), lambda cells, d: _toggle(cells, d, third))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def peeled(cells: Column, third: Column) -> Column:
    """The digests that a sketch of ``3 * third`` cells holds; null if peeling
    got stuck."""
    single = lambda cell: (cell != 0) & (_check(F.shiftright(cell, CHECK_BITS)).cast("long") == cell.bitwiseAND((1 << CHECK_BITS) - 1))

    def peel(state: Column, _round: Column) -> Column:
        def take(found: Column) -> Column:
            return F.struct(
                F.aggregate(found, state["cells"], lambda cells, d: _toggle(cells, d, third)).alias("cells"),
                F.concat(state["found"], found).alias("found"),
                (F.size(found) == 0).alias("done"),
            )

        return F.when(state["done"], state).otherwise(_bind(F.array_distinct(F.filter(state["cells"], single)), take))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("done"))
    # A digest can show up wrongly and be taken back later; then cells are left.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(40)), start, peel, lambda s: F.when(~F.exists(s["cells"], lambda c: c != 0), s["found"])
    )


def _dealt(digests: Column, parts: Column, shift: int) -> Column:
    """The digests dealt to ``parts`` arrays by their bits from ``shift`` on."""
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda part: F.filter(digests, lambda d: F.pmod(F.shiftright(d, shift), parts) == part))


def sketches(digests: Column) -> Column:
    """The fingerprint of a text: an array of small sketches (``cells``), each
    with the digests that peeling recovers from it (``found``).

    Digests are dealt by their value to a power of two of groups, so texts of
    about one length have groups that can be compared. A group whose sketch
    can't be peeled gets a larger one; at last its digests are listed.
    """

    def held(group: Column) -> Column:
        def attempt(third: int) -> Column:
            found = lambda cells: _bind(peeled(cells, F.lit(third)), lambda d: F.when(d.isNotNull(), F.struct(cells.alias("cells"), d.alias("found"))))
            return _bind(sketch(group, F.lit(third)), found)

        # No sketch has 3 n + 1 cells, so such a list can't be taken for one.
        rest = F.array_repeat(F.lit(0).cast("long"), F.pmod(1 - F.size(group), F.lit(3)).cast("int"))
        return F.coalesce(*[attempt(third) for third in THIRDS], F.struct(F.concat(group, rest).alias("cells"), group.alias("found")))

    def by_group(counts: Column) -> Column:
        # In two steps, as each looks at all digests once for every part.
        coarse = _dealt(digests, counts["coarse"], CHECK_BITS + 5)
        return F.transform(F.flatten(F.transform(coarse, lambda part: _dealt(part, counts["fine"], CHECK_BITS + 17))), held)

    bits = F.ceil(F.log2(F.greatest(F.size(digests) / GROUP_DIGESTS, F.lit(1.0)))).cast("int")
    half = F.floor(bits / 2).cast("int")
    power = lambda exponent: F.pow(F.lit(2.0), exponent).cast("int")
    return _bind(F.struct(power(half).alias("coarse"), power(bits - half).alias("fine")), by_group)


def digests_of(groups: Column) -> Column:
    """All digests that were recovered from a fingerprint."""
    return F.flatten(F.transform(groups, lambda group: group["found"]))


def _apart(left: Column, right: Column) -> Column:
    return F.size(F.array_except(left, right)) + F.size(F.array_except(right, left))


def differences(left: Column, right: Column) -> Column:
    """How many digests only one of two fingerprints holds.

    Groups are subtracted and what is left is peeled. If that gets stuck, or the
    fingerprints differ in size, what each one holds by itself is compared.
    """

    def of_group(pair: Column) -> Column:
        a, b = pair["left"], pair["right"]
        third = F.floor(F.size(a["cells"]) / 3).cast("int")
        rest = peeled(F.zip_with(a["cells"], b["cells"], lambda x, y: x.bitwiseXOR(y)), third)
        alike = (F.size(a["cells"]) == F.size(b["cells"])) & (F.size(a["cells"]) == 3 * third)
        return F.coalesce(F.when(alike, F.size(F.when(a["cells"] == b["cells"], F.array().cast("array<bigint>")).otherwise(rest))), _apart(a["found"], b["found"]))

    pairs = F.zip_with(left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    by_group = F.aggregate(F.transform(pairs, of_group), F.lit(0), lambda total, n: total + n)
    return F.when(F.size(left) == F.size(right), by_group).otherwise(_apart(digests_of(left), digests_of(right)))


def likeness(different: Column, left: Column, right: Column) -> Column:
    """Share of paragraphs that two versions have in common, from the number of
    ``different`` ones and the digests of both: 1 for equal versions (two empty
    ones included), 0 for nothing shared."""
    total = F.size(left) + F.size(right)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - different / total)


def fingerprint(groups: Column) -> Column:
    """Sketches as hexadecimal text, after the number of paragraphs."""
    as_text = lambda group: F.array_join(F.transform(group["cells"], lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")
    return F.concat(F.size(digests_of(groups)).cast("string"), F.lit(":"), F.array_join(F.transform(groups, as_text), ","))


def id_ranges(rows: DataFrame, bucket_rows: int) -> DataFrame:
    """``rows`` with ``bucket``, the number of the range that ``id`` lies in; the
    ranges hold about ``bucket_rows`` rows each, wherever the ids lie. Null ids
    have the bucket -1."""
    place = F.col("id").cast("double")
    ranges = min(MOST_RANGES, rows.count() // bucket_rows + 1)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx(place, shares, 10 * ranges)).first()[0] if shares else None
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    return cut.transform(rows.withColumn("place", place)).withColumn("bucket", F.when(F.col("id").isNull(), -1).otherwise(F.col("range")).cast("long")).drop("place", "range")


def with_next_text(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id``, ``text``, its ``sketches``, and ``next_text`` and
    ``next_digests`` of the next document in descending ``doc_id`` order; the
    first one follows the last. Equal ids are ordered by text; null ids come last.

    Ids are cut into ranges, one window each. The range above gets a copy of a
    range's first document, so no window spans the table.
    """
    rows = id_ranges(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")), bucket_rows)
    firsts = rows.groupBy("bucket").agg(F.max("id").alias("first_id"))
    upward = Window.orderBy("bucket")
    copies = firsts.select(
        F.col("bucket").alias("of"), "first_id", F.coalesce(F.lead("bucket").over(upward), F.min("bucket").over(Window.partitionBy())).alias("to")
    )
    copied = rows.join(F.broadcast(copies), (F.col("bucket") == F.col("of")) & F.col("id").eqNullSafe(F.col("first_id"))).select("id", "text", F.col("to").alias("bucket"))
    both = rows.withColumn("copy", F.lit(False)).unionByName(copied.withColumn("copy", F.lit(True)))
    # Only texts are shuffled; they are sketched where the windows need them.
    both = both.repartition("bucket").withColumn("digests", paragraph_digests(F.col("text"))).withColumn("sketches", sketches(F.col("digests")))
    order = Window.partitionBy("bucket").orderBy("copy", F.desc_nulls_last("id"), "text")
    return (
        both.withColumn("found", digests_of(F.col("sketches")))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_digests", F.lead("found").over(order))
        .where(~F.col("copy"))
        .select(F.col("id").alias("doc_id"), "text", "sketches", "found", "next_text", "next_digests")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    edited version has its second half replaced by the start of the next
    document's text. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited version and to the next document, worked out from
    the fingerprints). Null texts count as empty; repeated rows are all returned.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 2)))"), F.expr("left(next_text, int(floor(length(text) / 2)))"))
    rows = with_next_text(docs).withColumn("edited", F.when(half == 0, F.col("text")).otherwise(edited))
    rows = rows.withColumn("edited_digests", paragraph_digests(F.col("edited"))).withColumn("edited_sketches", sketches(F.col("edited_digests")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("sketches")).alias("fingerprint"),
        fingerprint(F.col("edited_sketches")).alias("edited_fingerprint"),
        likeness(differences(F.col("sketches"), F.col("edited_sketches")), F.col("found"), digests_of(F.col("edited_sketches"))).alias("near_edited"),
        likeness(_apart(F.col("found"), F.col("next_digests")), F.col("found"), F.col("next_digests")).alias("near_next"),
    )
