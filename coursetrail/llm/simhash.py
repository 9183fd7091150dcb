"""Document fingerprints: 64-bit SimHash, and search within a Hamming radius.

Every pair of neighbouring words is hashed, and each hash votes on the sign of 64 bits as often
as the pair occurs. Texts that share most of their pairs agree in most bits. Only built-in
functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written

BITS = 64
_HALF = BITS // 2
#: One bit in either half of a 64-bit number: two counters are summed at once.
_LANES = (1 << _HALF) | 1


def terms(text: Column) -> Column:
    """Neighbouring words as an array of pairs; the last word stands alone, and an empty text has none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("b"))


def votes(term: Column) -> list[Column]:
    """Aggregates that count, for bits i and i + 32 together, the hashes in which the bit is set."""
    h = F.xxhash64(term)
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES))).alias(f"v{i}") for i in range(_HALF)]


def fingerprint(total: Column) -> Column:
    """The bits that more than half of the ``total`` hashes set, as a 64-bit number."""
    low = [F.when(F.col(f"v{i}").bitwiseAND(F.lit((1 << _HALF) - 1)) * 2 > total, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(_HALF)]
    high = [F.when(F.shiftrightunsigned(f"v{i}", _HALF) * 2 > total, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(_HALF)]
    add = lambda bits: reduce(Column.bitwiseOR, [b.cast("long") for b in bits])
    return add(low).bitwiseOR(F.shiftleft(add(high), _HALF))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bits on which two fingerprints agree."""
    return 1.0 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def fingerprints(texts: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` with ``column`` replaced by its ``fingerprint``. Null and empty texts get 0.

    Equal rows come out once, with their number as ``copies``. Their votes add up, which leaves the
    majority as it is, so rows need no number of their own, which a repeated task might deal out anew.
    """
    others = [c for c in texts.columns if c != column]
    listed = texts.select(*others, F.xxhash64(column).alias("_text"), terms(F.col(column)).alias("_terms"))
    return (listed.select(*others, "_text", F.greatest(F.size("_terms"), F.lit(1)).alias("_size"), F.explode_outer("_terms").alias("_term"))
            .groupBy(*others, "_text", "_size").agg(F.count("*").alias("_rows"), F.count("_term").alias("_total"), *votes(F.col("_term")))
            .select(*others, fingerprint(F.col("_total")).alias("fingerprint"), F.expr("cast(_rows div _size as int)").alias("copies")))


def next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, third, next_id): the next smaller doc_id, and the largest after the smallest. Null counts as smallest.

    ``third`` is the largest that ``docs`` has for the id. Ids are dealt by range, each range is ordered by
    itself, and only the ranges' own ends are looked at together.
    """
    ids = written(docs.groupBy("doc_id").agg(F.max("third").alias("third")).repartitionByRange(F.desc("doc_id"))
                  .withColumn("part", F.spark_partition_id()), "ids")
    ends = ids.groupBy("part").agg(F.min_by(F.struct("doc_id"), F.struct(F.col("doc_id").isNull(), -F.col("doc_id"))).alias("first"))
    order = Window.orderBy("part")
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("beyond"))
    within = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return (ids.withColumn("next", F.lead(F.struct("doc_id")).over(within)).join(F.broadcast(ends), "part")
            .select("doc_id", "third", F.coalesce("next", "beyond")["doc_id"].alias("next_id")))


def name(doc_id: str) -> Column:
    """An id to join by, which is not null."""
    return F.coalesce(F.col(doc_id).cast("string"), F.lit(""))


def with_edits(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_chars``, ``next_id`` and ``edited``.

    Only the letters that a document lends to the one before it travel there, not its whole text.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    order = written(next_ids(docs.select("doc_id", third.alias("third"))), "order")
    own = docs.select(name("doc_id").alias("id"), "text")  # the same columns on both sides, so that texts are shuffled once
    lent = own.join(order.select(name("next_id").alias("id"), name("doc_id").alias("before"), F.col("third").alias("lent")), "id")
    heads = lent.groupBy(F.col("before").alias("id")).agg(F.min(F.expr("substring(text, 1, lent)")).alias("head"))
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars as int) - third)"), F.expr("substring(head, 1, third)"))
    return (own.join(order.select(name("doc_id").alias("id"), "doc_id", "next_id"), "id").join(heads, "id")
            .withColumns({"n_chars": F.length("text").cast("long"), "third": third})
            .select("doc_id", "text", "n_chars", "next_id", edited.alias("edited")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy, and of the next document, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next document's, in
    descending order of doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next for every row; null texts count as empty. Where
    a doc_id repeats, the smallest of its texts stands for it as the next document.
    """
    rows = with_edits(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    keys = ["doc_id", "n_chars", "edited_sha256", "next_id", "row"]
    pairs = (rows.withColumns({"edited_sha256": F.sha2("edited", 256), "row": F.xxhash64("text")})
             .select(*keys, F.posexplode(F.array("text", "edited")).alias("kind", "text")))
    found = written(fingerprints(pairs).groupBy(*keys).agg(
        F.max(F.when(F.col("kind") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("kind") == 1, F.col("fingerprint"))).alias("edited"), F.max("copies").alias("copies")), "fingerprints")
    after = found.groupBy(name("doc_id").alias("id")).agg(F.min("own").alias("next_own"))
    return (found.withColumn("id", name("next_id")).join(after, "id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "n_chars", "edited_sha256", F.lpad(F.lower(F.hex("own")), 16, "0").alias("fingerprint"),
                    F.lpad(F.lower(F.hex("edited")), 16, "0").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next_own")).alias("near_next")))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """(query, found, distance): all fingerprints of ``index`` within ``radius`` bits of those of ``queries``.

    The bits are cut into ``radius`` + 1 blocks. Two fingerprints that differ in ``radius`` bits
    agree in one block at least, so one table per block, keyed by it, finds every pair. Equal
    fingerprints are looked up once; nulls match nothing.
    """
    size = -(-BITS // (radius + 1))
    blocks = F.array(*[F.shiftrightunsigned("fingerprint", k * size).bitwiseAND(F.lit((1 << min(size, BITS - k * size)) - 1 if size < BITS else -1))
                       for k in range(radius + 1)])
    def side(df: DataFrame, name: str) -> DataFrame:
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.posexplode(blocks).alias("table", "block")))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return (side(queries, "query").join(side(index, "found"), ["table", "block"]).where(distance <= radius)
            .select("query", "found", distance.alias("distance")).distinct())
