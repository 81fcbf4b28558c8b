"""Document fingerprints from closed syncmers, in Spark SQL expressions only.

A k-mer of words is an anchor if the smallest hash among its inner word pairs
belongs to the first or the last pair. Whether it is depends on nothing but
its own words, so the same passage has the same anchors in every text, and an
edit changes only the anchors it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import table

WORDS = 8
#: White space parts words, and a run without any is cut so that unspaced scripts have anchors too.
WORD = r"\S{1,12}"
LOWEST = -(1 << 63)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, words: int = WORDS) -> Column:
    """Structs of word position ``at`` and ``code`` of each closed syncmer, in text order.

    A text without a closed syncmer, as many short ones are, has one anchor,
    the hash of all its words; an empty or null text has none.
    """
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def closed(pairs: Column, i: Column) -> Column:
        edges = F.least(F.get(pairs, i), F.get(pairs, i + (words - 2)))
        return edges <= F.least(*(F.get(pairs, i + j) for j in range(1, words - 2)))

    def found(h: Column) -> Column:
        pairs = F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        none = F.array().cast("array<int>")
        starts = F.when(F.size(h) >= words, F.sequence(F.lit(0), F.size(h) - words)).otherwise(none)
        chosen = bound(pairs, lambda p: F.filter(starts, lambda i: closed(p, i)))
        code = lambda i: F.hash(*(F.get(h, i + j) for j in range(words)))
        return bound(
            chosen,
            lambda c: F.when(F.size(c) > 0, F.transform(c, lambda i: F.struct(i.alias("at"), code(i).alias("code"))))
            .when(F.size(h) > 0, F.array(F.struct(F.lit(0).alias("at"), F.hash(h).alias("code"))))
            .otherwise(F.array().cast("array<struct<at:int,code:int>>")),
        )

    return bound(hashes, found)


def placed(found: Column) -> Column:
    """The different codes of ``anchors`` with their positions, in the order they first occur.

    A position counts from the anchor before, so that an inserted word changes
    only the next anchor's and not those of the whole rest of the text.
    """

    def code(anchor: Column, i: Column) -> Column:
        return F.hash(anchor["code"], anchor["at"] - F.coalesce(F.get(found, i - 1)["at"], F.lit(0)))

    return F.array_distinct(F.transform(found, code))


def codes(text: Column, words: int = WORDS) -> Column:
    """``placed`` anchors of a text."""
    return bound(anchors(text, words), placed)


def as_text(found: Column) -> Column:
    """Anchor codes as one string, eight hex digits each."""
    digits = F.transform(found, lambda c: F.lpad(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of anchor codes that two texts have in common, of the one that has more; 1 if both have none."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(most, F.lit(1)))


def with_next(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row after it by ``doc_id``; after the last comes the first.

    Rows are dealt into ranges of ids, and the first row of each range is a
    guest in the range before it. Rows without an id come first; rows with the
    same id are in the order of their texts' hashes.
    """
    docs = docs.withColumn("order", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)))
    steps = [i / ranges for i in range(ranges)]
    starts = sorted(set(docs.agg(F.percentile_approx("order", steps, 10 * ranges)).first()[0] or [LOWEST]))
    lowest = docs.agg(F.min("order")).first()[0]
    starts = sorted({lowest if lowest is not None else LOWEST, *starts})
    known = F.array(*map(F.lit, starts))
    part = F.size(F.filter(known, lambda s: s <= F.col("order")))
    home = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    before = F.struct(F.when(part > 1, part - 1).otherwise(len(starts)).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.array_contains(known, F.col("order")), F.array(home, before)).otherwise(F.array(home))
    rows = docs.withColumn("place", F.explode(places))
    follow = Window.partitionBy("place.part").orderBy("place.guest", "order", "tie")
    rows = rows.withColumn("next", F.lead(F.struct(*columns)).over(follow))
    return rows.where("not place.guest").drop("order", "place")


def document_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its last quarter replaced with the start of the next
    document. A null text counts as empty: its fingerprint is an empty string.
    A single row is its own next document.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", codes(F.col("text")).alias("codes"), F.xxhash64("text").alias("tie"))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    length = F.length("text")
    moved = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - moved), F.substring("next.text", F.lit(1), moved))
    rows = with_next(docs, ["text", "codes"], ranges).withColumn("edited", edited)
    rows = rows.withColumn("edited_codes", codes(F.col("edited")))
    return rows.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("codes")).alias("fingerprint"),
        as_text(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next.codes")).alias("near_next"),
    )
