"""A Merkle manifest of a corpus: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source, in the order of their ids, form a
tree in which each node covers up to three nodes of the level below; the tops
of these trees form one more tree, whose top is the root.

Nodes are labelled with the interval of leaf ranks they cover. Levels are
handled in buckets of ``LEVELS``: a bucket's nodes with a common ancestor at
its upper end are few, whatever the size of the tree. Within such a family,
the nodes inside a parent's interval are its children, and those that remain
without a node's own interval are its siblings. A containment join then
attaches the ancestors in the bucket above. So a leaf is moved a fixed number
of times, though its proof grows with the logarithm of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import saved, table

WIDTH = 3
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"
Node = tuple[int, int, str]
PART_BITS = 33


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or a dash if it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with the interval ``lo``, ``hi`` of their rank in their ``tree``, and its number of leaves ``n``.

    Rows are sorted in ranges of tree and ``order``, so a large tree spans
    many tasks; a rank is the position in the range plus the rows of the tree
    in the ranges before.
    """
    place = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    place = saved(place.withColumn("at", F.monotonically_increasing_id()), "ranked-leaves")
    part = F.shiftright("at", PART_BITS).alias("part")
    runs = place.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"),
    )
    rank = F.col("at") + F.col("shift")
    found = place.withColumn("part", part).join(runs, ["tree", "part"])
    return found.withColumns({"lo": rank, "hi": rank}).drop("at", "part", "shift")


def climb(nodes: list[Node], levels: range, size: int) -> tuple[Node, list[list[dict]]]:
    """The common ancestor of a family of nodes, and each node's steps through ``levels`` on the way to it.

    Nodes are ``lo``, ``hi`` and digest, by rank, in a tree of ``size`` leaves.
    A step has the digests of the siblings before and after the node.
    """
    steps: list[list[dict]] = [[] for _ in nodes]
    below = [[own] for own in steps]
    for level in levels:
        if size <= WIDTH**level:
            break
        parents, covered, at = [], [], 0
        for _, inside in groupby(nodes, lambda node: node[0] // WIDTH ** (level + 1)):
            children = list(inside)
            for (lo, hi, _), own in zip(children, below[at:], strict=False):
                before = "".join(digest for _, end, digest in children if end < lo)
                after = "".join(digest for start, _, digest in children if start > hi)
                for leaf in own:
                    leaf.append({"before": before, "after": after})
            digest = hashlib.sha256("".join(digest for *_, digest in children).encode()).hexdigest()
            parents.append((children[0][0], children[-1][1], digest))
            covered.append(list(chain.from_iterable(below[at : at + len(children)])))
            at += len(children)
        nodes, below = parents, covered
    return nodes[0], steps


def families(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """The rows of each family of nodes, which follow each other and may span batches."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(batch["tree"].to_pylist(), (n // width for n in batch["lo"].to_pylist()), strict=True))
        at = 0
        for key, own in groupby(keys):
            size = len(list(own))
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, size))
            last, at = key, at + size
    if held:
        yield pa.Table.from_batches(held)


def proofs(nodes: DataFrame, largest: int, level: int = 0, levels: int = LEVELS) -> DataFrame:
    """``nodes`` with their ``steps`` up to the top of their tree, and its digest ``top``.

    ``nodes`` are those of ``level``, with ``tree, lo, hi, n, digest`` and any
    other columns; ``largest`` is the number of leaves of the largest tree.
    """
    bucket, width = range(level, level + levels), WIDTH ** (level + levels)

    def climbed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = pa.struct([("lo", pa.int64()), ("hi", pa.int64()), ("digest", pa.string())])
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        for rows in families(batches, width):
            own = list(zip(*(rows[c].to_pylist() for c in ("lo", "hi", "digest")), strict=True))
            top, steps = climb(own, bucket, rows["n"][0].as_py())
            tops = pa.array([dict(zip(("lo", "hi", "digest"), top, strict=True))] * len(own), label)
            rows = rows.append_column("steps", pa.array(steps, pa.list_(step))).append_column("ancestor", tops)
            yield from rows.combine_chunks().to_batches()

    family = F.floor(F.col("lo") / width).cast("long")
    sorted_nodes = nodes.repartition("tree", family).sortWithinPartitions("tree", "lo")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    rows = sorted_nodes.mapInArrow(climbed, f"{schema}, steps {STEPS}, ancestor struct<lo:long,hi:long,digest:string>")
    if largest <= width:
        return rows.withColumn("top", F.col("ancestor.digest")).drop("ancestor")
    rows = saved(rows, "nodes")
    above = proofs(rows.where("lo = ancestor.lo").select("tree", "n", "ancestor.*"), largest, bucket.stop, levels).select(
        F.col("tree").alias("in_tree"), F.floor(F.col("lo") / width).cast("long").alias("family"),
        F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("steps").alias("more"), "top",
    )
    contained = (F.col("tree") == F.col("in_tree")) & (family == F.col("family")) & F.col("lo").between(F.col("from"), F.col("to"))
    return rows.join(above, contained).withColumn("steps", F.concat("steps", "more")).drop(
        "ancestor", "in_tree", "family", "from", "to", "more"
    )


def largest_tree(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def with_proofs(leaves: DataFrame, order: list[str], levels: int = LEVELS) -> DataFrame:
    """``leaves`` with their ``steps`` up to the root, the digest ``subroot`` of their source's tree and the ``root``.

    ``leaves`` has ``source``, ``digest`` and the columns of ``order``. Null
    is a source of its own and comes first. Rows that are equal in ``order``
    follow their digests.
    """
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    own = ranked(leaves.withColumn("tree", tree), [*order, "digest"])
    own = proofs(own, largest_tree(own), levels=levels)
    tops = own.where("lo = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    tops = ranked(saved(tops, "subroots"), ["name"])
    own = own.drop("lo", "hi", "n", "digest")
    summit = proofs(tops, largest_tree(tops), levels=levels).select(
        F.col("name").alias("tree"), F.col("steps").alias("last"), F.col("top").alias("root")
    )
    return own.join(summit, "tree").withColumns({"steps": F.concat("steps", "last")}).withColumnRenamed(
        "top", "subroot").drop("tree", "last")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest gives together with its proof."""
    return F.aggregate(steps, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(docs: DataFrame, arrived: Callable[[Column], Column] | None = None) -> DataFrame:
    """The proof of every row of ``docs``, and whether the text that ``arrived`` still has the recorded root.

    Gives ``doc_id, leaf, subroot, root, steps, folded_root, verified``.
    ``arrived`` maps the column ``text`` to what is checked against the
    manifest, by default the text itself. Nulls in any column are values of
    their own. Repeated rows are leaves of their own; an empty table has no
    rows.
    """
    fields = [F.col(c).cast("string") for c in FIELDS]
    own = leaf_digest(*fields)
    seen = leaf_digest(*fields[:-1], arrived(F.col("text")).cast("string")) if arrived else own
    leaves = saved(docs.select("doc_id", "source", own.alias("digest"), own.alias("leaf"), seen.alias("seen")), "leaves")
    found = with_proofs(leaves, ["doc_id"])
    found = found.withColumn("folded_root", folded(F.col("seen"), F.col("steps")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", "steps", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which half may have lost their line breaks.

    These are the documents whose id has an even CRC-32. A text without a line
    break is unchanged and stays verified.
    """
    half = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    lost = lambda text: F.when(half, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    found = manifest(table(spark, root, "documents"), lost)
    return found.withColumn("proof_sha256", proof_digest(F.col("steps"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
