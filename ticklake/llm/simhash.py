"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints at most three bits apart agree on at least two of five blocks of
bits. So the different fingerprints are dealt into shards by every pair of
blocks, and each shard is searched on its own with a BK-tree. A shard holds
few fingerprints unless many texts are near copies; large shards are cut into
chunks, and every pair of chunks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import free_name, saved, table
from ticklake.llm.components import components

WORDS = 3
MAX_BITS = 3
CHUNK = 4096
SEED = 42
BLOCK_SHINGLES = 1 << 16


def simhash(text: str | None, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and ASCII white space parts words. A bit is
    set if it is set in more than half of the shingles' hashes. A text with
    fewer words is one shingle; a text without words has the fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    total = len(found) - size + 1
    ones = np.zeros(64, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for at in range(0, total, BLOCK_SHINGLES):
        end = min(at + BLOCK_SHINGLES, total)
        shingles = map(b" ".join, zip(*(found[at + i : end + i] for i in range(size)), strict=True))
        hashes = np.fromiter(map(digest, shingles), np.uint64, end - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """``simhash`` of each text as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def tree_components(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each of the different ``codes``, the position of the first one it is linked with, directly or not.

    A BK-tree: a node's children are keyed by their distance to it, and a code
    at distance d can have neighbours only below the keys d - radius to
    d + radius. The tree is built as the search goes down, with all codes
    searching at once.
    """
    group, everything = np.arange(len(codes)), np.arange(len(codes))
    todo = [(everything, everything)]
    while todo:
        below, seeking = todo.pop()
        node, below = below[0], below[1:]
        away = np.bitwise_count(codes[seeking] ^ codes[node]).astype(np.int64)
        near = group[seeking[away <= radius]]
        if len(near):
            known = np.unique(np.append(near, group[node]))
            if len(known) > 1:
                group[np.isin(group, known)] = known[0]
        keys = np.bitwise_count(codes[below] ^ codes[node])
        for key in np.unique(keys):
            inside = seeking[np.abs(away - int(key)) <= radius]
            if len(inside):
                todo.append((below[keys == key], inside))
    return group


def near_links(codes: DataFrame, radius: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``radius`` bits apart.

    ``codes`` has the different fingerprints as column ``code``. Within a shard
    each fingerprint is linked only with the first of its component there, so
    there are never more links than fingerprints in shards.
    """
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(
        *(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed))
    )
    dealt = codes.select("code", F.explode(keys).alias("shard"))
    chunks = F.ceil(F.count("*") / chunk).cast("int")
    large = dealt.groupBy("shard").agg(F.count("*").alias("n"), chunks.alias("chunks")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("code"), F.col("chunks")).cast("int")
    cells = (
        dealt.join(large, "shard")
        .withColumn("own", own)
        .select("code", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select("code", F.struct("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .select("code", F.xxhash64("cell").alias("cell"))
    )
    # Two cells with the same hash are searched together, which finds the same links.

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches):
            cell = np.unique(cell)
            group = tree_components(cell.view(np.uint64), radius)
            linked = group != np.arange(len(cell))
            if linked.any():
                yield pa.record_batch({"a": cell[linked], "b": cell[group[linked]]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of each run of rows with the same cell, of which batches may hold parts."""
    last, held = None, []
    for batch in batches:
        codes, cells = batch["code"].to_numpy(), batch["cell"].to_numpy()
        starts = np.append(0, np.flatnonzero(cells[1:] != cells[:-1]) + 1) if len(cells) else []
        for start, end in zip(starts, [*starts[1:], len(cells)], strict=True):
            if held and cells[start] != last:
                yield np.concatenate(held)
                held = []
            last = cells[start]
            held.append(codes[start:end])
    if held:
        yield np.concatenate(held)


def group_near_copies(docs: DataFrame, words: int = WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest id among the documents that a chain of
    near fingerprints reaches, or null if none of them has an id. Equal texts
    have equal fingerprints, so copies are searched once however many there
    are.
    """
    rows = saved(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), words).alias("code")), "fingerprints")
    codes = saved(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = components(near_links(codes.select("code"), radius)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("code", "component_id")
    return rows.join(named, "code").select("doc_id", "code", "component_id")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the smallest id among its near copies.

    Null and blank texts have the fingerprint 0 and are near copies of each
    other. Repeated rows give repeated results; an empty table gives none.
    """
    found = group_near_copies(table(spark, root, "documents").select("doc_id", "text"))
    text = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Of repeated rows with that id one stays. Documents without an id stay.
    """
    own = free_name(docs, "component_id")
    kept = group_near_copies(docs.select("doc_id", "text")).where("doc_id = component_id")
    first = kept.select(F.col("doc_id").alias(own)).distinct()
    known = docs.join(first, F.col("doc_id") == F.col(own), "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id is null"))
