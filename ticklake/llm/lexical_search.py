"""Ranked lexical search: the best documents for each query, by weighted terms.

Documents are tokenised once and kept as the numbers of the queries' terms they
hold. Every task then searches its documents shard by shard. In a shard, a
term's posting list is clustered into blocks of similar documents, and each
block has a summary: the greatest value of every term in it. A query's score
in a block is at most the sum of its terms in the summary, so blocks that
can't beat the query's worst result so far are skipped, and no others. Rare
terms come first; a query is done once its remaining terms together can't
reach that result. All values are whole numbers below 2^53, so sums of doubles
are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import saved, table

BEST = 10
#: ASCII letters in lower case and digits stay, other ASCII characters part terms, all others belong to them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Distinct terms of the queries that are searched for in one pass over the documents.
PASS_TERMS = 1 << 18
#: Distinct terms of the queries that are compared at once, and the numbers in a shard's table of documents by terms.
GROUP_TERMS = 8192
SHARD_CELLS = 6 << 20
BLOCK = 16
SKETCH = 32
#: Documents that set the least score worth reporting before all are searched.
FLOOR_DOCS = 16_384
NO_ID = (1 << 63) - 1
INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


@dataclass
class Group:
    """Queries that are compared at once: their numbers, and which ``terms`` (numbers of terms) each one has."""

    queries: list[int]
    terms: np.ndarray
    uses: np.ndarray


@dataclass
class QuerySet:
    """The queries of one pass: their ids, the number of each term, and their groups."""

    ids: list[int | None]
    vocabulary: dict[bytes, int]
    groups: list[Group]


def query_sets(queries: DataFrame) -> Iterator[QuerySet]:
    """The queries (``item_id, text``) in sets of at most about ``PASS_TERMS`` terms."""
    held: list[tuple[int | None, list[bytes]]] = []
    size = 0
    for row in queries.select("item_id", "text").toLocalIterator():
        own = sorted(set(terms(row["text"])))
        if held and size + len(own) > PASS_TERMS:
            yield query_set(held)
            held, size = [], 0
        if own:
            held.append((row["item_id"], own))
            size += len(own)
    if held:
        yield query_set(held)


def query_set(items: list[tuple[int | None, list[bytes]]]) -> QuerySet:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in items for t in own}))}
    groups, held, known = [], [], set()
    for query, (_, own) in enumerate(items):
        numbers = {vocabulary[t] for t in own}
        if held and len(known | numbers) > GROUP_TERMS:
            groups.append(_group(held))
            held, known = [], set()
        held.append((query, numbers))
        known |= numbers
    return QuerySet([i for i, _ in items], vocabulary, [*groups, _group(held)])


def _group(held: list[tuple[int, set[int]]]) -> Group:
    columns = np.array(sorted(set().union(*(own for _, own in held))))
    uses = np.array([np.isin(columns, list(own)) for _, own in held], float).T
    return Group([query for query, _ in held], columns, uses)


def indexed(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms ``n``, and which terms of ``vocabulary`` it has, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                own, n = np.unique([known[w] for w in words if w in known], return_counts=True)
                sizes.append(len(words))
                numbers.append(own.astype(np.int32))
                counts.append(n.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, numbers)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *x]))) for x in (numbers, counts)]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, INDEX)


class Results:
    """The best ``size`` documents of each query so far, and the score that a further one must reach."""

    def __init__(self, floors: np.ndarray, size: int) -> None:
        self.size, self.least = size, np.maximum(floors, 1.0)
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in floors]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        if not good.any():
            return
        scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores[good], ids[good]), strict=True))
        order = np.lexsort((ids, -scores))[: self.size]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.size:
            self.least[query] = max(self.least[query], scores[order[-1]])


def similar_blocks(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of rows that puts similar ones together, and where each block of them starts.

    Rows go to the most similar of some evenly spread rows.
    """
    pivots = sketches[:: max(1, BLOCK)]
    nearest = (sketches @ pivots.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_shard(ids: np.ndarray, values: np.ndarray, group: Group, results: Results) -> None:
    """Updates ``results`` with the documents ``ids``, whose ``values`` are by document and term of ``group``."""
    queries, uses = np.array(group.queries), group.uses
    highest = values.max(axis=0)
    left = highest @ uses
    seen = np.zeros((len(queries), len(ids)), bool)
    turn = np.random.default_rng(7).normal(size=(values.shape[1], SKETCH))
    sketches = values @ turn
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-12)
    for term in np.argsort(-highest, kind="stable")[: np.count_nonzero(highest)]:
        having = uses[term] > 0
        active = np.flatnonzero(having & (left >= results.least[queries]))
        left -= highest[term] * having
        if not len(active):
            continue
        listed = np.flatnonzero(values[:, term])
        order, starts = similar_blocks(sketches[listed])
        listed = listed[order]
        columns = np.flatnonzero(uses[:, active].any(axis=1))
        own = uses[np.ix_(columns, active)]
        rows = values[np.ix_(listed, columns)]
        bounds = np.maximum.reduceat(rows, starts, axis=0) @ own
        open_blocks = bounds >= results.least[queries[active]]
        sizes = np.diff(starts, append=len(listed))
        visited = np.repeat(open_blocks.any(axis=1), sizes)
        scores = rows[visited] @ own
        wanted = np.repeat(open_blocks, sizes, axis=0)[visited]
        found = listed[visited]
        for column, query in enumerate(active.tolist()):
            new = wanted[:, column] & ~seen[query, found]
            seen[query, found[new]] = True
            results.add(int(queries[query]), scores[new, column], ids[found[new]])


def best_documents(index: DataFrame, queries: QuerySet, weights: np.ndarray, total: int, length: int, size: int,
                   floors: np.ndarray) -> DataFrame:
    """Every task's best documents for each query: ``query, item_id, doc_id, score``."""
    shared = index.sparkSession.sparkContext.broadcast((queries.ids, queries.groups, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, groups, weights, floors = shared.value
        results = Results(floors, size)
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            rows = np.repeat(np.arange(len(ids)), np.diff(batch["terms"].offsets.to_numpy()))
            number, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            norm = 10 + 90 * batch["n"].to_numpy() * total // length
            value = weights[number] * (1_000_000_000 * count // (1000 * count + 8 * norm[rows]))
            for group in groups:
                at = np.minimum(np.searchsorted(group.terms, number), len(group.terms) - 1)
                own = group.terms[at] == number
                step = max(1, SHARD_CELLS // len(group.terms))
                for start in range(0, len(ids), step):
                    here = own & (rows >= start) & (rows < start + step)
                    values = np.zeros((min(step, len(ids) - start), len(group.terms)))
                    values[rows[here] - start, at[here]] = value[here]
                    search_shard(ids[start : start + step], values, group, results)
        for query, (scores, found) in enumerate(results.found):
            if len(found):
                many = [pa.array([x] * len(found), pa.int64()) for x in (query, items[query])]
                yield pa.record_batch(
                    [*many, pa.array(found, mask=found == NO_ID), pa.array(scores.astype(np.int64))],
                    ["query", "item_id", "doc_id", "score"],
                )

    return index.where("size(terms) > 0").mapInArrow(search, "query long, item_id long, doc_id long, score long")


def search_set(docs: DataFrame, queries: QuerySet, size: int) -> DataFrame:
    """``search`` for one set of queries."""
    index = saved(indexed(docs, queries.vocabulary), "term-index")
    total, length = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    having = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    known = (queries, weights, total, length or 1, size)
    some = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + total // FLOOR_DOCS)) == 0)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    floors = np.zeros(len(queries.ids))
    for row in ranked(best_documents(some, *known, floors)).where(F.col("rank") == size).collect():
        floors[row["query"]] = row["score"]
    return ranked(best_documents(index, *known, floors)).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` highest-scoring documents (``doc_id, text``) for each query (``item_id, text``).

    Gives ``item_id, rank, doc_id, score``. Only scores above 0 count; equal
    scores go by ascending ``doc_id``, nulls last. Null and empty texts match
    nothing. Repeated rows count each time, on either side. Queries are read
    in sets of bounded size, and each set needs one pass over the texts.
    """
    found = [search_set(docs, queries, size) for queries in query_sets(queries)]
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        out = out.union(part)
    return out


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item by their words."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))
