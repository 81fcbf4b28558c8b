"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark texts are cut into passages and weighted by TF-IDF, with document
frequencies over the whole corpus. A randomised SVD, whose sums are made in
Spark tasks, gives each block of passages a latent space of 128 dimensions.
Windows of every document are folded into that space; those with a high enough
cosine to a passage are candidates. A candidate counts if, within a stretch of
twice the benchmark text's length, the longest common subsequence of words
covers most of that text, or half of it together with its answer, the last
sentence. Large benchmarks are searched for one block at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import free_name, saved, table

PASSAGE = 48
#: Lengths of windows, distances between them and their least cosines: for passages of more than half the usual length, and for shorter ones.
WINDOWS = ((PASSAGE, PASSAGE // 3, 0.35), (PASSAGE // 3, PASSAGE // 6, 0.5))
DIMENSIONS, SPARE = 128, 32
#: Words of a text that are projected at once, a multiple of all distances between windows.
SPAN = 16 * PASSAGE
BLOCK = 512
TASK_ROWS = 256
COUNTED_WORDS = 500_000
#: Tasks that count words get the benchmark's words if there are no more than these; otherwise they count all words.
SHARED_WORDS = 50_000
COPIED, PARAPHRASED = 0.8, 0.5
MARKS = ".,;:!?"
FOUND = "array<struct<item_id:long,cosine:double,overlap:double>>"


def terms(text: str | None) -> list[str]:
    """The lower-cased words of a text, without a mark at their ends."""
    return plain((text or "").lower().split())


def plain(words: list[str]) -> list[str]:
    return [w[:-1] if w[-1] in MARKS else w for w in words]


def summed_fours(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The sums of the ``table`` rows of every four ``ids``: first, second, third and last four of all stretches of 16."""
    first, second, third, last = table.take(ids.reshape(-1, 4, 4).transpose(2, 1, 0), axis=0)
    return first + second + third + last


def summed_windows(fours: np.ndarray, size: int, step: int, n: int) -> np.ndarray:
    """The sums of ``n`` windows of ``size`` words, one every ``step`` words, from ``summed_fours``."""
    total, each = np.empty((n, fours.shape[2]), fours.dtype), 16 // step
    for start in range(min(each, n)):
        part = total[start::each]
        numbers = range(start * step // 4, (start * step + size) // 4)
        part[:] = reduce(np.add, (fours[i % 4, i // 4 : i // 4 + len(part)] for i in numbers))
    return total


@dataclass
class Item:
    item_id: int
    words: list[str]
    answer: frozenset[str]

    def __post_init__(self) -> None:
        self.different = frozenset(self.words)

    def most(self, there: set[str]) -> int:
        """No fewer than the item's words that are ``there``: each different word that is missing counts once."""
        return len(self.words) - len(self.different) + len(self.different & there)


@dataclass
class LatentIndex:
    """The latent space of one block of passages and the passages in it.

    ``vocabulary`` has every word with and without a mark at its end.
    ``space`` has a row for each word, already times its weight, and a last row
    of zeros for all other words. ``owners`` has the position in ``items`` of
    each passage, and ``kinds`` the long and the short passages, as in ``WINDOWS``.
    ``inside`` has a 1 where the word of a row of ``space`` is one of the item's.
    """

    vocabulary: dict[str, int]
    space: np.ndarray
    passages: np.ndarray
    items: list[Item]
    owners: np.ndarray
    kinds: tuple[np.ndarray, np.ndarray]
    inside: np.ndarray

    def __post_init__(self) -> None:
        sizes = np.array([len(item.words) for item in self.items])
        self.searched = []
        for (size, step, least), passages in zip(WINDOWS, self.kinds, strict=True):
            owners = self.owners[passages]
            # A window that cuts a copy's end off still has this many of its words.
            few = np.ceil(PARAPHRASED * (np.minimum(sizes[owners], size) - step)).clip(0).astype(np.uint8)
            if len(passages):
                self.searched.append((size, step, least, self.passages[passages], owners, few))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item position, start and cosine of every window of ``words`` near a passage.

        A window's length is the length of its projection, so words that no
        passage has don't lower the cosine, however many or rare they are.
        """
        ids = np.full(len(words) + SPAN + PASSAGE, len(self.space) - 1)
        ids[: len(words)] = np.fromiter(map(self.vocabulary.get, words, repeat(len(self.space) - 1)), np.int64, len(words))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        for at in range(0, len(words), SPAN):
            stop = min(at + SPAN, len(words)) + PASSAGE
            part = ids[at : stop + (at - stop) % 16]
            fours, inside = summed_fours(self.space, part), summed_fours(self.inside, part)
            for size, step, least, latent, owners, few in self.searched:
                starts = np.arange(at, min(at + SPAN, max(1, len(words) - size + step)), step)
                if not len(starts):
                    continue
                folded = summed_windows(fours, size, step, len(starts))
                lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", folded, folded)), 1e-6)
                cosines = folded @ latent.T
                places = np.flatnonzero(cosines >= (least * lengths)[:, None])
                row, column = np.divmod(places, len(owners))
                full = summed_windows(inside, size, step, len(starts))[row, owners[column]] >= few[column]
                row, column, places = row[full], column[full], places[full]
                found.append((owners[column], starts[row], cosines.ravel()[places] / lengths[row]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for every word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        if same := places.get(word):
            hit = row & same
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def overlap(item: Item, words: list[str]) -> float:
    """The largest share of the item that stands in order in a stretch of ``words`` of twice its length.

    A share below ``COPIED`` counts only from ``PARAPHRASED`` on and beside half
    of the answer's words; others are 0.
    """
    size, best = len(item.words), 0.0
    if item.most(set(words)) < min(PARAPHRASED, COPIED) * size:
        return best
    for at in range(0, max(1, len(words) - size), size // 2 + 1):
        stretch = words[at : at + 2 * size]
        there = set(stretch)
        least = PARAPHRASED if 2 * len(item.answer & there) >= len(item.answer) else COPIED
        if item.most(there) < max(least, best) * size:
            continue  # no common subsequence can be long enough
        share = common_words(item.words, stretch) / size
        best = max(best, share if share >= least else 0.0)
    return best


def leaked(text: str | None, indexes: list[LatentIndex]) -> list[tuple[int, float, float]]:
    """Id, best cosine and overlap of each benchmark item that ``text`` contains."""
    words = (text or "").lower().split()
    bare: list[str] = []
    out: dict[int, tuple[int, float, float]] = {}
    for index in indexes if words else []:
        items, starts, cosines = index.near(words)
        if not len(items):
            continue
        bare = bare or plain(words)
        order = np.lexsort((starts, items))
        items, starts, cosines = items[order], starts[order], cosines[order]
        # Windows near the same item that touch each other are checked together.
        firsts = np.flatnonzero(np.append(True, (np.diff(items) != 0) | (np.diff(starts) > PASSAGE)))
        lasts = np.append(firsts[1:], len(items)) - 1
        places = (items[firsts], starts[firsts], starts[lasts], np.maximum.reduceat(cosines, firsts))
        for position, first, last, cosine in zip(*(x.tolist() for x in places), strict=True):
            item = index.items[position]
            window = WINDOWS[len(item.words) <= PASSAGE // 2][0]
            beside = len(item.words) - min(len(item.words), window) // 2  # the window has about half of a passage
            share = overlap(item, bare[max(0, first - beside) : last + window + beside])
            if share > out.get(item.item_id, (0, 0.0, 0.0))[2]:
                out[item.item_id] = item.item_id, cosine, share
    return sorted(out.values())


def _summed(rows: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all tasks of ``part``, which gets each task's rows of TF-IDF weights."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            matrix = np.zeros((len(batch), width))
            for row, (ids, weights) in enumerate(zip(batch["ids"].to_pylist(), batch["weights"].to_pylist(), strict=True)):
                matrix[row, ids] = weights
            total += part(matrix)
        yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(add, "part binary").toLocalIterator()
    return sum((np.frombuffer(row["part"]).reshape(shape) for row in parts), np.zeros(shape))


def latent_space(rows: DataFrame, width: int, size: int = DIMENSIONS, passes: int = 2, seed: int = 3) -> np.ndarray:
    """The ``size`` leading right singular vectors of the matrix with ``rows`` (``ids``, ``weights``), by randomised SVD.

    A few more random directions than that are multiplied with the matrix and
    its transpose in each pass, and made orthogonal; a small matrix of inner
    products then gives the singular vectors. Those without weight are left
    out.
    """
    tried = min(size + SPARE, width)
    basis = np.random.default_rng(seed).normal(size=(width, tried))
    for _ in range(passes):
        basis = np.linalg.qr(_summed(rows, (width, tried), lambda a, b=basis: a.T @ (a @ b), width))[0]
    values, turn = np.linalg.eigh(_summed(rows, (tried, tried), lambda a, b=basis: (a @ b).T @ (a @ b), width))
    return basis @ turn[:, values > 1e-9 * max(values.max(), 1e-300)][:, -size:]


def with_marks(words: Iterable[str]) -> dict[str, str]:
    """Each word, and each word with a mark at its end, to the word."""
    words = list(words)
    return {w + mark: w for w in words for mark in MARKS} | {w: w for w in words}


def document_frequencies(docs: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """``word`` and ``n``, the number of documents that contain it; the empty word counts all documents.

    With a list of ``wanted`` words, others are left out.
    """
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(with_marks(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = (text.as_py() or "").lower().split()
                there = set(map(shared.value.get, words)) - {None} if shared else plain(list(set(words)))
                found.update({*there, ""})
                if len(found) > COUNTED_WORDS:
                    yield pa.record_batch({"word": list(found), "n": pa.array(found.values(), pa.int64())})
                    found.clear()
        yield pa.record_batch({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def benchmark_items(benchmark: DataFrame, block: int) -> Iterator[list[tuple[Item, list[str]]]]:
    """Passages with their items, in lists of ``block`` passages or a few more; no item is in two lists."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    part: list[tuple[Item, list[str]]] = []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if len(part) >= block and part[-1][0].item_id != row["item_id"]:
            yield part
            part = []
        if words := terms(row["text"]):
            last = [s for s in re.split(r"(?<=[.!?])\s+", row["text"].strip()) if terms(s)][-1]
            item = Item(row["item_id"], words, frozenset(terms(last)))
            part += [(item, words[s : s + PASSAGE]) for s in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE)]
    if part:
        yield part


def build_indexes(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> Iterator[LatentIndex]:
    """A latent index for each block of about ``block`` passages of ``benchmark`` (``item_id, text``), one after the other.

    Items whose text is null or blank are left out; repeated texts count once,
    under their smallest id. The words of all blocks are counted in one pass
    over ``docs``.
    """
    words = benchmark.select(F.explode(F.arrow_udf(_item_words, "array<string>")("text")).alias("word"))
    wanted = saved(words.distinct(), "benchmark-words")
    first = [row["word"] for row in wanted.limit(SHARED_WORDS + 1).collect()]
    counted = document_frequencies(docs, first if len(first) <= SHARED_WORDS else None)
    frequencies = saved(counted.join(wanted, "word", "left_semi"), "word-counts")
    for part in benchmark_items(benchmark, block):
        items = list({id(item): item for item, _ in part}.values())
        vocabulary = sorted({w for item in items for w in item.words if w})
        own = spark.createDataFrame([(w,) for w in ["", *vocabulary]], "word string")
        counts = dict(map(tuple, frequencies.join(own, "word", "left_semi").collect()))
        weights = np.array([math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in vocabulary])
        number = {w: i for i, w in enumerate(vocabulary)}
        marked = {form: number[w] for form, w in with_marks(vocabulary).items()}
        vectors = []
        for _, words in part:
            ids, n = np.unique([number[w] for w in words if w], return_counts=True)
            tf_idf = n * weights[ids]
            vectors.append((ids.tolist(), (tf_idf / max(np.linalg.norm(tf_idf), 1e-12)).tolist()))
        rows = spark.createDataFrame(vectors, "ids array<long>, weights array<double>").coalesce(-(-len(vectors) // TASK_ROWS))
        space = latent_space(rows, len(vocabulary))
        latent = np.array([np.array(w) @ space[i] for i, w in vectors])
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
        place = {id(item): i for i, item in enumerate(items)}
        owners = np.array([place[id(item)] for item, _ in part])
        short = np.array([len(words) <= PASSAGE // 2 for _, words in part])
        weighted = np.append(space * weights[:, None], np.zeros((1, space.shape[1])), axis=0).astype(np.float32)
        inside = np.zeros((len(weighted), len(items)), np.uint8)
        for i, item in enumerate(items):
            inside[[number[w] for w in item.words if w], i] = 1
        yield LatentIndex(marked, weighted, latent.astype(np.float32), items, owners, (np.flatnonzero(~short), np.flatnonzero(short)), inside)


def _item_words(texts: pa.Array) -> pa.Array:
    return pa.array([["", *terms(t.as_py())] for t in texts], pa.list_(pa.string()))


def find_leaks(spark: SparkSession, text: Column, indexes: list[LatentIndex]) -> Column:
    """The benchmark items that each text contains, with cosine and overlap."""
    shared = spark.sparkContext.broadcast(indexes)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]))
        names = ("item_id", "cosine", "overlap")
        found = (leaked(t.as_py(), shared.value) for t in texts)
        return pa.array([[dict(zip(names, x, strict=True)) for x in f] for f in found], kind)

    return find(text)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for every document and benchmark item that it contains; clean documents have none.

    Null texts contain nothing. Repeated rows give repeated results. The
    results of all blocks of the benchmark but the last are stored tables.
    """
    docs = table(spark, root, "documents")
    parts: list[DataFrame] = []
    for index in build_indexes(spark, docs, table(spark, root, "benchmark")):
        parts[-1:] = [saved(part, "leaks") for part in parts[-1:]]
        parts.append(_leaks(spark, docs, [index]))
    return reduce(DataFrame.union, parts) if parts else _leaks(spark, docs, [])


def _leaks(spark: SparkSession, docs: DataFrame, indexes: list[LatentIndex]) -> DataFrame:
    found = docs.select("doc_id", F.explode(find_leaks(spark, F.col("text"), indexes)).alias("leak"))
    return found.select("doc_id", "leak.*")


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Null and empty texts contain nothing and stay, as do repeated rows. An
    empty benchmark removes nothing. What each block of the benchmark leaves is
    stored before the next one is searched for.
    """
    own, kept = free_name(docs, "leaks"), docs
    for i, index in enumerate(build_indexes(spark, docs, table(spark, root, "benchmark"))):
        kept = saved(kept, "without-leaks") if i else kept
        kept = kept.withColumn(own, find_leaks(spark, F.col("text"), [index])).where(F.size(own) == 0).drop(own)
    return kept
