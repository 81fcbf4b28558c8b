"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, one to
three characters long, over all texts it is learned from. A text's own profile
is compared with each of them by out-of-place distance: for every n-gram of
the text, how far its rank is from its rank in the language, or the full
profile length if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import by_size, free_name, saved, table

UNKNOWN = "und"
PROFILE = 400
BLOCK_CHARS = 1 << 18
CHAR_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space if not."""
    return np.array([i if not 0xD800 <= i < 0xE000 and chr(i).isalpha() else 32 for i in range(0x110000)], np.int64)


def gram_counts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the one- to three-letter n-grams of all ``texts`` together.

    Letters are lower-cased; everything else is a word gap, written as one
    space. N-grams hold at most one gap. Texts are counted in blocks, so the
    memory depends on the number of different n-grams.
    """
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for text in texts:
        for at in range(0, len(text), BLOCK_CHARS):
            block = np.frombuffer(text[at : at + BLOCK_CHARS].lower().encode("utf-32-le", "replace"), "<u4")
            x = _letters()[block]
            x = np.concatenate(([32], x[(x != 32) | np.append(True, x[:-1] != 32)], [32]))
            two = (x[:-1] << CHAR_BITS) | x[1:]
            three = (two[:-1] << CHAR_BITS) | x[2:]
            gap = x == 32
            grams = np.concatenate((x[~gap], two[~(gap[:-1] & gap[1:])], three[~gap[1:-1]]))
            new, n = np.unique(grams, return_counts=True)
            if len(codes):
                new, where = np.unique(np.concatenate((codes, new)), return_inverse=True)
                n = np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
            codes, counts = new, n
    return codes, counts


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes first, at most ``size``; equal counts by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language of ``docs``, which has the columns ``text`` and ``lang``.

    N-grams are counted over all rows. Rows whose text or language is null do
    not count. The result has ``size`` codes for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(*(batch[c].to_pylist() for c in ("text", "lang")), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for group in by_size(texts, BLOCK_CHARS):
                    codes, counts = gram_counts(["\n".join(group)])
                    if lang in found:
                        old, n = found[lang]
                        codes, where = np.unique(np.concatenate((old, codes)), return_inverse=True)
                        counts = np.bincount(where, np.concatenate((n, counts))).astype(np.int64)
                    found[lang] = codes, counts
        for lang, (codes, counts) in found.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(codes)), "gram": codes, "n": counts})

    counted = (
        docs.select("text", "lang")
        .where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append((row["rank"], row["gram"]))
    return {lang: np.array([g for _, g in sorted(found)], np.int64) for lang, found in sorted(profiles.items())}


def identify(text: str | None, profiles: dict[str, np.ndarray], size: int = PROFILE) -> tuple[str, float]:
    """The language whose profile is nearest, and how near: 1 at equal ranks, 0 without a shared n-gram.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles. Equal distances go to the first language
    in alphabetical order.
    """
    codes, counts = gram_counts([text or ""])
    if not len(codes) or not profiles:
        return UNKNOWN, 0.0
    own = ranked(codes, counts, size)
    best = (UNKNOWN, -1.0)
    for lang, profile in profiles.items():
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)
        rank = order[at]
        away = np.where(profile[rank] == own, np.minimum(np.abs(rank - np.arange(len(own))), size), size)
        score = 1 - float(away.mean()) / size
        if score > best[1]:
            best = (lang, score)
    return best


def predict_language(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE) -> Column:
    """A struct of ``lang`` and ``score`` for each text, as ``identify`` gives them."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [identify(t.as_py(), profiles, size) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "score"],
        )

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them.

    Rows without an id belong to the two thirds. Repeated rows give repeated
    results; an empty table gives none.
    """
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(training_documents(docs))
    found = docs.select("doc_id", predict_language(F.col("text"), profiles).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that have a recognisable language, with all their columns.

    Documents without any letter go, and so do those that share no n-gram with
    any language.
    """
    profiles = learn_profiles(training_documents(docs))
    found = free_name(docs, "found")
    marked = docs.withColumn(found, predict_language(F.col("text"), profiles))
    return marked.where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") > 0)).drop(found)
