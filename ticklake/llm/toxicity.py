"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration.

The labelled rows are parted in three. The first part extends a short list of
insults with word beginnings that are far more frequent in toxic texts, the
second fits the trees, and the third calibrates their scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import saved, table

#: Common insults in English, German, French and Spanish, in lower case.
INSULTS = frozenset(
    """
    clown clowns coward creep cretin disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile jerk
    loser losers moron moronic morons pathetic pig psycho scum scumbag shameless stupid sucker trash ugly vermin
    vile worthless
    abschaum arschloch blöd depp dumm idioten schwachkopf trottel versager widerlich
    abruti connard crétin débile imbécile minable ordure pourriture salaud stupide
    asqueroso basura cretino escoria estúpido idiota inútil payaso patético tonto
    """.split()
)
#: Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted".split())
#: Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
EDGES = "\"'.,;:!?()[]{}<>*#%&|-_=+/\\"
NEAR_WORDS = 4
FEATURES = 13
FIT_ROWS = 30_000
STEMS = 1000
STEM_LENGTHS = range(3, 7)
STEM_ODDS = 10


def words_of(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def learn_stems(labelled: DataFrame, most: int = STEMS) -> list[str]:
    """Word beginnings whose odds of occurring in a toxic text are ``STEM_ODDS`` times those in another.

    ``labelled`` has ``text`` and ``label``. Beginnings must occur in three
    toxic texts; the ``most`` with the largest gain in information are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = {w for w in words_of(text or "") if w[:1].isalpha()}
                stems = {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}
                found[label].update(stems | {""})  # the empty one counts the texts
        for label, stems in enumerate(found):
            yield pa.record_batch({
                "stem": pa.array(stems.keys(), pa.string()),
                "toxic": pa.array([n * label for n in stems.values()], pa.int64()),
                "clean": pa.array([n * (1 - label) for n in stems.values()], pa.int64()),
            })

    counts = labelled.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = counts.where("stem = ''").select("toxic", "clean").first()
    if not total or not total["toxic"] or not total["clean"]:
        return []
    in_toxic = (F.col("toxic") + 0.5) / (total["toxic"] + 1)
    in_clean = (F.col("clean") + 0.5) / (total["clean"] + 1)
    gain = F.col("toxic") * F.log(in_toxic / in_clean)
    known = counts.where((F.col("stem") != "") & (F.col("toxic") >= 3) & (in_toxic > STEM_ODDS * in_clean))
    return [row["stem"] for row in known.orderBy(gain.desc(), "stem").limit(most).collect()]


def features(text: str | None, stems: frozenset[str] = frozenset()) -> list[float]:
    """Densities of insults, of insults near a second person, of capitals, punctuation and disguised words.

    A null text counts as empty; all its features are 0.
    """
    text = text or ""
    words = words_of(text)
    total = max(1, len(words))
    heads = {s[:3] for s in stems}
    learned = [i for i, w in enumerate(words) if w[:3] in heads and any(w[:n] in stems for n in STEM_LENGTHS)]
    listed = [] if INSULTS.isdisjoint(words) else [i for i, w in enumerate(words) if w in INSULTS]
    hits = sorted({*learned, *listed})
    mixed = [w for w in words if not w.isalpha() and re.search(r"[^\W\d_]", w) and re.search(r"[\d@$!*]", w)]
    disguised = sum(w.translate(LOOKALIKES) in INSULTS for w in mixed)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    size = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = max(1, int(size[65:91].sum() + size[97:123].sum() + size[0xC3:0xF5].sum()))
    chars = max(1, len(text))
    return [
        100 * len(listed) / total,
        100 * len(learned) / total,
        math.log1p(len(hits)),
        math.log1p(len({words[i] for i in hits})),
        100 * near / total,
        100 * sum(w in SECOND_PERSON for w in words) / total,
        float(size[65:91].sum()) / letters,
        float(size[33] + size[63]) / chars,
        float(size[35:48].sum()) / chars,
        100 * len(mixed) / total,
        float(disguised),
        math.log1p(len(words)),
        100 * len(hits) / total,
    ]


def text_features(text: Column, stems: list[str]) -> Column:
    known = frozenset(stems)

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        flat = np.array([features(t.as_py(), known) for t in texts], np.float64).reshape(-1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * FEATURES, pa.int32()), pa.array(flat))

    return compute(text)


def fit_and_score(rows: DataFrame, fitting: DataFrame, calibrating: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the chance of label 1.

    All tables have ``features``; the last two also have a ``label`` of 0 or
    1. If one of them lacks a label, every score is the share of label 1 in
    both, or 0 without any row.
    """
    vector = array_to_vector("features").alias("vector")
    parts = [p.select(vector, F.col("label").cast("double")).cache() for p in (fitting, calibrating)]
    counts = [p.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first() for p in parts]
    if any(not 0 < ones < n for n, ones in counts):
        share = sum(ones for _, ones in counts) / max(1, sum(n for n, _ in counts))
        return rows.withColumn("score", F.lit(share))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, seed=7)
    model = trees.fit(parts[0])

    def raw(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    scale = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score")
    scale = scale.fit(raw(parts[1]).select("raw", "label"))
    for part in parts:
        part.unpersist()
    kept = [c for c in rows.columns if c != "score"]
    return scale.transform(raw(rows.select(*kept, vector)).select(*kept, "raw")).select(*kept, "score")


def document_toxicity(spark: SparkSession, root: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled documents.

    At most ``fit_rows`` labels are learned from, those with the smallest
    hashes of their ids. Empty and null texts have a score too. Labels without
    an id or a value teach nothing. Repeated rows give repeated results.
    """

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

    docs = table(spark, root, "documents").select("doc_id", "text")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part")
    labels = table(spark, root, "labels").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"), part).where("doc_id is not null")
    picked = F.broadcast(saved(labels.orderBy(F.xxhash64("doc_id", F.lit(1)), "label").limit(fit_rows), "labels"))
    stems = learn_stems(docs.join(picked.where("part < 2"), "doc_id"))
    found = docs.select("doc_id", text_features(F.col("text"), stems).alias("features"))
    rows = saved(found, "features")
    labelled = rows.join(picked, "doc_id")
    scored = fit_and_score(rows, labelled.where("part in (2, 3)"), labelled.where("part = 4"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    scored = scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
