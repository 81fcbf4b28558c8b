"""Quality rules for documents: fixed limits, then robust multivariate outliers, in Spark SQL expressions only.

Documents with too few words or too much repetition fail at once. The others
are points: their length, word length, and shares of symbols, repeated lines
and repeated passages, transformed so that ordinary documents form one cloud.
For every language and source, a minimum-covariance-determinant estimate finds
the centre and spread of its most compact three quarters. A document too far
from that centre, by Mahalanobis distance, is rejected.

The estimate starts from three deterministic choices of rows. Each step takes
the mean and covariance of the chosen rows and then chooses those nearest by
them, which never makes the determinant larger; the start with the least
determinant wins. All steps run over all documents, as sums by group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import saved, table
from ticklake.llm.syncmers import bound

SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20

#: What a document's point consists of, and the least spread of each part. It keeps parts that hardly vary from
#: turning small differences into large distances.
PARTS = {
    "ln(greatest(n_words, 1))": 0.25,
    "ln(greatest(coalesce(try_divide(word_chars, n_words), 1), 1))": 0.05,
    "sqrt(coalesce(try_divide(n_symbols, word_chars), 0))": 0.04,
    "sqrt(coalesce(try_divide(n_dup_lines, n_lines), 0))": 0.15,
    "sqrt(coalesce(try_divide(n_repeat_words, n_words), 0))": 0.15,
}
SIZE = len(PARTS)
SHARE = 0.75
STARTS = 3
FIRST_STEPS, LAST_STEPS = 2, 4
#: Groups with fewer documents share one estimate.
LEAST_GROUP = 50
#: The covariance of the nearest three quarters of a normal cloud in five dimensions is too small by this factor.
TRUNCATION = 1.41
#: The chi-square value with five degrees of freedom that one normal point in a million exceeds.
FARTHEST = 35.9


def repeated_words(words: Column) -> Column:
    """The number of words inside windows of ``WINDOW`` words that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones
    together, so the time grows with n log n however much is repeated.
    """

    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))

    def twice(ranked: Column) -> Column:
        same = lambda x, other: F.coalesce(x["code"] == other["code"], F.lit(False))
        found = F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1)))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def counted(codes: Column) -> Column:
        ranked = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0)).otherwise(bound(bound(ranked, twice), covered))

    return bound(bound(F.transform(words, lambda w: F.xxhash64(w)), windows), counted)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every row's ``text``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    without = lambda letters: F.length(F.translate(text, letters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    pair = lambda a, b: F.struct(F.size(a).cast("long").alias("all"), b.cast("long").alias("own"))
    return docs.select(
        "doc_id", "lang", "source", without(SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: pair(x, F.size(x) - F.size(F.array_distinct(x)))).alias("lines"),
        bound(words, lambda x: pair(x, repeated_words(x))).alias("words"),
    ).select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.col("lines.all").alias("n_lines"),
        F.col("lines.own").alias("n_dup_lines"), F.col("words.all").alias("n_words"), F.col("words.own").alias("n_repeat_words"),
    )


def parts() -> dict[str, Column]:
    """The parts of a point, named ``x0, x1, ...``."""
    return {f"x{i}": F.expr(part) for i, part in enumerate(PARTS)}


def points(counted: DataFrame) -> DataFrame:
    """Rows of ``statistics`` as points ``x0, x1, ...``, each with its ``cloud``: its language and source."""
    cloud = F.to_json(F.struct("lang", "source"))
    rows = counted.select(cloud.alias("own"), *(x.alias(name) for name, x in parts().items()))
    small = rows.groupBy("own").count().where(F.col("count") < LEAST_GROUP).select("own", F.lit("").alias("shared"))
    return rows.join(small, "own", "left").select(F.coalesce("shared", "own").alias("cloud"), *(f"x{i}" for i in range(SIZE)))


def spread(chosen: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ``m*``, Cholesky factor ``f*_*`` of the covariance, and log determinant ``size`` of each group of points."""
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    found = chosen.groupBy(*keys).agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs),
    )
    least = list(PARTS.values())
    for j in range(SIZE):
        done = lambda i, j=j: sum((F.col(f"f{i}_{k}") * F.col(f"f{j}_{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"f{j}_{j}", F.sqrt(F.col(f"c{j}_{j}") + least[j] ** 2 - done(j)))
        below = {f"f{i}_{j}": (F.col(f"c{i}_{j}") - done(i)) / F.col(f"f{j}_{j}") for i in range(j + 1, SIZE)}
        found = found.withColumns(below) if below else found
    size = sum((F.ln(f"f{i}_{i}") for i in range(SIZE)), F.lit(0.0))
    return found.select(*keys, *(f"m{i}" for i in range(SIZE)), *(f"f{i}_{j}" for i, j in pairs), size.alias("size"))


def with_distance(rows: DataFrame) -> DataFrame:
    """``rows``, which have points and their group's ``spread``, with the squared Mahalanobis distance ``away``."""
    for i in range(SIZE):
        known = sum((F.col(f"f{i}_{j}") * F.col(f"y{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"y{i}", (F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"f{i}_{i}"))
    return rows.withColumn("away", sum((F.col(f"y{i}") ** 2 for i in range(SIZE)), F.lit(0.0)))


def nearest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``SHARE`` of each group's rows that have the least ``away``.

    The limits are stored first, so Spark knows their size and needn't move the rows of a large group to one task.
    """
    limits = rows.groupBy(*keys).agg(F.percentile_approx("away", SHARE, 10_000).alias("limit"))
    return rows.join(saved(limits, "limits"), keys).where("away <= limit")


def first_choices(rows: DataFrame) -> DataFrame:
    """The rows that each start begins with: those nearest to the medians, by three ways to add up the differences."""
    medians = rows.groupBy("cloud").agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(SIZE)))
    apart = rows.join(saved(medians, "medians"), "cloud").withColumns({f"y{i}": F.abs(F.col(f"x{i}") - F.col(f"m{i}")) for i in range(SIZE)})
    scales = apart.groupBy("cloud").agg(
        *((F.percentile_approx(f"y{i}", 0.5) + low).alias(f"s{i}") for i, low in enumerate(PARTS.values()))
    )
    scaled = [F.col(f"y{i}") / F.col(f"s{i}") for i in range(SIZE)]
    ways = [sum((y**2 for y in scaled), F.lit(0.0)), sum(scaled, F.lit(0.0)), F.greatest(*scaled)]
    starts = F.explode(F.array(*(F.struct(F.lit(i).alias("start"), w.alias("away")) for i, w in enumerate(ways))))
    rows = apart.join(saved(scales, "scales"), "cloud").withColumn("way", starts)
    return nearest(rows.select("cloud", "way.*", *(f"x{i}" for i in range(SIZE))), ["cloud", "start"])


def robust_spread(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``cloud`` of ``rows``, as ``spread`` gives it."""
    keys = ["cloud", "start"]
    found = saved(spread(first_choices(rows), keys), "spreads")
    for step in range(FIRST_STEPS + LAST_STEPS):
        if step == FIRST_STEPS:
            best = found.groupBy("cloud").agg(F.min_by("start", F.struct("size", "start")).alias("start"))
            found = found.join(best, keys, "left_semi")
        near = nearest(with_distance(rows.join(found, "cloud")), keys)
        found = saved(spread(near, keys), "spreads")
    return found.drop("start", "size")


def judged(docs: DataFrame) -> DataFrame:
    """The counts of every row of ``docs`` (``doc_id, lang, source, text``) with ``base_failed``, ``away`` and ``kept``.

    ``away`` is null for rows that fail the fixed limits; they take no part in
    the estimates. Nulls in language or source are values of their own. Repeated rows
    count each time and give repeated results; an empty table gives none.
    """
    n = F.col("n_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * n)
    counted = saved(statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = counted.where("not base_failed")
    rows = saved(points(passed), "points")
    found = robust_spread(rows)
    own = counted.withColumns({"own": F.to_json(F.struct("lang", "source")), **parts()})
    clouds = found.select("cloud").where("cloud <> ''").withColumnRenamed("cloud", "own").withColumn("cloud", F.col("own"))
    placed = own.join(clouds, "own", "left").withColumn("cloud", F.coalesce("cloud", F.lit("")))
    far = with_distance(placed.join(found, "cloud", "left")).withColumn("away", F.when(~F.col("base_failed"), F.col("away") / TRUNCATION))
    return far.select(*counted.columns, "away", (~F.col("base_failed") & (F.col("away") <= FARTHEST)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts they go by."""
    found = judged(table(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
