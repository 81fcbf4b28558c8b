"""Readers for the pipe-separated text files the jobs exchange.

Raw trade files, tagged trade files, minute-bar files, index files, symbol
lists and manifests are plain text with no header or quoting. Fields are
taken by position; extra trailing fields are ignored and a short line or a
bad number fails the read (ANSI casts), as the formats require. Dates come
from the file name through ``_metadata.file_path``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import month_from_path, trade_date_from_path

_SPLIT = r"\|"


def _fields(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.split("value", _SPLIT, -1).alias("f"), F.col("_metadata.file_path").alias("path")
    )


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of all files in the given files and folders, as ``value``, with ``path`` and a ``line_no`` that rises with the position in the file.

    It is the byte offset of the line's input split plus the rows that the
    task read before the line. A task reads no more rows than a split has
    bytes, so the numbers of later splits are higher.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        (F.col("_metadata.file_block_start") + row).alias("line_no"),
    )


def _at(i: int) -> Column:
    return F.col("f")[i]


def parse_lines(lines: DataFrame, names: Sequence[str], numbers: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Lines with their fields as columns, and the lines set aside.

    A line is set aside if it lacks a field or holds an unreadable number. An
    empty number is null.
    """
    # Exploding the one list of fields keeps Spark from splitting the line anew for each use of a field.
    lines, columns = lines.withColumn("__fields", F.explode(F.array(F.split("value", _SPLIT, -1)))), lines.columns
    fields = F.col("__fields")
    cells = {name: F.get(fields, F.lit(i)) for i, name in enumerate(names)}
    typed = {n: F.when(c != "", c.try_cast("double")) if n in numbers else c for n, c in cells.items()}
    complete = F.size(fields) >= len(names)
    for name in numbers:
        complete &= (cells[name] == "") | cells[name].try_cast("double").isNotNull()
    complete = F.coalesce(complete, F.lit(False))
    kept = [F.col(c) for c in columns if c != "value" and c not in names]
    return lines.where(complete).select(*kept, *[c.alias(n) for n, c in typed.items()]), lines.where(~complete).drop("__fields")


def read_trade_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw trade lines ``trade_id|symbol|series|trade_time|price|volume``, with the path of their file."""
    return _fields(spark, paths).select(
        "path",
        trade_date_from_path("path").alias("trade_date"),
        month_from_path("path").alias("month"),
        _at(0).alias("trade_id"), _at(1).alias("symbol"), _at(2).alias("series"), _at(3).alias("trade_time"),
        _at(4).cast("double").alias("price"), _at(5).cast("double").alias("volume"),
    )


def read_tagged_trade_files(spark: SparkSession, paths: str | Sequence[str],
                            months: Sequence[str] | None = None) -> DataFrame:
    """Tagged trade lines ``trade_date|trade_id|symbol|series|trade_time|price|volume``.

    Given one or more roots of a tagged-days output (``month=<Mon>/trade_date=<d>``
    folders), ``months`` keeps only those month folders, which Spark prunes
    before reading. Empty number fields (unreadable values) come back as null.
    """
    def num(i: int) -> Column:
        return F.when(_at(i) != "", _at(i)).cast("double")

    if months is not None:
        roots = [paths] if isinstance(paths, str) else list(paths)
        read = spark.read.schema("value string, month string, trade_date string")
        lines = reduce(DataFrame.unionByName, [read.text(root) for root in roots])
        lines = lines.where(F.col("month").isin(list(months)))
        fields = lines.select(F.split("value", _SPLIT, -1).alias("f"), "month")
    else:
        fields = _fields(spark, paths).withColumn("month", month_from_path("path"))
    return fields.select(
        _at(0).alias("trade_date"), _at(1).alias("trade_id"), _at(2).alias("symbol"), _at(3).alias("series"),
        _at(4).alias("trade_time"), num(5).alias("price"), num(6).alias("volume"),
    )


def read_minute_bar_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Minute-bar lines ``trade_id|symbol|trade_date||EQ|minute|price|volume``.

    Returns the fields a forecast reads: trade number, symbol, date, minute
    and price.
    """
    return _fields(spark, paths).select(
        _at(0).cast("bigint").alias("trade_no"), _at(1).alias("symbol"), _at(2).alias("trade_date"),
        _at(5).alias("minute"), _at(6).cast("double").alias("price"),
    )


def read_index_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Index lines ``tag|tick_time|index_value``, with the path of their file and ``line_no``.

    ``line_no`` rises with the position in the file, with gaps.
    """
    lines = numbered_lines(spark, paths)
    f = F.split("value", _SPLIT, -1)
    return lines.select(
        "path",
        "line_no",
        f[0].alias("tag"),
        f[1].alias("tick_time"),
        f[2].cast("double").alias("index_value"),
    )


def read_symbol_file(spark: SparkSession, path: str) -> DataFrame:
    """A symbol list, one verbatim entry per line."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("symbol"))


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """A file list, one path per line."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def read_grouped_record_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Grouped-record result lines, with their part file, their place in it and its folder, the source file."""
    return numbered_lines(spark, paths).select(
        F.regexp_replace("path", "/[^/]*$", "").alias("source_file"),
        F.col("path").alias("part_file"),
        "line_no",
        F.col("value").alias("line"),
    )

