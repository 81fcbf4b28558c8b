"""Grouped trade records: un-nesting record lists and filing them by company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import strip_edge_controls


def explode_records(parsed: DataFrame, trim: bool = False) -> DataFrame:
    """One row per element of each parsed record list, with its 0-based position.

    Trailing commas are removed first, then the payload is split at every
    comma; elements keep their spaces unless ``trim`` is set. An empty
    payload gives one empty record and a payload of only commas gives none.
    Each line is exploded where it lies, so a line of thousands of records
    costs one row's work and no shuffle.
    """
    payload = F.col("payload")
    kept = F.regexp_replace(payload, ",+$", "")
    elements = F.when((kept == "") & (payload != ""), F.array().cast("array<string>")).otherwise(
        F.split(kept, ",", -1)
    )
    out = parsed.select("*", F.posexplode(elements).alias("pos", "record")).drop("payload")
    if trim:
        out = out.withColumn("record", strip_edge_controls("record"))
    return out


def record_counts(records: DataFrame) -> DataFrame:
    """Per source file and company: contributing lines, records and empty records."""
    return records.groupBy("source_file", "symbol").agg(
        F.countDistinct("part_file", "line_no").alias("n_lines"),
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("record") == "", F.lit(1))).alias("n_empty"),
    )
