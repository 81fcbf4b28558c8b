"""Typed scans of the raw inputs.

The tables hold one row per line of the original files. These scans derive
what the jobs need from each line: the trading date and month from the file
path, the trade number from the trade id, the line order of index ticks,
and the company and record list of grouped records. Rows a job cannot use
are set aside by the matching ``*_rejects`` function rather than dropped
silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import (
    MANIFEST_MARKER,
    has_marker,
    marker_tail,
    month_from_path,
    trade_date_from_path,
    trade_number,
)

# Month directories in the order of the exchange's financial year.
FISCAL_MONTHS = ("Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Jan", "Feb", "Mar", "Apr", "May", "Jun")

# A grouped-record line: "(" symbol "," ... "(" payload "))".
GROUPED_LINE = r"(?s)^\(([^,]*),[^(]*\((.*)\)\)\z"


def read_manifest(manifest: DataFrame, marker: str = MANIFEST_MARKER) -> DataFrame:
    """Manifest lines that contain ``marker``, with the text after its last occurrence."""
    return manifest.where(has_marker("line", marker)).select(
        "list_name", "line_no", marker_tail("line", marker).alias("tail")
    )


def manifest_rejects(manifest: DataFrame, marker: str = MANIFEST_MARKER) -> DataFrame:
    """Manifest lines without the marker (empty lines included)."""
    return manifest.where(~has_marker("line", marker)).select("list_name", "line_no", "line")


def listed_tails(manifest: DataFrame, list_name: str, marker: str = MANIFEST_MARKER) -> DataFrame:
    """Distinct path tails of one file list; a file listed twice counts once."""
    return (
        read_manifest(manifest.where(F.col("list_name") == list_name), marker)
        .select("tail")
        .distinct()
    )


def readable_trades(trades: DataFrame) -> DataFrame:
    """Trade rows whose price and volume were both readable."""
    return trades.where(F.col("price").isNotNull() & F.col("volume").isNotNull())


def read_trades(trades: DataFrame) -> DataFrame:
    """Typed trades tagged with the date of their file; unreadable rows excluded."""
    return readable_trades(trades).select(
        trade_date_from_path("path").alias("trade_date"),
        "trade_id",
        trade_number("trade_id").alias("trade_no"),
        "symbol",
        "series",
        "trade_time",
        "price",
        "volume",
    )


def trade_rejects(trades: DataFrame) -> DataFrame:
    """Trade rows set aside by :func:`read_trades`, with the reason."""
    return trades.where(F.col("price").isNull() | F.col("volume").isNull()).withColumn(
        "reason", F.when(F.col("price").isNull(), F.lit("null_price")).otherwise(F.lit("null_volume"))
    )


def read_tagged_trades(trades: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Readable trades of the chosen month directories, with month and date."""
    months = list(months) if months is not None else list(FISCAL_MONTHS)
    month = month_from_path("path")
    return readable_trades(trades).where(month.isin(months)).select(
        month.alias("month"),
        trade_date_from_path("path").alias("trade_date"),
        "trade_id",
        "symbol",
        "series",
        "trade_time",
        "price",
        "volume",
    )


def read_index_ticks(ticks: DataFrame) -> DataFrame:
    """Readable index ticks with the date of their file and their line order."""
    return ticks.where(F.col("index_value").isNotNull()).select(
        trade_date_from_path("path").alias("trade_date"),
        F.col("line_no").alias("seq"),
        "tick_time",
        "index_value",
    )


def index_tick_rejects(ticks: DataFrame) -> DataFrame:
    """Index ticks set aside by :func:`read_index_ticks`."""
    return ticks.where(F.col("index_value").isNull()).select(
        "path", "line_no", F.lit("null_value").alias("reason")
    )


def read_symbols(lists: DataFrame, list_name: str) -> DataFrame:
    """One symbol list verbatim: every line with its white space and repeats."""
    return lists.where(F.col("list_name") == list_name).select("line_no", F.col("entry").alias("symbol"))


def read_grouped_records(records: DataFrame) -> DataFrame:
    """Grouped-record lines that parse, split into company symbol and payload."""
    return records.where(F.col("line").rlike(GROUPED_LINE)).select(
        "source_file",
        "part_file",
        "line_no",
        F.regexp_extract("line", GROUPED_LINE, 1).alias("symbol"),
        F.regexp_extract("line", GROUPED_LINE, 2).alias("payload"),
    )


def grouped_record_rejects(records: DataFrame) -> DataFrame:
    """Grouped-record lines that do not parse (truncated or malformed)."""
    return records.where(~F.col("line").rlike(GROUPED_LINE)).select(
        "source_file", "part_file", "line_no", "line"
    )
