"""Ingest jobs: manifests, typed scans, day tagging and text round trips.

Each query function takes a session and the folder of input tables and
returns a lazy DataFrame; the ``run_*`` functions also write their output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import (
    has_marker,
    marker_tail,
    minute_bucket as minute_of,
    month_from_path,
    trade_date_from_path as date_of,
)
from ticklake.operators.joins import lookup_join
from ticklake.session import fresh_subdir
from ticklake.sinks.text import PublishReport, number_text, pipe_line, publish_partitioned, write_text
from ticklake.sources import scans, tables
from ticklake.sources.text import read_minute_bar_files

# Path tail after the last marker, in SQL.
_TAIL_SQL = "regexp_extract(line, '(?s).*NSE(.*)$', 1)"
_DATE_SQL = "split_part(regexp_extract(path, '[^/]*$'), '.', 1)"

READ_MANIFEST_SQL = f"""
SELECT list_name, line_no, {_TAIL_SQL} AS tail FROM file_manifest WHERE contains(line, 'NSE')
"""

MANIFEST_REJECTS_SQL = """
SELECT list_name, line_no, line FROM file_manifest WHERE NOT contains(line, 'NSE')
"""

READ_TRADES_SQL = f"""
SELECT {_DATE_SQL} AS trade_date, trade_id, CAST(trade_id AS BIGINT) AS trade_no,
       symbol, series, trade_time, price, volume
FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL
"""

READ_TAGGED_TRADES_SQL = f"""
SELECT split_part(path, '/', -2) AS month, {_DATE_SQL} AS trade_date,
       trade_id, symbol, series, trade_time, price, volume
FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL
  AND split_part(path, '/', -2) IN ('Jul','Aug','Sep','Oct','Nov','Dec','Jan','Feb','Mar','Apr','May','Jun')
"""

READ_INDEX_TICKS_SQL = f"""
SELECT {_DATE_SQL} AS trade_date, line_no AS seq, tick_time, index_value
FROM index_ticks WHERE index_value IS NOT NULL
"""

READ_SYMBOLS_SQL = """
SELECT line_no, entry AS symbol FROM symbol_lists WHERE list_name = 'index50'
"""

TRADE_DATE_FROM_PATH_SQL = f"""
SELECT path, {_DATE_SQL} AS trade_date FROM (SELECT path FROM trades UNION SELECT path FROM index_ticks)
"""

MINUTE_BUCKET_SQL = """
SELECT DISTINCT trade_time, substr(trade_time, 1, 5) AS minute FROM trades
"""

TAG_TRADE_DAYS_SQL = f"""
WITH tails AS (SELECT DISTINCT {_TAIL_SQL} AS tail FROM file_manifest
               WHERE list_name = 'trade_files' AND contains(line, 'NSE'))
SELECT {_DATE_SQL} AS trade_date, split_part(path, '/', -2) AS month,
       trade_id, symbol, series, trade_time, price, volume
FROM trades
WHERE contains(path, 'NSE') AND regexp_extract(path, '(?s).*NSE(.*)$', 1) IN (SELECT tail FROM tails)
"""


def read_manifest(spark: SparkSession, root: str, marker: str = "NSE") -> DataFrame:
    """Manifest lines holding the marker, with the path tail after its last occurrence."""
    return scans.read_manifest(tables.file_manifest(spark, root), marker)


def manifest_rejects(spark: SparkSession, root: str, marker: str = "NSE") -> DataFrame:
    """Manifest lines rejected for lacking the marker."""
    return scans.manifest_rejects(tables.file_manifest(spark, root), marker)


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed, readable trades tagged with the date of their file."""
    return scans.read_trades(tables.trades(spark, root))


def read_tagged_trades(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """Readable trades of the chosen months, with month and date."""
    return scans.read_tagged_trades(tables.trades(spark, root), months)


def read_index_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Readable index ticks with date and line order."""
    return scans.read_index_ticks(tables.index_ticks(spark, root))


def read_symbols(spark: SparkSession, root: str, list_name: str = "index50") -> DataFrame:
    """One symbol list verbatim, one row per line."""
    return scans.read_symbols(tables.symbol_lists(spark, root), list_name)


def read_grouped_records(spark: SparkSession, root: str) -> DataFrame:
    """Grouped-record lines parsed into company and record-list text."""
    return scans.read_grouped_records(tables.grouped_records(spark, root))


def trade_date_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Trading date of every distinct day-file path of trades and index ticks."""
    paths = tables.trades(spark, root).select("path").union(tables.index_ticks(spark, root).select("path"))
    return paths.distinct().select("path", date_of("path").alias("trade_date"))


def minute_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Minute bucket of every distinct time of day in the trades."""
    return tables.trades(spark, root).select("trade_time").distinct().select(
        "trade_time", minute_of("trade_time").alias("minute")
    )


def tagged_line(trades: DataFrame) -> DataFrame:
    """Each trade as ``trade_date|trade_id|symbol|series|trade_time|price|volume``."""
    return trades.select(
        date_of("path").alias("trade_date"),
        pipe_line(date_of("path"), "trade_id", "symbol", "series", "trade_time",
                  number_text("price"), number_text("volume")).alias("line"),
    )


def tag_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every trade rendered as its file's date followed by the original trade line."""
    return tagged_line(tables.trades(spark, root))


def listed_trades(spark: SparkSession, root: str, list_name: str = "trade_files") -> DataFrame:
    """Trades rows of the files a manifest lists (each listed file taken once)."""
    tails = scans.listed_tails(tables.file_manifest(spark, root), list_name)
    trades = tables.trades(spark, root)
    keyed = trades.where(has_marker("path")).withColumn("tail", marker_tail("path"))
    return lookup_join(keyed, tails, "tail").drop("tail")


def tag_trade_days(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the listed files stamped with their date and month, nothing else changed."""
    return listed_trades(spark, root).select(
        date_of("path").alias("trade_date"), month_from_path("path").alias("month"),
        "trade_id", "symbol", "series", "trade_time", "price", "volume",
    )


def run_tag_trade_days(spark: SparkSession, root: str, out: str, fmt: str = "text") -> PublishReport:
    """Write the listed files' trades, one folder per month and day.

    ``fmt="text"`` writes each trade as its tagged line
    (``trade_date|trade_id|symbol|series|trade_time|price|volume``);
    ``fmt="parquet"`` writes the typed columns. Day folders already present
    are kept as they are and skipped, so a rerun after a stop writes only
    the missing days.
    """
    trades = listed_trades(spark, root)
    keys = [month_from_path("path").alias("month"), date_of("path").alias("trade_date")]
    if fmt == "text":
        line = pipe_line(date_of("path"), "trade_id", "symbol", "series", "trade_time",
                         number_text("price"), number_text("volume"))
        rows = trades.select(*keys, line.alias("value"))
    else:
        rows = trades.select(*keys, "trade_id", "symbol", "series", "trade_time", "price", "volume")
    return publish_partitioned(rows, out, ["month", "trade_date"], fmt=fmt)


def write_minute_bar_lines(bars: DataFrame, out: str) -> None:
    """Write bars as ``trade_id|symbol|trade_date||EQ|minute|price|volume``, one folder per month."""
    line = pipe_line("trade_id", "symbol", "trade_date", F.lit(""), F.lit("EQ"), "minute",
                     number_text("price"), number_text("volume"))
    write_text(bars, line, out, ["month"])


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: write the index members' minute bars as text, then read them back typed."""
    from ticklake.plans.bars import build_minute_bars

    out = fresh_subdir(spark, "minute-bars")
    write_minute_bar_lines(build_minute_bars(spark, root), out)
    return read_minute_bar_files(spark, out)


def _read_minute_bars_sql() -> str:
    from ticklake.plans.bars import BUILD_MINUTE_BARS_SQL

    return f"""
WITH bars AS ({BUILD_MINUTE_BARS_SQL})
SELECT CAST(trade_id AS BIGINT) AS trade_no, symbol, trade_date, minute, price FROM bars
"""


READ_MINUTE_BARS_SQL = _read_minute_bars_sql()

TAG_TRADE_LINES_SQL = f"""
SELECT {_DATE_SQL} AS trade_date,
       concat_ws('|', {_DATE_SQL}, trade_id, symbol, series, trade_time,
                 coalesce(CAST(price AS VARCHAR), ''), coalesce(CAST(volume AS VARCHAR), '')) AS line
FROM trades
"""
