"""Bar jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import marker_tail, trade_date_from_path
from ticklake.operators import bars as B
from ticklake.operators.joins import lookup_join
from ticklake.operators.universe import clean_symbols, filter_universe, raw_universe
from ticklake.sinks.text import PublishReport, number_text, pipe_line, publish_partitioned
from ticklake.sources import tables
from ticklake.sources.scans import listed_tails

# Readable trades with their date, month, minute and trade number, in SQL.
TRADE_ROWS_SQL = """
trade_rows AS (
  SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date,
         split_part(path, '/', -2) AS month,
         symbol, series, trade_time, substr(trade_time, 1, 5) AS minute,
         trade_id, TRY_CAST(trade_id AS BIGINT) AS trade_no, price, volume
  FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL)
"""

SECOND_BARS_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, trade_time,
       arg_max(trade_id, (trade_id, price)) AS trade_id,
       arg_max(price, (trade_id, price)) AS price,
       sum(volume) AS volume
FROM trade_rows GROUP BY ALL
"""

SECOND_BARS_NUMERIC_ORDER_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, trade_time,
       arg_max(trade_id, (trade_no, price, trade_id)) AS trade_id,
       arg_max(price, (trade_no, price, trade_id)) AS price,
       sum(volume) AS volume
FROM trade_rows GROUP BY ALL
"""

MINUTE_BARS_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, minute,
       list(trade_id ORDER BY trade_time, trade_no, price, trade_id)[-1] AS trade_id,
       list_reduce(list(price ORDER BY trade_time, trade_no, price), lambda a, x: (a + x) / 2) AS price,
       sum(volume) AS volume, count(*) AS n_trades
FROM trade_rows GROUP BY ALL
"""

MINUTE_BARS_MEAN_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, minute,
       list(trade_id ORDER BY trade_time, trade_no, price, trade_id)[-1] AS trade_id,
       avg(price) AS price, sum(volume) AS volume
FROM trade_rows GROUP BY ALL
"""

LATEST_BAR_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, minute,
       max(trade_no) AS trade_no,
       arg_max(trade_time, (trade_no, price, trade_time, series, volume)) AS trade_time,
       arg_max(series, (trade_no, price, trade_time, series, volume)) AS series,
       arg_max(price, (trade_no, price, trade_time, series, volume)) AS price,
       arg_max(volume, (trade_no, price, trade_time, series, volume)) AS volume
FROM trade_rows GROUP BY ALL
"""

MINUTE_CLOSE_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT trade_date, symbol, minute, arg_max(price, (trade_no, price)) AS close
FROM trade_rows GROUP BY ALL
"""

# Readable index ticks with the date of their file, in SQL.
INDEX_ROWS_SQL = """
index_rows AS (
  SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date,
         line_no, tick_time, index_value
  FROM index_ticks WHERE index_value IS NOT NULL)
"""

INDEX_PER_SECOND_SQL = f"""
WITH {INDEX_ROWS_SQL}
SELECT trade_date, tick_time,
       list_reduce(list(index_value ORDER BY line_no, index_value), lambda a, x: (a + x) / 2) AS index_value,
       count(*) AS n_ticks
FROM index_rows GROUP BY ALL
"""

INDEX_PER_SECOND_MEAN_SQL = f"""
WITH {INDEX_ROWS_SQL}
SELECT trade_date, tick_time, avg(index_value) AS index_value, count(*) AS n_ticks
FROM index_rows GROUP BY ALL
"""

JOIN_INDEX_SQL = f"""
WITH {TRADE_ROWS_SQL}, {INDEX_ROWS_SQL},
bars AS (
  SELECT trade_date, symbol, trade_time,
         arg_max(trade_id, (trade_id, price)) AS trade_id,
         arg_max(price, (trade_id, price)) AS price, sum(volume) AS volume
  FROM trade_rows GROUP BY ALL),
levels AS (
  SELECT trade_date, tick_time,
         list_reduce(list(index_value ORDER BY line_no, index_value), lambda a, x: (a + x) / 2) AS index_value
  FROM index_rows GROUP BY ALL)
SELECT b.trade_date, b.symbol, b.trade_time, b.trade_id, b.price, b.volume, l.index_value
FROM bars b JOIN levels l ON b.trade_date = l.trade_date AND b.trade_time = l.tick_time
"""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return B.trade_rows(tables.trades(spark, root))


def second_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per-second bars with the greatest trade id compared as text."""
    return B.second_bars(tables.trades(spark, root), id_order="text")


def second_bars_numeric_order(spark: SparkSession, root: str) -> DataFrame:
    """Per-second bars with the greatest trade id compared as a number."""
    return B.second_bars(tables.trades(spark, root), id_order="numeric")


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of every symbol with the pairwise-average price."""
    return B.minute_bars(tables.trades(spark, root)).select(
        *B.MINUTE_KEYS, "trade_id", "price", "volume", "n_trades"
    )


def minute_bars_mean(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of every symbol with the arithmetic-mean price."""
    return B.minute_bars(tables.trades(spark, root), average="mean").select(
        *B.MINUTE_KEYS, "trade_id", "price", "volume"
    )


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the row of the trade with the greatest trade number."""
    return B.latest_bar(_rows(spark, root))


def minute_close(spark: SparkSession, root: str) -> DataFrame:
    """Closing price per minute straight from the trades."""
    return B.minute_close(_rows(spark, root))


def index_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Index level per second as the pairwise fold of ticks in line order."""
    return B.index_per_second(tables.index_ticks(spark, root))


def index_per_second_mean(spark: SparkSession, root: str) -> DataFrame:
    """Index level per second as the arithmetic mean of its ticks."""
    return B.index_per_second(tables.index_ticks(spark, root), average="mean")


def join_index(spark: SparkSession, root: str) -> DataFrame:
    """Second bars of all symbols with the index level of the same second."""
    bars = B.second_bars(tables.trades(spark, root))
    index = B.index_per_second(tables.index_ticks(spark, root))
    return B.join_index(bars, index).select(
        "trade_date", "symbol", "trade_time", "trade_id", "price", "volume", "index_value"
    )


# ---------------------------------------------------------------------------
# Jobs restricted to a symbol universe and to listed days.

# Bars of the index members in SQL (the universe list taken verbatim).
BUILD_MINUTE_BARS_SQL = f"""
WITH {TRADE_ROWS_SQL}
SELECT list(trade_id ORDER BY trade_time, trade_no, price, trade_id)[-1] AS trade_id,
       symbol, trade_date, max(month) AS month, 'EQ' AS series, minute,
       list_reduce(list(price ORDER BY trade_time, trade_no, price), lambda a, x: (a + x) / 2) AS price,
       sum(volume) AS volume
FROM trade_rows
WHERE symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'index50')
GROUP BY symbol, trade_date, minute
"""

MINUTE_BARS_CLEAN_UNIVERSE_SQL = BUILD_MINUTE_BARS_SQL.replace(
    "SELECT entry FROM symbol_lists WHERE list_name = 'index50'",
    r"""SELECT s FROM (SELECT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
        FROM symbol_lists WHERE list_name = 'broad500')
      WHERE length(s) > 0 AND NOT regexp_matches(s, '[ 0-9]')""",
)

# Second bars of listed days and the cleaned wide universe, with the index level, in SQL.
_LISTED_SECOND_BARS_SQL = rf"""
WITH {TRADE_ROWS_SQL}, {INDEX_ROWS_SQL},
tails AS (SELECT DISTINCT regexp_extract(line, '(?s).*NSE(.*)$', 1) AS tail FROM file_manifest
          WHERE list_name = 'trade_files' AND contains(line, 'NSE')),
universe AS (SELECT DISTINCT s AS symbol FROM (
    SELECT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM symbol_lists WHERE list_name = 'broad500')
  WHERE length(s) > 0 AND NOT regexp_matches(s, '[ 0-9]')),
listed AS (SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date, symbol, trade_time,
                  trade_id, price, volume FROM trades
           WHERE price IS NOT NULL AND volume IS NOT NULL
             AND regexp_extract(path, '(?s).*NSE(.*)$', 1) IN (SELECT tail FROM tails)
             AND contains(path, 'NSE')
             AND symbol IN (SELECT symbol FROM universe)),
bars AS (SELECT trade_date, symbol, trade_time,
                arg_max(trade_id, (trade_id, price)) AS trade_id,
                arg_max(price, (trade_id, price)) AS price, sum(volume) AS volume
         FROM listed GROUP BY ALL),
levels AS (SELECT trade_date, tick_time,
                  list_reduce(list(index_value ORDER BY line_no, index_value), lambda a, x: (a + x) / 2) AS index_value
           FROM index_rows GROUP BY ALL)
"""

BUILD_SECOND_BARS_WITH_INDEX_SQL = _LISTED_SECOND_BARS_SQL + """
SELECT b.trade_id, b.symbol, 'EQ' AS series, b.trade_date, b.trade_time, b.price, b.volume, l.index_value
FROM bars b JOIN levels l ON b.trade_date = l.trade_date AND b.trade_time = l.tick_time
"""

UNMATCHED_SECOND_BARS_SQL = _LISTED_SECOND_BARS_SQL + """
SELECT b.trade_date, b.symbol, b.trade_time, b.trade_id, b.price, b.volume
FROM bars b ANTI JOIN levels l ON b.trade_date = l.trade_date AND b.trade_time = l.tick_time
"""

# A trade received at or after the midnight that ends its trading day, in SQL.
_LATE_SQL = """recv_ts >= strptime(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '%Y%m%d') + INTERVAL 1 DAY"""

VOLUME_RECONCILIATION_SQL = f"""
WITH {TRADE_ROWS_SQL},
u AS (SELECT * FROM trade_rows WHERE symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'index50')),
t AS (SELECT trade_date, symbol, count(*) AS n_trades, sum(volume) AS trade_volume FROM u GROUP BY ALL),
m AS (SELECT trade_date, symbol, count(*) AS n_minutes, sum(v) AS minute_volume FROM
        (SELECT trade_date, symbol, minute, sum(volume) AS v FROM u GROUP BY ALL) GROUP BY ALL),
s AS (SELECT trade_date, symbol, count(*) AS n_seconds, sum(v) AS second_volume FROM
        (SELECT trade_date, symbol, trade_time, sum(volume) AS v FROM u GROUP BY ALL) GROUP BY ALL)
SELECT trade_date, symbol, n_trades, trade_volume, minute_volume, second_volume, n_minutes, n_seconds,
       trade_volume = minute_volume AND minute_volume = second_volume AS balanced
FROM t JOIN m USING (trade_date, symbol) JOIN s USING (trade_date, symbol)
"""


RESTATED_MINUTE_BARS_SQL = f"""
WITH final AS ({BUILD_MINUTE_BARS_SQL}),
published AS ({BUILD_MINUTE_BARS_SQL.replace("FROM trades WHERE", "FROM trades WHERE NOT (" + _LATE_SQL + ") AND")}),
late AS (SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date, symbol,
                substr(trade_time, 1, 5) AS minute, count(*) AS n_late
         FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL AND {_LATE_SQL} GROUP BY ALL)
SELECT f.trade_date, f.symbol, f.minute, l.n_late, p.price AS old_price, p.volume AS old_volume,
       f.price AS new_price, f.volume AS new_volume
FROM final f JOIN late l USING (trade_date, symbol, minute) LEFT JOIN published p USING (trade_date, symbol, minute)
"""


def index_member_trades(spark: SparkSession, root: str, list_name: str = "index50") -> DataFrame:
    """Trades rows of the symbols on a list, taken verbatim."""
    universe = raw_universe(tables.symbol_lists(spark, root), list_name)
    return filter_universe(tables.trades(spark, root), universe)


def bar_layout(bars: DataFrame) -> DataFrame:
    return bars.select(
        "trade_id", "symbol", "trade_date", "month", F.lit("EQ").alias("series"), "minute", "price", "volume"
    )


def build_minute_bars(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Minute bars of the index members, in the stored minute-bar layout; with ``limit``, the first of each symbol."""
    trades = index_member_trades(spark, root)
    return bar_layout(B.minute_bars(B.first_minutes(trades, limit) if limit else trades))


def minute_bars_clean_universe(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of the cleaned wide universe instead of the raw index list."""
    universe = clean_symbols(tables.symbol_lists(spark, root), "broad500")
    return bar_layout(B.minute_bars(filter_universe(tables.trades(spark, root), universe)))


def listed_second_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Second bars of the listed days and cleaned universe, and the index levels of those days."""
    return second_bars_of_days(tables.trades(spark, root), tables.index_ticks(spark, root),
                               tables.file_manifest(spark, root), tables.symbol_lists(spark, root))


def second_bars_of_days(trades: DataFrame, ticks: DataFrame, manifest: DataFrame,
                        lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`listed_second_bars`, from given rows."""
    tails = listed_tails(manifest, "trade_files")
    listed = lookup_join(
        trades.where(F.col("path").contains("NSE")).withColumn("tail", marker_tail("path")), tails, "tail"
    ).drop("tail")
    bars = B.second_bars(filter_universe(listed, clean_symbols(lists, "broad500")))
    days = tails.select(trade_date_from_path("tail").alias("trade_date")).distinct()
    dated = ticks.withColumn("trade_date", trade_date_from_path("path"))
    index = B.index_per_second(lookup_join(dated, days, "trade_date").drop("trade_date"))
    return bars, index


def with_index_level(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Second bars that have an index level, in the stored layout."""
    return B.join_index(bars, index).select(
        "trade_id", "symbol", F.lit("EQ").alias("series"), "trade_date", "trade_time", "price", "volume",
        "index_value",
    )


def build_second_bars_with_index(spark: SparkSession, root: str) -> DataFrame:
    """Second bars of listed days for the cleaned universe, with the index level attached."""
    return with_index_level(*listed_second_bars(spark, root))


def unmatched_second_bars(spark: SparkSession, root: str) -> DataFrame:
    """Second bars the index join drops because their second has no index level."""
    bars, index = listed_second_bars(spark, root)
    return B.join_index(bars, index, how="left_anti").select(
        "trade_date", "symbol", "trade_time", "trade_id", "price", "volume"
    )


def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Volume conservation from trades into minute and second bars, per day and symbol."""
    members = index_member_trades(spark, root)
    return reconcile_volumes(members, B.minute_bars(members), B.second_bars(members))


def reconcile_volumes(trades: DataFrame, minute_bars: DataFrame, second_bars: DataFrame) -> DataFrame:
    """Whether the volumes of given bars add up to those of the trades, per day and symbol.

    A bar that is missing or has a wrong volume makes ``balanced`` false.
    """
    return compare_volumes(B.trade_rows(trades).groupBy("trade_date", "symbol").agg(*B.trade_totals()),
                           minute_bars, second_bars)


def compare_volumes(totals: DataFrame, minute_bars: DataFrame, second_bars: DataFrame) -> DataFrame:
    """As :func:`reconcile_volumes`, from the trades' number and volume per day and symbol."""
    keys = ["trade_date", "symbol"]
    minutes = minute_bars.groupBy(*keys).agg(
        F.sum("volume").alias("minute_volume"), F.count(F.lit(1)).alias("n_minutes")
    )
    seconds = second_bars.groupBy(*keys).agg(
        F.sum("volume").alias("second_volume"), F.count(F.lit(1)).alias("n_seconds")
    )
    same = (F.col("trade_volume") == F.col("minute_volume")) & (F.col("minute_volume") == F.col("second_volume"))
    return totals.join(minutes, keys, "left").join(seconds, keys, "left").select(
        *keys, "n_trades", "trade_volume", "minute_volume", "second_volume",
        F.coalesce("n_minutes", F.lit(0)).cast("long").alias("n_minutes"),
        F.coalesce("n_seconds", F.lit(0)).cast("long").alias("n_seconds"),
        F.coalesce(same, F.lit(False)).alias("balanced"),
    )


def restated_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of index members that trades received after the day's end changed, old and new values."""
    return B.restated_minute_bars(index_member_trades(spark, root))


def run_build_minute_bars(spark: SparkSession, root: str, out: str, fmt: str = "text"):
    """Write the index members' minute bars, one folder per month.

    Text lines are ``trade_id|symbol|trade_date||EQ|minute|price|volume``;
    ``fmt="parquet"`` writes the typed columns. A month folder that already
    exists is never overwritten (it is skipped and the run resumes with the
    missing months).
    """
    return publish_minute_bars(build_minute_bars(spark, root), out, fmt)


def publish_minute_bars(bars: DataFrame, out: str, fmt: str = "text", by_day: bool = False) -> PublishReport:
    """Store given minute bars as :func:`run_build_minute_bars` does, or in a folder for each ``day`` of a month.

    A stored folder stays as it is, so days that arrive one after the other need ``by_day``.
    """
    days = ["day"] if by_day else []
    bars = bars.withColumn("day", F.col("trade_date")) if by_day else bars
    if fmt == "text":
        line = pipe_line("trade_id", "symbol", "trade_date", F.lit(""), F.lit("EQ"), "minute",
                         number_text("price"), number_text("volume"))
        bars = bars.select(line.alias("value"), "month", *days)
    return publish_partitioned(bars, out, ["month", *days], fmt=fmt)


def run_build_second_bars_with_index(spark: SparkSession, root: str, out: str, fmt: str = "text"):
    """Write enriched second bars, one folder per day.

    Text lines are ``trade_id|symbol|EQ|trade_date|trade_time|price|volume|index_value``;
    ``fmt="parquet"`` writes the typed columns.
    """
    return publish_second_bars(build_second_bars_with_index(spark, root), out, fmt)


def publish_second_bars(bars: DataFrame, out: str, fmt: str = "text") -> PublishReport:
    """Store given second bars as :func:`run_build_second_bars_with_index` does."""
    if fmt == "text":
        line = pipe_line("trade_id", "symbol", "series", "trade_date", "trade_time",
                         number_text("price"), number_text("volume"), number_text("index_value"))
        bars = bars.select(line.alias("value"), "trade_date")
    return publish_partitioned(bars, out, ["trade_date"], fmt=fmt)
