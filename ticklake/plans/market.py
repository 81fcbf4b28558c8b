"""Market activity jobs over a folder of input tables: index levels for every bar, spells, jumps, outliers and breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import activity as A
from ticklake.operators import bars as B
from ticklake.operators import forecast as M
from ticklake.operators import levels as L
from ticklake.operators import series as S
from ticklake.operators.prices import consolidate_trades as each_trade_once, daily_price_summary
from ticklake.plans.bars import (
    _LISTED_SECOND_BARS_SQL,
    BUILD_MINUTE_BARS_SQL,
    INDEX_PER_SECOND_SQL,
    build_minute_bars,
    index_member_trades,
    listed_second_bars,
)
from ticklake.plans.forecast import INDEX_SERIES_SQL, stored_bars
from ticklake.plans.prices import CONSOLIDATE_TRADES_SQL, DAILY_PRICE_SUMMARY_SQL, consolidate_trades
from ticklake.session import fresh_subdir
from ticklake.sinks.text import PublishReport, number_text, pipe_line, publish_partitioned
from ticklake.sources import tables

SECOND_BARS_WITH_LATEST_INDEX_SQL = _LISTED_SECOND_BARS_SQL + """
SELECT b.trade_id, b.symbol, 'EQ' AS series, b.trade_date, b.trade_time, b.price, b.volume, l.index_value,
       l.tick_time AS index_time
FROM bars b ASOF LEFT JOIN levels l ON b.trade_date = l.trade_date AND b.trade_time >= l.tick_time
"""

_SECONDS_SQL = "CAST(epoch(CAST({} AS TIME)) AS BIGINT)"

TRADING_SPELLS_SQL = f"""
WITH t AS (SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date, symbol, trade_time, volume,
                  {_SECONDS_SQL.format('trade_time')} AS s
           FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL),
g AS (SELECT *, coalesce(s - lag(s) OVER w > 300, true) AS starts FROM t
      WINDOW w AS (PARTITION BY trade_date, symbol ORDER BY s)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY trade_date, symbol ORDER BY s, starts DESC
                                                   ROWS UNBOUNDED PRECEDING) AS spell FROM g)
SELECT trade_date, symbol, min(trade_time) AS start_time, max(trade_time) AS end_time, count(*) AS n_trades,
       sum(volume) AS volume
FROM n GROUP BY trade_date, symbol, spell
"""

INDEX_JUMP_REACTIONS_SQL = f"""
WITH levels AS (SELECT *, {_SECONDS_SQL.format('tick_time')} AS s FROM ({INDEX_PER_SECOND_SQL})),
based AS (SELECT l.trade_date, l.tick_time AS jump_time, l.s, l.index_value AS level, o.index_value AS base
          FROM levels l ASOF JOIN levels o ON l.trade_date = o.trade_date AND l.s - 60 >= o.s),
jumps AS (SELECT *, 100 * (level - base) / base AS index_change_pct FROM based
          WHERE base > 0 AND 100 * abs(level - base) >= base),
clean AS (SELECT *, {_SECONDS_SQL.format('trade_time')} AS s, TRY_CAST(trade_id AS BIGINT) AS no
          FROM ({CONSOLIDATE_TRADES_SQL}) WHERE price IS NOT NULL AND volume IS NOT NULL),
found AS (SELECT j.trade_date, j.jump_time, t.symbol, any_value(j.s) AS s, any_value(index_change_pct) AS index_change_pct,
                 count(*) AS n_trades, sum(volume) AS volume, arg_max(price, (t.s, no, price)) AS after_price
          FROM jumps j JOIN clean t ON t.trade_date = j.trade_date AND t.s BETWEEN j.s + 1 AND j.s + 30 GROUP BY ALL),
priced AS (SELECT f.*, (SELECT arg_max(price, (t.s, no, price)) FROM clean t
                        WHERE t.trade_date = f.trade_date AND t.symbol = f.symbol AND t.s <= f.s) AS before_price FROM found f)
SELECT trade_date, jump_time, symbol, index_change_pct, n_trades, volume, before_price, after_price,
       100 * (after_price - before_price) / NULLIF(before_price, 0) AS reaction_pct FROM priced
"""

SUSPICIOUS_PRICES_SQL = f"""
WITH clean AS (SELECT *, {_SECONDS_SQL.format('trade_time')} AS s FROM ({CONSOLIDATE_TRADES_SQL}) WHERE price IS NOT NULL),
judged AS (SELECT t.trade_date, t.trade_id, t.symbol, t.series, t.trade_time, t.price, count(*) AS n_earlier,
                  median(e.price) AS median_price
           FROM clean t JOIN clean e ON t.trade_date = e.trade_date AND t.symbol = e.symbol AND e.s BETWEEN t.s - 300 AND t.s - 1
           GROUP BY ALL)
SELECT *, 100 * (price - median_price) / median_price AS deviation_pct FROM judged
WHERE n_earlier >= 3 AND median_price > 0 AND abs(price - median_price) > 0.005 * median_price * (1 + 1e-9)
"""

FLAT_PRICE_STRETCHES_SQL = f"""
WITH s AS ({INDEX_SERIES_SQL}),
m AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY idx) AS p FROM s),
r AS (SELECT *, sum(CASE WHEN price = p OR abs(price - p) < 1e-9 * greatest(abs(price), abs(p)) THEN 0 ELSE 1 END)
                OVER (PARTITION BY symbol ORDER BY idx) AS run FROM m)
SELECT symbol, min(idx) AS start_idx, count(*) AS n_bars, arg_min(trade_date, idx) AS start_date,
       arg_min(minute, idx) AS start_minute, arg_max(trade_date, idx) AS end_date, arg_max(minute, idx) AS end_minute,
       arg_min(price, idx) AS price
FROM r GROUP BY symbol, run HAVING count(*) > 1
"""

_MEMBERS_SQL = "symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'index50')"

MARKET_BREADTH_SQL = f"""
WITH clean AS (SELECT * FROM ({CONSOLIDATE_TRADES_SQL}) WHERE price IS NOT NULL AND volume IS NOT NULL AND {_MEMBERS_SQL}),
closes AS (SELECT trade_date, symbol, close FROM ({DAILY_PRICE_SUMMARY_SQL}) WHERE {_MEMBERS_SQL}),
days AS (SELECT DISTINCT trade_date FROM closes),
part AS (SELECT d.trade_date, c.symbol, arg_max(c.close, c.trade_date) AS prev_close
         FROM days d JOIN closes c ON c.trade_date < d.trade_date GROUP BY ALL),
seen AS (SELECT c.trade_date, substr(trade_time, 1, 5) AS minute FROM clean c JOIN part USING (trade_date, symbol)),
span AS (SELECT trade_date, {_SECONDS_SQL.format("(min(minute) || ':00')")} // 60 AS a,
                {_SECONDS_SQL.format("(max(minute) || ':00')")} // 60 AS b FROM seen GROUP BY ALL),
clock AS (SELECT trade_date, printf('%02d:%02d', m // 60, m % 60) AS minute FROM (SELECT trade_date, unnest(range(a, b + 1)) AS m FROM span)),
last AS (SELECT trade_date, symbol, substr(trade_time, 1, 5) AS minute,
                arg_max(price, (trade_time, TRY_CAST(trade_id AS BIGINT), price)) AS price FROM clean GROUP BY ALL),
grid AS (SELECT k.trade_date, k.minute, p.symbol, p.prev_close FROM clock k JOIN part p USING (trade_date)),
stands AS (SELECT g.*, l.price FROM grid g ASOF LEFT JOIN last l
           ON g.trade_date = l.trade_date AND g.symbol = l.symbol AND g.minute >= l.minute)
SELECT trade_date, minute, count(*) FILTER (WHERE price > prev_close) AS advancing,
       count(*) FILTER (WHERE price < prev_close) AS declining, count(*) FILTER (WHERE price = prev_close) AS unchanged,
       count(*) FILTER (WHERE price IS NULL) AS untraded
FROM stands GROUP BY ALL
"""

SYMBOLS_MOVING_TOGETHER_SQL = f"""
WITH b AS (SELECT trade_date, symbol, {_SECONDS_SQL.format("(minute || ':00')")} // 60 AS m, price
           FROM ({BUILD_MINUTE_BARS_SQL}) WHERE price > 0),
r AS (SELECT a.trade_date, a.symbol, a.m, ln(a.price / p.price) AS x
      FROM b a JOIN b p ON a.trade_date = p.trade_date AND a.symbol = p.symbol AND a.m = p.m + 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.m = b.m AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 30
"""


def second_bars_with_latest_index(spark: SparkSession, root: str) -> DataFrame:
    """Every second bar of listed days and the cleaned universe, with the latest index level known at that second."""
    bars, index = listed_second_bars(spark, root)
    return A.latest_index(bars, index).select(
        "trade_id", "symbol", F.lit("EQ").alias("series"), "trade_date", "trade_time", "price", "volume", "index_value", "index_time"
    )


def run_second_bars_with_latest_index(spark: SparkSession, root: str, out: str, fmt: str = "text") -> PublishReport:
    """Write these bars, one folder per day.

    Text lines are ``trade_id|symbol|EQ|trade_date|trade_time|price|volume|index_value|index_time``, with empty last
    fields for a bar before its day's first index level; ``fmt="parquet"`` writes the typed columns.
    """
    bars = second_bars_with_latest_index(spark, root)
    if fmt == "text":
        line = pipe_line("trade_id", "symbol", "series", "trade_date", "trade_time", number_text("price"), number_text("volume"),
                         number_text("index_value"), "index_time")
        bars = bars.select(line.alias("value"), "trade_date")
    return publish_partitioned(bars, out, ["trade_date"], fmt=fmt)


def trading_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each symbol is traded: its spells of trading, parted by pauses of more than five minutes."""
    return A.trading_spells(tables.trades(spark, root))


def index_jump_reactions(spark: SparkSession, root: str) -> DataFrame:
    """How each symbol trades in the half minute after the index moved by 1% or more."""
    trades, jumps = fresh_subdir(spark, "clean-trades"), fresh_subdir(spark, "index-jumps")
    consolidate_trades(spark, root).drop("series", "first_recv", "copies").write.parquet(trades)
    A.index_jumps(B.index_per_second(tables.index_ticks(spark, root))).write.parquet(jumps)
    return A.jump_reactions(spark.read.parquet(trades), spark.read.parquet(jumps))


def suspicious_prices(spark: SparkSession, root: str) -> DataFrame:
    """Trades far from the median price of the five minutes before."""
    return A.suspicious_prices(consolidate_trades(spark, root))


def flat_price_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which an index member's price stands still and the forecast has nothing to fit."""
    return S.flat_stretches(S.index_series(build_minute_bars(spark, root)))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """How many index members stand above or below their previous close, minute by minute."""
    clean = each_trade_once(index_member_trades(spark, root))
    return A.market_breadth(clean, daily_price_summary(clean))


def symbols_moving_together(spark: SparkSession, root: str) -> DataFrame:
    """How closely the prices of every two index members move together."""
    return A.symbols_moving_together(build_minute_bars(spark, root))


def forecast_with_error_term(spark: SparkSession, root: str) -> DataFrame:
    """Each index member's next minute bar, by a model with a moving-average term."""
    return M.error_term_forecast(S.index_series(stored_bars(spark, root)))


def forecast_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """How far each forecast for the next 25 minutes may be off."""
    return M.forecast_ranges(stored_bars(spark, root))


def store_daily_levels(spark: SparkSession, root: str, out: str) -> PublishReport:
    """Store one small summary per day and symbol, a folder for each day; days already stored stay as they are."""
    return publish_partitioned(L.daily_levels(tables.trades(spark, root)), out, ["trade_date"], fmt="parquet")


def price_levels(spark: SparkSession, stored: str, first_day: str, last_day: str) -> DataFrame:
    """Price quantiles and trade counts of each symbol for any span of days, from the stored summaries alone."""
    daily = _daily_levels(spark, stored)
    days = daily.select("trade_date").distinct().where(F.col("trade_date").between(first_day, last_day))
    return L.levels_of_spans(daily, days.withColumn("span", F.lit(f"{first_day}-{last_day}"))).drop("span")


def _daily_levels(spark: SparkSession, stored: str) -> DataFrame:
    return spark.read.schema("symbol string, n_rows long, prices binary, trade_ids binary, trade_date string").parquet(stored)


def rolling_week_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles and trade counts of each symbol over the last five trading days, for every day."""
    stored = fresh_subdir(spark, "daily-levels")
    store_daily_levels(spark, root, stored)
    daily = _daily_levels(spark, stored)
    return L.levels_of_spans(daily, L.rolling_spans(daily)).withColumnRenamed("span", "trade_date")
