"""Price jobs over a folder of input tables: clean trades, daily price lists and index betas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import prices as P
from ticklake.plans.bars import BUILD_SECOND_BARS_WITH_INDEX_SQL, build_second_bars_with_index
from ticklake.sinks.text import PublishReport, publish_partitioned
from ticklake.sources import tables

CONSOLIDATE_TRADES_SQL = """
SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date, trade_id, symbol, series, trade_time,
       first(price ORDER BY recv_ts, price DESC) FILTER (WHERE price IS NOT NULL) AS price,
       first(volume ORDER BY recv_ts, volume DESC) FILTER (WHERE volume IS NOT NULL) AS volume,
       min(recv_ts) AS first_recv, count(*) AS copies
FROM trades GROUP BY ALL
"""

DAILY_PRICE_SUMMARY_SQL = f"""
WITH clean AS ({CONSOLIDATE_TRADES_SQL}),
days AS (
  SELECT trade_date, symbol,
         first(price ORDER BY trade_time, TRY_CAST(trade_id AS BIGINT), price) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY trade_time, TRY_CAST(trade_id AS BIGINT), price) AS close,
         count(*) AS n_trades, sum(volume) AS volume, sum(price * volume) AS turnover
  FROM clean WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
priced AS (SELECT *, turnover / NULLIF(volume, 0) AS vwap,
                  lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM days)
SELECT *, 100 * (close - prev_close) / NULLIF(prev_close, 0) AS change_pct FROM priced
"""

SYMBOL_INDEX_BETA_SQL = f"""
WITH bars AS ({BUILD_SECOND_BARS_WITH_INDEX_SQL}),
minutes AS (SELECT symbol, trade_date, substr(trade_time, 1, 5) AS minute,
                   arg_max(price, trade_time) AS p, arg_max(index_value, trade_time) AS i
            FROM bars WHERE price > 0 AND index_value > 0 GROUP BY ALL),
pairs AS (SELECT symbol, ln(i / lag(i) OVER day) AS x, ln(p / lag(p) OVER day) AS y
          FROM minutes WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY minute))
SELECT symbol, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM pairs WHERE x IS NOT NULL GROUP BY symbol
"""


def consolidate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered trade once, with values that single copies lost."""
    return P.consolidate_trades(tables.trades(spark, root))


def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """The end-of-day price list of every symbol."""
    return P.daily_price_summary(consolidate_trades(spark, root))


def symbol_index_beta(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each symbol of the wide universe moves with the index."""
    return P.symbol_index_beta(build_second_bars_with_index(spark, root))


def run_consolidate_trades(spark: SparkSession, root: str, out: str) -> PublishReport:
    """Store the clean trades by day under ``<out>/trades``, and trades whose copies disagree under ``<out>/conflicts``."""
    base = out.rstrip("/")
    conflicts = P.conflicting_trades(tables.trades(spark, root))
    publish_partitioned(conflicts, f"{base}/conflicts", ["trade_date"], fmt="parquet")
    return publish_partitioned(consolidate_trades(spark, root), f"{base}/trades", ["trade_date"], fmt="parquet")


def run_daily_price_summary(spark: SparkSession, root: str, out: str) -> PublishReport:
    """Store the price list, one folder per day."""
    return publish_partitioned(daily_price_summary(spark, root), out, ["trade_date"], fmt="parquet")
