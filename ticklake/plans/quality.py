"""Data-quality jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import quality as Q
from ticklake.operators.bars import trade_rows
from ticklake.sources import tables

_DATE_SQL = "split_part(regexp_extract(path, '[^/]*$'), '.', 1)"

VALIDATE_TRADES_SQL = """
SELECT path, trade_id, trade_time, recv_ts,
  CASE WHEN price IS NULL THEN 'null_price' WHEN volume IS NULL THEN 'null_volume'
       WHEN NOT regexp_full_match(trade_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad_time'
       WHEN NOT regexp_full_match(trade_id, '[0-9]{1,18}') THEN 'bad_id'
       WHEN NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[0-9]{8}[.]') THEN 'bad_path' END AS reason
FROM trades WHERE reason IS NOT NULL
"""

VALIDATE_INDEX_TICKS_SQL = """
SELECT path, line_no,
  CASE WHEN index_value IS NULL THEN 'null_value'
       WHEN NOT regexp_full_match(tick_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad_time'
       WHEN NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[0-9]{8}[.]') THEN 'bad_path' END AS reason
FROM index_ticks WHERE reason IS NOT NULL
"""

DUPLICATE_TRADE_LINES_SQL = f"""
SELECT {_DATE_SQL} AS trade_date, trade_id, count(*) AS copies,
       count(DISTINCT (symbol, series, trade_time, price, volume)) AS variants,
       min(recv_ts) AS first_recv, max(recv_ts) AS last_recv
FROM trades GROUP BY ALL HAVING count(*) >= 2
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH t AS (SELECT {_DATE_SQL} AS trade_date,
  date_diff('microsecond', strptime({_DATE_SQL} || ' ' || trade_time, '%Y%m%d %H:%M:%S'), recv_ts) / 1e6 AS lag
  FROM trades)
SELECT trade_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 60) AS n_late,
       max(lag) AS max_lag_s, min(lag) AS min_lag_s
FROM t GROUP BY ALL
"""


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows quarantined with the first reason they fail."""
    return Q.trade_failures(tables.trades(spark, root))


def validate_index_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Index ticks quarantined with the first reason they fail."""
    return Q.index_tick_failures(tables.index_ticks(spark, root))


def run_quarantine(spark: SparkSession, root: str, out: str) -> None:
    """Write failing trade rows and index ticks to quarantine tables under ``out``."""
    validate_trades(spark, root).write.mode("errorifexists").partitionBy("reason").parquet(f"{out}/trades")
    validate_index_ticks(spark, root).write.mode("errorifexists").partitionBy("reason").parquet(f"{out}/index_ticks")


def duplicate_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Trade numbers repeated within a day file and whether their copies agree."""
    return Q.duplicate_trade_lines(tables.trades(spark, root))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late trade lines arrive after their trade time, per day."""
    return Q.arrival_lag_profile(tables.trades(spark, root))


def approx_distinct_trade_ids_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trade ids next to the exact row count, per day."""
    return Q.approx_distinct_ids_per_day(tables.trades(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile prices per day and symbol."""
    return Q.approx_price_quantiles(trade_rows(tables.trades(spark, root)))
