"""Symbol-universe jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import universe as U
from ticklake.sources import tables

# A list's cleaned entries in SQL: edge controls removed, empty, spaced and digit entries dropped.
CLEAN_SYMBOLS_SQL = r"""
SELECT DISTINCT s AS symbol FROM (
  SELECT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM symbol_lists WHERE list_name = 'broad500')
WHERE length(s) > 0 AND NOT regexp_matches(s, '[ 0-9]')
"""

DISTINCT_SYMBOLS_SQL = """
SELECT DISTINCT entry AS symbol FROM symbol_lists WHERE list_name = 'broad500'
"""

FILTER_UNIVERSE_SQL = """
SELECT path, trade_id, symbol, series, trade_time, price, volume, recv_ts FROM trades
WHERE symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'index50')
"""

UNIVERSE_COVERAGE_SQL = f"""
WITH u AS ({CLEAN_SYMBOLS_SQL}),
t AS (SELECT symbol, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date FROM trades
      WHERE price IS NOT NULL AND volume IS NOT NULL)
SELECT u.symbol, count(t.symbol) AS n_trades, count(DISTINCT t.trade_date) AS n_days
FROM u LEFT JOIN t ON t.symbol = u.symbol GROUP BY u.symbol
"""


def distinct_symbols(spark: SparkSession, root: str, list_name: str = "broad500") -> DataFrame:
    """Distinct raw entries of a symbol list, before any cleaning."""
    return U.distinct_symbols(tables.symbol_lists(spark, root), list_name)


def clean_symbols(spark: SparkSession, root: str, list_name: str = "broad500") -> DataFrame:
    """A symbol list cleaned into a duplicate-free universe."""
    return U.clean_symbols(tables.symbol_lists(spark, root), list_name)


def filter_universe(spark: SparkSession, root: str, list_name: str = "index50") -> DataFrame:
    """Trades whose symbol is an entry of the list, all columns unchanged."""
    universe = U.raw_universe(tables.symbol_lists(spark, root), list_name)
    return U.filter_universe(tables.trades(spark, root), universe)


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Trades and trading days of each member of the cleaned wide universe."""
    universe = U.clean_symbols(tables.symbol_lists(spark, root), "broad500")
    return U.universe_coverage(tables.trades(spark, root), universe)
