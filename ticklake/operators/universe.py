"""Symbol universes: raw lists, cleaning, membership and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import strip_edge_controls
from ticklake.operators.joins import lookup_join
from ticklake.sources.scans import read_symbols, read_trades


def distinct_symbols(lists: DataFrame, list_name: str = "broad500") -> DataFrame:
    """Distinct raw entries of a list, compared exactly (nothing trimmed)."""
    return read_symbols(lists, list_name).select("symbol").distinct()


def clean_symbols(lists: DataFrame, list_name: str = "broad500") -> DataFrame:
    """A clean, duplicate-free universe from a raw list.

    Each entry loses the code points up to U+0020 at both ends; entries that
    are then empty, hold a space or hold an ASCII digit are dropped (the
    digit rule also drops some real tickers, by design of the list format).
    Cleaning happens before de-duplication, so padded copies collapse.
    """
    cleaned = strip_edge_controls(F.col("symbol"))
    return (
        read_symbols(lists, list_name)
        .select(cleaned.alias("symbol"))
        .where((F.length("symbol") > 0) & ~F.col("symbol").rlike("[ 0-9]"))
        .distinct()
    )


def raw_universe(lists: DataFrame, list_name: str = "index50") -> DataFrame:
    """A list's entries verbatim, each once, as a one-column lookup table."""
    return distinct_symbols(lists, list_name)


def filter_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol equals a universe entry exactly.

    A semi join: repeated universe entries never multiply rows. The universe
    is broadcast when its size check passes, so the filter runs where the
    data is scanned.
    """
    return lookup_join(df, universe.select("symbol"), "symbol", "left_semi")


def universe_coverage(trades: DataFrame, universe: DataFrame) -> DataFrame:
    """Per universe symbol: readable trades and distinct trading days.

    The trades are aggregated per symbol first (a map-side combine), so the
    outer join with the universe only sees one row per traded symbol.
    """
    per_symbol = (
        filter_universe(read_trades(trades), universe)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_trades"), F.countDistinct("trade_date").alias("n_days"))
    )
    return (
        universe.select("symbol")
        .join(per_symbol, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
            F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        )
    )
