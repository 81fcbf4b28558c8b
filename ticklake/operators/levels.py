"""Small daily summaries that answer questions about any span of days without the trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import trade_date_from_path
from ticklake.operators.bars import trade_rows

#: Size of the price sketches; ranks are off by about 0.1%. Smaller groups are kept whole.
RANK_SIZE = 4096
#: Log size of the trade-number sketches; counts are off by about 0.8%.
COUNT_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_levels(trades: DataFrame) -> DataFrame:
    """One row per day and symbol: the number of rows, a sketch of their prices and one of their trade numbers.

    A day without a readable trade has one row without a symbol, so the
    trading days can be told from the summaries alone.
    """
    found = trade_rows(trades).groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.kll_sketch_agg_double("price", RANK_SIZE).alias("prices"),
        F.hll_sketch_agg(F.concat_ws("|", "trade_date", "trade_id"), COUNT_BITS).alias("trade_ids"),
    )
    days = trades.select(trade_date_from_path("path").alias("trade_date")).distinct()
    return found.unionByName(days.join(found.select("trade_date"), "trade_date", "left_anti"), allowMissingColumns=True)


def levels_of_spans(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """Quantiles and counts per span and symbol from :func:`daily_levels` rows.

    ``spans`` has the ``trade_date`` of every day in each ``span``.
    """
    merged = daily.where("symbol IS NOT NULL").join(spans, "trade_date").groupBy("span", "symbol").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("trade_ids").alias("trade_ids"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select(
        "span", "symbol", "n_rows", F.hll_sketch_estimate("trade_ids").alias("approx_trades"),
        *(F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()),
    )


def rolling_spans(daily: DataFrame, days: int = 5) -> DataFrame:
    """For each trading day, itself and the ``days - 1`` before it, named by the last."""
    order = Window.orderBy("trade_date").rowsBetween(0, days - 1)
    dates = daily.select("trade_date").distinct().withColumn("ends", F.collect_list("trade_date").over(order))
    return dates.select("trade_date", F.explode("ends").alias("span"))
