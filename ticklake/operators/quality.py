"""Data checks: quarantine reasons, repeated lines, arrival lateness, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import file_name, trade_date_from_path

_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TRADE_ID = r"^[0-9]{1,18}\z"
_DAY_FILE = r"^[0-9]{8}\."


def first_failure(*checks: tuple[str, F.Column]) -> F.Column:
    """Name of the first failing check, or null when every check passes."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def trade_failures(trades: DataFrame) -> DataFrame:
    """Trade rows the bar jobs cannot use, each with its first failing reason."""
    reason = first_failure(
        ("null_price", F.col("price").isNull()),
        ("null_volume", F.col("volume").isNull()),
        ("bad_time", ~F.col("trade_time").rlike(_TIME)),
        ("bad_id", ~F.col("trade_id").rlike(_TRADE_ID)),
        ("bad_path", ~file_name("path").rlike(_DAY_FILE)),
    )
    return trades.select("path", "trade_id", "trade_time", "recv_ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def index_tick_failures(ticks: DataFrame) -> DataFrame:
    """Index ticks that cannot be used, each with its first failing reason."""
    reason = first_failure(
        ("null_value", F.col("index_value").isNull()),
        ("bad_time", ~F.col("tick_time").rlike(_TIME)),
        ("bad_path", ~file_name("path").rlike(_DAY_FILE)),
    )
    return ticks.select("path", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_trade_lines(trades: DataFrame) -> DataFrame:
    """Trade numbers occurring more than once in a day file, with how many variants the copies have."""
    variant = F.struct("symbol", "series", "trade_time", "price", "volume")
    return (
        trades.groupBy(trade_date_from_path("path").alias("trade_date"), "trade_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(variant).alias("variants"),
            F.min("recv_ts").alias("first_recv"),
            F.max("recv_ts").alias("last_recv"),
        )
        .where(F.col("copies") >= 2)
    )


def arrival_lag_profile(trades: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per trading day: rows, rows later than ``late_after_s`` and the extreme lags in seconds.

    The event time is the file date at the trade time, without time zone,
    like the arrival time.
    """
    date = trade_date_from_path("path")
    event = F.to_timestamp_ntz(F.concat(date, F.lit(" "), F.col("trade_time")), F.lit("yyyyMMdd HH:mm:ss"))
    lag = F.timestamp_diff("MICROSECOND", event, F.col("recv_ts")) / F.lit(1_000_000.0)
    rows = trades.select(date.alias("trade_date"), lag.alias("lag"))
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lag") > late_after_s, F.lit(1))).alias("n_late"),
        F.max("lag").alias("max_lag_s"),
        F.min("lag").alias("min_lag_s"),
    )


def approx_distinct_ids_per_day(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact row count and a HyperLogLog++ estimate of distinct trade ids."""
    return trades.groupBy(trade_date_from_path("path").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("trade_id", rsd).alias("approx_trade_ids"),
    )


def approx_price_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and symbol: the approximate 5th, 50th and 95th percentile prices.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    is combined map-side; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("trade_date", "symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "trade_date", "symbol", "n",
        F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95"),
    )
