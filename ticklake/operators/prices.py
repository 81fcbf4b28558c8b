"""Clean trades, daily price lists, and how prices move with the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import minute_bucket, trade_date_from_path, trade_number

TRADE_KEYS = ["trade_date", "trade_id", "symbol", "series", "trade_time"]


def _earliest(value: str) -> Column:
    """The value of the copy received first among those that have one; the higher value on ties."""
    return -F.min(F.when(F.col(value).isNotNull(), F.struct("recv_ts", (-F.col(value)).alias("v"))))["v"]


def consolidate_trades(trades: DataFrame) -> DataFrame:
    """Each trade once, with its number of copies and the time of the first one.

    Copies are rows with the same day, id, symbol, series and time. Price and
    volume are each taken from the earliest copy that has one, so a value that
    one copy lost is repaired from another. A trade without any stays, with null.
    """
    return trades.groupBy(trade_date_from_path("path").alias("trade_date"), *TRADE_KEYS[1:]).agg(
        _earliest("price").alias("price"),
        _earliest("volume").alias("volume"),
        F.min("recv_ts").alias("first_recv"),
        F.count(F.lit(1)).alias("copies"),
    )


def conflicting_trades(trades: DataFrame) -> DataFrame:
    """Trades whose copies disagree in a price or volume, with the extremes of both."""
    bounds = [f(c).alias(f"{n}_{c}") for c in ("price", "volume") for n, f in (("least", F.min), ("greatest", F.max))]
    spread = trades.groupBy(trade_date_from_path("path").alias("trade_date"), *TRADE_KEYS[1:]).agg(*bounds)
    return spread.where("least_price < greatest_price OR least_volume < greatest_volume")


def daily_price_summary(clean: DataFrame) -> DataFrame:
    """The price list of each day and symbol, from :func:`consolidate_trades` rows.

    Trades without a price or volume don't count. The change is against the
    close of the symbol's latest earlier day in the list.
    """
    order = F.struct("trade_time", trade_number("trade_id").alias("trade_no"), "price")
    days = clean.where(F.col("price").isNotNull() & F.col("volume").isNotNull()).groupBy("trade_date", "symbol").agg(
        F.min(order)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order)["price"].alias("close"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return days.withColumn("vwap", F.try_divide("turnover", "volume")).withColumn("prev_close", previous).withColumn(
        "change_pct", F.try_divide(100 * (F.col("close") - F.col("prev_close")), F.col("prev_close"))
    )


def symbol_index_beta(bars: DataFrame) -> DataFrame:
    """Slope and correlation of each symbol's log returns on those of the index.

    ``bars`` are second bars with the index level. Returns run from minute to
    minute, by the last bar of each, and never from one day to the next.
    """
    last = F.max(F.struct("trade_time", "price", "index_value")).alias("last")
    minutes = bars.where("price > 0 AND index_value > 0").groupBy(
        "symbol", "trade_date", minute_bucket("trade_time").alias("minute")).agg(last)
    day = Window.partitionBy("symbol", "trade_date").orderBy("minute")

    def log_return(value: str) -> Column:
        return F.ln(F.col(f"last.{value}") / F.lag(f"last.{value}").over(day))

    pairs = minutes.select("symbol", log_return("index_value").alias("x"), log_return("price").alias("y"))
    sums = pairs.where("x IS NOT NULL").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("xy"),
        # An exact zero where nothing varies, whatever the rounding of the variance.
        *[F.when(F.min(c) < F.max(c), F.var_pop(c)).otherwise(0.0).alias(c * 2) for c in "xy"],
    )
    return sums.select(
        "symbol", "n", F.try_divide("xy", "xx").alias("beta"),
        F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")).alias("correlation"),
    )
