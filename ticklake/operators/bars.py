"""Per-second and per-minute bars, and the per-second index level.

All bars are ordinary group-by aggregates. The "latest" trade of a group is
a ``max`` over a struct whose first field is the ordering key, which Spark
combines map-side like any other maximum. The pairwise-average price goes
through :func:`ticklake.functions.fold.pairwise_fold`, a tree of group-bys
over bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import minute_bucket, month_from_path, trade_date_from_path, trade_number
from ticklake.functions.fold import pairwise_fold
from ticklake.sources.scans import read_index_ticks, readable_trades

BAR_KEYS = ["trade_date", "symbol", "trade_time"]

MINUTE_KEYS = ["trade_date", "symbol", "minute"]
INDEX_KEYS = ["trade_date", "tick_time"]

# Blocks of the ordered folds: a second and a range of trade numbers, or a range of lines.
BLOCK_NUMBERS = 4096
MINUTE_BLOCKS = ["trade_time", "trade_block"]
INDEX_BLOCKS = ["line_block"]


def trade_block() -> Column:
    """The range of trade numbers that a trade belongs to."""
    return F.floor(F.col("trade_no") / BLOCK_NUMBERS).cast("bigint")


def line_block(line: str) -> Column:
    """The range of lines that a line of an index file belongs to."""
    return F.floor(F.col(line) / BLOCK_NUMBERS).cast("bigint")


def trade_rows(trades: DataFrame) -> DataFrame:
    """Readable trades with the derived columns every bar needs."""
    return readable_trades(trades).select(
        trade_date_from_path("path").alias("trade_date"),
        month_from_path("path").alias("month"),
        "symbol",
        "series",
        "trade_time",
        minute_bucket("trade_time").alias("minute"),
        "trade_id",
        trade_number("trade_id").alias("trade_no"),
        "price",
        "volume",
    )


def trade_totals() -> list[Column]:
    """Aggregates of :func:`trade_rows`: the number of trades and their volume."""
    return [F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("trade_volume")]


def second_bars(trades: DataFrame, id_order: str = "text") -> DataFrame:
    """One bar per day, symbol and second.

    ``trade_id`` is the greatest id of the second, compared as text in binary
    order (``"99"`` beats ``"100"``) or, with ``id_order="numeric"``, as a
    number; ``price`` is that trade's price (the higher one on ties) and
    ``volume`` sums every row of the second, repeats included.
    """
    if id_order not in ("text", "numeric"):
        raise ValueError("id_order is 'text' or 'numeric'")
    key = F.col("trade_id") if id_order == "text" else F.col("trade_no")
    rows = trade_rows(trades)
    return rows.groupBy(*BAR_KEYS).agg(
        F.max(F.struct(key.alias("k"), F.col("price"), F.col("trade_id"))).alias("last"),
        F.sum("volume").alias("volume"),
    ).select(*BAR_KEYS, F.col("last.trade_id").alias("trade_id"), F.col("last.price").alias("price"), "volume")


def minute_bars(trades: DataFrame, average: str = "pairwise") -> DataFrame:
    """One bar per day, symbol and minute from raw trade rows.

    Only rows with a readable price and volume count. The group's trades are
    ordered by time of day, trade number, then price. ``price`` is the
    pairwise fold over that order (``average="pairwise"``) or the arithmetic
    mean (``average="mean"``); ``trade_id`` is the last trade's id in that
    order; ``volume`` the sum; ``n_trades`` the row count; ``month`` the
    month directory of the day file.
    """
    if average == "pairwise":
        return pairwise_fold(
            trade_rows(trades).withColumn("trade_block", trade_block()),
            MINUTE_KEYS,
            ["trade_no"],
            "price",
            split_cols=MINUTE_BLOCKS,
            last_cols=["trade_id"],
            sum_cols=["volume"],
            max_cols=["month"],
            count_name="n_trades",
        )
    if average == "mean":
        return trade_rows(trades).groupBy(*MINUTE_KEYS).agg(
            F.avg("price").alias("price"),
            F.count(F.lit(1)).alias("n_trades"),
            F.max(F.struct("trade_time", "trade_no", "price", "trade_id"))["trade_id"].alias("trade_id"),
            F.sum("volume").alias("volume"),
            F.max("month").alias("month"),
        )
    raise ValueError("average is 'pairwise' or 'mean'")


def first_minutes(trades: DataFrame, limit: int) -> DataFrame:
    """Readable trades of the first ``limit`` minutes in which each symbol traded.

    Every task drops later minutes before the trades are moved, and the bars
    of what is left need no further shuffle.
    """
    order = Window.partitionBy("symbol").orderBy(trade_date_from_path("path"), minute_bucket("trade_time"))
    ranked = readable_trades(trades).withColumn("__minute", F.dense_rank().over(order))
    return ranked.where(F.col("__minute") <= limit).drop("__minute")


def restated_minute_bars(trades: DataFrame) -> DataFrame:
    """Minute bars that trades received after their trading day changed, as first published and as they are now.

    Only minutes with such a trade are folded. The old values are null for a
    bar that didn't exist at midnight.
    """
    midnight = F.date_add(F.try_to_date(trade_date_from_path("path"), "yyyyMMdd"), 1).cast("timestamp_ntz")
    keyed = readable_trades(trades).select(
        "*",
        trade_date_from_path("path").alias("trade_date"),
        minute_bucket("trade_time").alias("minute"),
        F.coalesce(F.col("recv_ts") >= midnight, F.lit(False)).alias("late"),
    )
    late = keyed.where("late").groupBy(*MINUTE_KEYS).agg(F.count(F.lit(1)).alias("n_late"))
    touched = keyed.join(late, MINUTE_KEYS, "left_semi")
    old = minute_bars(touched.where(~F.col("late"))).select(
        *MINUTE_KEYS, F.col("price").alias("old_price"), F.col("volume").alias("old_volume"))
    new = minute_bars(touched).select(
        *MINUTE_KEYS, F.col("price").alias("new_price"), F.col("volume").alias("new_volume"))
    return new.join(late, MINUTE_KEYS).join(old, MINUTE_KEYS, "left").select(
        *MINUTE_KEYS, "n_late", "old_price", "old_volume", "new_price", "new_volume"
    )


def latest_bar(rows: DataFrame) -> DataFrame:
    """Per day, symbol and minute, the whole row with the greatest trade number.

    Among rows sharing that number the higher price wins; ``volume`` is that
    row's own volume, not a sum.
    """
    last = F.max(F.struct("trade_no", "price", "trade_time", "series", "volume")).alias("last")
    return rows.groupBy(*MINUTE_KEYS).agg(last).select(
        *MINUTE_KEYS,
        F.col("last.trade_no").alias("trade_no"),
        F.col("last.trade_time").alias("trade_time"),
        F.col("last.series").alias("series"),
        F.col("last.price").alias("price"),
        F.col("last.volume").alias("volume"),
    )


def minute_close(rows: DataFrame) -> DataFrame:
    """Last traded price per day, symbol and minute (greatest trade number)."""
    return rows.groupBy(*MINUTE_KEYS).agg(
        F.max(F.struct("trade_no", "price"))["price"].alias("close")
    )


def index_per_second(ticks: DataFrame, average: str = "pairwise") -> DataFrame:
    """Index level per day and second from the raw index ticks.

    ``average="pairwise"`` folds the ticks in file line order; ``"mean"``
    takes their arithmetic mean. ``n_ticks`` counts the readable ticks.
    """
    typed = read_index_ticks(ticks)
    if average == "pairwise":
        return pairwise_fold(typed.withColumn("line_block", line_block("seq")), INDEX_KEYS, ["seq"], "index_value",
                             split_cols=INDEX_BLOCKS, count_name="n_ticks")
    if average == "mean":
        return typed.groupBy(*INDEX_KEYS).agg(
            F.avg("index_value").alias("index_value"), F.count(F.lit(1)).alias("n_ticks")
        )
    raise ValueError("average is 'pairwise' or 'mean'")


def join_index(bars: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the index level of the same day and second to each bar.

    An equi-join on the exact second: bars without an index level are
    dropped (``how="inner"``) or listed (``how="left_anti"``). It is not an
    as-of join.
    """
    levels = index.select("trade_date", F.col("tick_time").alias("trade_time"), "index_value")
    return bars.join(levels, ["trade_date", "trade_time"], how)
