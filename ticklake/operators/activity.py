"""When symbols trade, how they react to the index, and prices that stand out."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import minute_bucket, trade_number
from ticklake.operators.asof import every_minute, latest_before, seconds_of_day
from ticklake.operators.bars import BAR_KEYS, trade_rows
from ticklake.operators.joins import lookup_join
from ticklake.operators.prices import TRADE_KEYS

PAUSE = 300
JUMP_AGE = 60
REACTION = 30
BLOCK = 3600
DAY_SYMBOL = ["trade_date", "symbol"]


def latest_index(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Second bars with the latest index level of their day, as ``index_value`` and ``index_time``.

    A bar before its day's first level keeps nulls. Later ticks never change
    an earlier bar.
    """
    levels = index.select("trade_date", F.col("tick_time").alias("trade_time"), "index_value")
    days = index.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n")).select("trade_date")
    found = latest_before(bars, levels, ["trade_date"], "trade_time", ["index_value"], blocks=every_minute(days))
    return found.select(
        *bars.columns, F.col("latest.index_value").alias("index_value"), F.col("latest.trade_time").alias("index_time")
    )


def trading_spells(trades: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Stretches of trading per day and symbol, parted by more than ``pause`` seconds without a trade.

    Trades are summed by second before they meet, so a busy symbol is no
    larger than the seconds of its day.
    """
    seconds = trade_rows(trades).groupBy(*BAR_KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v"))
    moment = F.to_timestamp_ntz(F.concat("trade_date", "trade_time"), F.lit("yyyyMMddHH:mm:ss"))
    # A trade at the very end of a session's gap still belongs to it.
    spell = F.session_window("moment", f"{pause} seconds")
    return seconds.withColumn("moment", moment).groupBy(*DAY_SYMBOL, spell).agg(
        F.min("trade_time").alias("start_time"), F.max("trade_time").alias("end_time"),
        F.sum("n").alias("n_trades"), F.sum("v").alias("volume"),
    ).drop("session_window")


def joined_spells(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """The spells of all trades, from those of any parts of the trades.

    Trades no more than a pause apart stay together whatever part they came
    in, so spells that touch or overlap are one.
    """
    order = Window.partitionBy(*DAY_SYMBOL).orderBy("start_time", "end_time")
    before = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(seconds_of_day("start_time") - seconds_of_day("before") > pause, F.lit(True))
    marked = parts.withColumn("before", before).withColumn("starts", apart.cast("int"))
    numbered = marked.withColumn("spell", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*DAY_SYMBOL, "spell").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("n_trades").alias("n_trades"), F.sum("volume").alias("volume"),
    ).drop("spell")


def index_jumps(index: DataFrame, least_pct: float = 1.0, age: int = JUMP_AGE) -> DataFrame:
    """Seconds whose index level differs by ``least_pct`` or more from the latest level at least ``age`` seconds older."""
    older = Window.partitionBy("trade_date").orderBy("second").rangeBetween(Window.unboundedPreceding, -age)
    levels = index.withColumn("second", seconds_of_day("tick_time")).withColumn("base", F.last("index_value").over(older))
    change = 100 * (F.col("index_value") - F.col("base"))
    return levels.where((F.col("base") > 0) & (F.abs(change) >= least_pct * F.col("base"))).select(
        "trade_date", F.col("tick_time").alias("jump_time"), (change / F.col("base")).alias("index_change_pct")
    )


def jump_reactions(clean: DataFrame, jumps: DataFrame, within: int = REACTION) -> DataFrame:
    """How each symbol traded in the ``within`` seconds after each of ``jumps``, beside its price before.

    ``clean`` has each trade once and is read several times, so it should be
    stored. Trades and jumps meet in buckets of ``within`` seconds: a trade lies
    in one of them and a jump reaches into at most two, so no pair appears twice.
    """
    order = F.struct("trade_time", trade_number("trade_id").alias("trade_no"), "price")
    trades = clean.where("price IS NOT NULL AND volume IS NOT NULL").select(
        *DAY_SYMBOL, "trade_time", order.alias("last"), "volume", seconds_of_day("trade_time").alias("second"))
    start = seconds_of_day("jump_time")
    reach = F.sequence(F.floor((start + 1) / within), F.floor((start + within) / within))
    near = jumps.select("*", start.alias("from"), F.explode(reach).alias("bucket"))
    pairs = trades.withColumn("bucket", F.floor(F.col("second") / within)).join(near, ["trade_date", "bucket"]).where(
        (F.col("second") > F.col("from")) & (F.col("second") <= F.col("from") + within))
    found = pairs.groupBy("trade_date", "jump_time", "symbol", "index_change_pct").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("volume"), F.max("last")["price"].alias("after_price"))
    days = jumps.select("trade_date").distinct()
    # Only the last trade of each second can be the price before a jump.
    closes = lookup_join(trades, days, "trade_date").groupBy(*DAY_SYMBOL, "trade_time").agg(F.max("last")["price"].alias("price"))
    # Every minute with a jump for every symbol of its day, so the pairs needn't be found twice.
    minutes = trades.select(*DAY_SYMBOL).distinct().join(
        jumps.select("trade_date", minute_bucket("jump_time").alias("block")).distinct(), "trade_date")
    known = latest_before(found.withColumn("trade_time", F.col("jump_time")), closes, DAY_SYMBOL, "trade_time", ["price"], blocks=minutes)
    before = F.col("latest.price")
    return known.select(
        "trade_date", "jump_time", "symbol", "index_change_pct", "n_trades", "volume", before.alias("before_price"), "after_price",
        F.try_divide(100 * (F.col("after_price") - before), before).alias("reaction_pct"),
    )


def _far_off(window: int, most_pct: float, least_earlier: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps rows far from the median price of the ``window`` seconds before, and adds that median and its number of prices.

    Rows come by day, symbol and ``block``, then by second. Only the prices of
    one window are held, in order, so each row costs one insertion and one
    removal however many trades the window has.
    """
    # The margin keeps prices exactly at the limit out, whatever the rounding.
    limit = most_pct / 100 * (1 + 1e-9)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, now, half = None, None, (0, math.nan)
        ranked, seconds, own = [], deque(), []
        names = [*DAY_SYMBOL, "block"]
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.zeros(batch.num_rows, bool)
            for c in names:
                starts[1:] |= np.diff(batch[c].dictionary_encode(null_encoding="encode").indices.to_numpy()) != 0
            starts[0] = [batch[c][0].as_py() for c in names] != group
            group = [batch[c][-1].as_py() for c in names]
            at, price = batch["second"].to_numpy(), batch["price"].to_numpy()
            # Prices that are no numbers rank above all others.
            values = np.where(np.isnan(price), np.inf, price).tolist()
            runs = np.flatnonzero(starts | (np.diff(at, prepend=at[0] - 1) != 0))
            ends, found = np.append(runs[1:], len(at)), []
            for a, b, start, second in zip(runs.tolist(), ends.tolist(), starts[runs].tolist(), at[runs].tolist()):
                if start:
                    now, ranked, seconds, own = None, [], deque(), []
                if second != now:
                    for x in own:
                        insort(ranked, x)
                    while seconds and seconds[0][0] < second - window:
                        for x in seconds.popleft()[1]:
                            del ranked[bisect_left(ranked, x)]
                    now, own, n = second, [], len(ranked)
                    seconds.append((now, own))
                    half = (n, (ranked[(n - 1) // 2] + ranked[n // 2]) / 2 if n else math.nan)
                own += values[a:b]
                found.append(half)
            n, median = np.repeat(np.array(found), ends - runs, axis=0).T
            far = (n >= least_earlier) & (median > 0) & ~batch["guest"].to_numpy(zero_copy_only=False)
            far &= ~(np.abs(price - median) <= median * limit)
            kept = batch.select([*TRADE_KEYS, "price"]).filter(pa.array(far))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n[far].astype(int)), pa.array(median[far])],
                                             [*kept.schema.names, "n_earlier", "median_price"])

    return find


def suspicious_prices(clean: DataFrame, window: int = PAUSE, most_pct: float = 0.5, least_earlier: int = 3) -> DataFrame:
    """Trades whose price is more than ``most_pct`` percent off the median of the ``window`` seconds before.

    ``clean`` has each trade once. Trades of the same second don't count, and
    a trade needs ``least_earlier`` earlier ones to be judged. Trades are dealt
    into blocks of an hour, each with the ``window`` before it as guests, so a
    busy symbol spreads over several tasks. A task passes once over its trades
    in time order and holds those of one window.
    """
    second = seconds_of_day("trade_time")
    own = F.floor(second / BLOCK)
    dealt = clean.where("price IS NOT NULL").select(
        *TRADE_KEYS, "price", second.alias("second"), F.explode(F.sequence(own, F.floor((second + window) / BLOCK))).alias("block")
    ).withColumn("guest", F.col("block") != F.floor(F.col("second") / BLOCK))
    groups = [*DAY_SYMBOL, "block"]
    found = dealt.repartition(*groups).sortWithinPartitions(*groups, "second").mapInArrow(
        _far_off(window, most_pct, least_earlier),
        "trade_date string, trade_id string, symbol string, series string, trade_time string, price double, n_earlier long, median_price double")
    change = 100 * (F.col("price") - F.col("median_price")) / F.col("median_price")
    return found.withColumn("deviation_pct", change)


def market_breadth(clean: DataFrame, closes: DataFrame) -> DataFrame:
    """Per day and minute, how many symbols stand above, below and at their previous close, or haven't traded yet.

    ``clean`` has each trade once and ``closes`` the price list of the same
    trades. A symbol takes part from the day after its first one. What is
    summed are the symbols' changes of standing, of which there is at most one
    a minute and symbol.
    """
    last = F.max(F.struct("trade_time", trade_number("trade_id").alias("trade_no"), "price"))["price"]
    minutes = clean.where("price IS NOT NULL AND volume IS NOT NULL").groupBy(
        *DAY_SYMBOL, minute_bucket("trade_time").alias("minute")).agg(last.alias("price"))
    known = closes.where("prev_close IS NOT NULL").select(*DAY_SYMBOL, "prev_close")
    side = F.signum(F.col("price") - F.col("prev_close"))
    stands = minutes.join(known, DAY_SYMBOL).select(*DAY_SYMBOL, "minute", side.alias("side"))
    stands = stands.withColumn("was", F.lag("side").over(Window.partitionBy(*DAY_SYMBOL).orderBy("minute")))
    names = {"advancing": 1.0, "declining": -1.0, "unchanged": 0.0}
    is_at = lambda c, value: F.coalesce((F.col(c) == value).cast("int"), F.lit(0))
    steps = stands.groupBy("trade_date", "minute").agg(
        *(F.sum(is_at("side", v) - is_at("was", v)).alias(name) for name, v in names.items()))

    clock = "transform(sequence({0}), m -> format_string('%02d:%02d', m div 60, m % 60))"
    number = lambda c: f"(int(substr({c}, 1, 2)) * 60 + int(substr({c}, 4, 2)))"
    span = steps.groupBy("trade_date").agg(F.min("minute").alias("a"), F.max("minute").alias("b"))
    every = span.select("trade_date", F.explode(F.expr(clock.format(f"{number('a')}, {number('b')}"))).alias("minute"))
    so_far = Window.partitionBy("trade_date").orderBy("minute")
    counts = every.join(steps, ["trade_date", "minute"], "left").select(
        "trade_date", "minute", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("long").alias(n) for n in names))
    # One row for each trading day: the symbols first seen on an earlier one.
    first = closes.groupBy("symbol").agg(F.min("trade_date").alias("trade_date")).groupBy("trade_date").agg(F.count(F.lit(1)).alias("new"))
    days = closes.select("trade_date").distinct().join(first, "trade_date", "left")
    earlier = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    taking_part = days.select("trade_date", F.sum("new").over(earlier).alias("members"))
    traded = sum((F.col(n) for n in names), F.lit(0))
    return counts.join(taking_part, "trade_date").select(
        "trade_date", "minute", *names, (F.col("members") - traded).cast("long").alias("untraded"))


def symbols_moving_together(bars: DataFrame, least: int = 30) -> DataFrame:
    """Correlation of the log returns from minute to minute of every two symbols with ``least`` minutes in common.

    Sums are combined by pair before they are moved, so the shuffle depends on
    the number of pairs and not of minutes.
    """
    minute = F.substring("minute", 1, 2).cast("int") * 60 + F.substring("minute", 4, 2).cast("int")
    order = Window.partitionBy(*DAY_SYMBOL).orderBy("at")
    priced = bars.where("price > 0").select(*DAY_SYMBOL, minute.alias("at"), "price")
    moves = priced.select(
        *DAY_SYMBOL, "at", F.ln(F.col("price") / F.lag("price").over(order)).alias("x"), (F.col("at") - F.lag("at").over(order)).alias("gap"),
    ).where("gap = 1").drop("gap")
    other = moves.select("trade_date", "at", F.col("symbol").alias("symbol_b"), F.col("x").alias("y"))
    pairs = moves.withColumnRenamed("symbol", "symbol_a").join(other, ["trade_date", "at"]).where("symbol_a < symbol_b")
    found = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("xy"),
        # An exact zero where nothing varies, whatever the rounding.
        *(F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(0.0).alias(c * 2) for c in "xy"))
    return found.where(F.col("n") >= least).select(
        "symbol_a", "symbol_b", "n", F.try_divide("xy", F.col("xx") * F.col("yy")).alias("correlation"))
