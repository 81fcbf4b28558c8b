"""Properties that must hold for any input: order, partitioning and conservation laws."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.functions.fold import pairwise_fold
from ticklake.operators import bars as B
from ticklake.operators import forecast as M
from ticklake.plans import bars as plan_bars
from ticklake.sources import tables

from .helpers import day_path, sequential_fold, ticks_df, trades_df

PRICES = st.lists(st.floats(min_value=0.01, max_value=1e5, allow_nan=False, width=64), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(PRICES, min_size=1, max_size=4))
def test_fold_equals_loop_and_stays_in_range(spark, groups):
    rows = []
    for g, values in enumerate(groups):
        for i, v in enumerate(values):
            rows.append((g, f"{i // 5:02d}", i, v))
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "g int, sec string, k int, v double").repartition(3)
    got = {r.g: r.v for r in pairwise_fold(df, ["g"], ["k"], "v", split_cols=["sec"]).collect()}
    for g, values in enumerate(groups):
        assert got[g] == pytest.approx(sequential_fold(values), rel=1e-12)
        assert min(values) <= got[g] <= max(values)


def test_busy_minutes_fold_in_blocks(spark):
    rnd = random.Random(11)
    path = day_path("20310203")
    # Made-up trades: 20,000 in one minute, of one symbol at one price and of another at many.
    prices = {"FLAT": [1013.35] * 20_000, "MIXED": [round(rnd.uniform(100, 200), 2) for _ in range(20_000)]}
    rows = [
        (path, str(i + 1), symbol, "EQ", f"09:15:{i // 400:02d}", price, 1.0)
        for symbol, values in prices.items()
        for i, price in enumerate(values)
    ]
    got = {r.symbol: r for r in B.minute_bars(trades_df(spark, rows)).collect()}
    assert got["FLAT"].price == 1013.35 and got["FLAT"].n_trades == 20_000
    assert got["MIXED"].price == pytest.approx(sequential_fold(prices["MIXED"]), rel=1e-12)
    assert got["MIXED"].trade_id == "20000"


def test_busy_index_seconds_fold_in_blocks(spark):
    rnd = random.Random(12)
    levels = [round(rnd.uniform(21000, 22000), 2) for _ in range(20_000)]
    # Made-up ticks, all in one second.
    ticks = ticks_df(spark, [("/index/level50/20310203.nft", i, "09:15:00", v) for i, v in enumerate(levels)])
    got = B.index_per_second(ticks).first()
    assert got.n_ticks == 20_000 and got.index_value == pytest.approx(sequential_fold(levels), rel=1e-12)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    trades = tables.trades(spark, root)
    a = B.minute_bars(trades).collect()
    b = B.minute_bars(trades.repartition(7, "recv_ts")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_volume_is_conserved(spark, data_dir):
    rows = plan_bars.volume_reconciliation(spark, os.path.join(data_dir, "sf0.01"))
    assert rows.count() > 0
    assert rows.where(~F.col("balanced")).count() == 0


def test_causal_forecast_ignores_horizon_prices(spark, data_dir):
    bars = plan_bars.build_minute_bars(spark, os.path.join(data_dir, "sf0.001")).cache()
    base = M.walk_forward_forecast(bars, alignment="causal").select("symbol", "idx", "ar_forecast")
    # Change every price from position 50 on; the first horizon's forecasts must not move.
    from ticklake.operators.series import index_series

    numbered = index_series(bars).select("symbol", "trade_date", "minute", "idx")
    changed = bars.join(numbered, ["symbol", "trade_date", "minute"]).withColumn(
        "price", F.when(F.col("idx") >= 50, F.col("price") * 3 + 1).otherwise(F.col("price")))
    moved = M.walk_forward_forecast(changed.drop("idx"), alignment="causal").select(
        "symbol", "idx", F.col("ar_forecast").alias("moved"))
    first = base.join(moved, ["symbol", "idx"]).where(F.col("idx") < 75).collect()
    bars.unpersist()
    assert first and all(r.ar_forecast == r.moved for r in first)


def test_saved_form_adjustment_is_constant_per_window(spark, data_dir):
    from ticklake.plans import forecast

    df = forecast.walk_forward_forecast_saved_form(spark, os.path.join(data_dir, "sf0.001"))
    spread = df.groupBy("symbol", "window_id").agg(
        F.countDistinct(F.round("adjusted_forecast", 6)).alias("k")).where("k > 1")
    assert spread.count() == 0


def test_full_series_gives_one_row_per_position(spark, data_dir):
    from ticklake.plans import forecast

    root = os.path.join(data_dir, "sf0.001")
    full = forecast.walk_forward_forecast_full_series(spark, root)
    lengths = forecast.series_length(spark, root)
    expected = lengths.select(F.sum(F.greatest(F.col("n_bars") - 50, F.lit(0)))).first()[0]
    assert full.count() == expected
    assert full.groupBy("symbol", "idx").count().where("count > 1").count() == 0


def test_approximate_sketches_meet_their_bounds(spark, data_dir):
    from ticklake.plans import quality

    root = os.path.join(data_dir, "sf0.01")
    trades = tables.trades(spark, root)
    exact = trades.groupBy(
        F.substring_index(F.substring_index("path", "/", -1), ".", 1).alias("trade_date")
    ).agg(F.countDistinct("trade_id").alias("exact"))
    approx = quality.approx_distinct_trade_ids_per_day(spark, root).join(exact, "trade_date").collect()
    assert approx and all(abs(r.approx_trade_ids - r.exact) <= 0.05 * r.exact and r.exact <= r.n_rows
                          for r in approx)

    q = quality.approx_price_quantiles(spark, root)
    prices = B.trade_rows(trades).groupBy("trade_date", "symbol").agg(F.sort_array(F.collect_list("price")).alias("p"))
    for r in q.join(prices, ["trade_date", "symbol"]).collect():
        assert r.p05 <= r.p50 <= r.p95
        for qv, val in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = max(1, -(-qv * r.n // 1))
            ranks = [i + 1 for i, x in enumerate(r.p) if x == val]
            assert ranks, "a quantile must be a price of the group"
            slack = max(1, 0.01 * r.n)
            assert any(abs(k - target) <= slack for k in ranks)


def test_fold_with_two_split_columns(spark):
    rnd = random.Random(13)
    values = [round(rnd.uniform(50, 60), 2) for _ in range(500)]
    rows = [(0, f"{i // 100:02d}", (i % 100) // 9, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, sec string, block int, k int, v double").repartition(4)
    got = pairwise_fold(df, ["g"], ["k"], "v", split_cols=["sec", "block"]).first().v
    assert got == pytest.approx(sequential_fold(values), rel=1e-12)


def test_wrong_bar_volumes_are_noticed(spark):
    # Made-up trades of two symbols.
    rows = [(day_path("20310203"), str(i), "AB"[i % 2], "EQ", f"09:15:{i:02d}", 10.0, 5.0) for i in range(1, 9)]
    trades = trades_df(spark, rows)
    minutes, seconds = B.minute_bars(trades), B.second_bars(trades)
    wrong = seconds.withColumn("volume", F.col("volume") + (F.col("trade_id") == "2").cast("int"))
    for minute_bars, second_bars, balanced in (
        (minutes, seconds, {"A": True, "B": True}),
        (minutes, wrong, {"A": False, "B": True}),
        (minutes.where("symbol = 'A'"), seconds, {"A": True, "B": False}),
    ):
        found = plan_bars.reconcile_volumes(trades, minute_bars, second_bars).collect()
        assert {r.symbol: r.balanced for r in found} == balanced
