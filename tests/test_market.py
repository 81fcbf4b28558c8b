"""Market activity on small made-up tables, against plain loops and exact results."""

from __future__ import annotations

import os
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.operators import activity as A
from ticklake.operators import asof
from ticklake.operators import forecast as M
from ticklake.operators import levels as L
from ticklake.operators import series as S
from ticklake.plans import market
from ticklake.sources import tables

from .helpers import day_path, trades_df

CLEAN = "trade_date string, trade_id string, symbol string, series string, trade_time string, price double, volume double"


def clock(second: int) -> str:
    return f"{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}"


def test_latest_event_matches_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), clock(draw.randrange(33000, 34500)), i) for i in range(300)]
    events = [(draw.choice("abc"), clock(draw.randrange(33000, 34500)), draw.randrange(50)) for _ in range(25)]
    got = asof.latest_before(spark.createDataFrame(rows, "k string, t string, i int"),
                             spark.createDataFrame(events, "k string, t string, v int"), ["k"], "t", ["v"])
    want = {i: max(((t, v) for k, t, v in events if k == key and t <= time), default=None) for key, time, i in rows}
    assert {r["i"]: r["latest"] and tuple(r["latest"]) for r in got.collect()} == want


def test_later_ticks_change_no_earlier_bar(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bars, index = market.listed_second_bars(spark, root)
    whole = {tuple(r)[:3]: r for r in A.latest_index(bars, index).collect()}
    morning = A.latest_index(bars, index.where("tick_time < '12:00:00'")).where("trade_time < '12:00:00'").collect()
    assert morning and all(whole[tuple(r)[:3]] == r for r in morning)


def test_spells_part_after_more_than_the_pause(spark):
    times = [33300, 33600, 33600, 33901, 40000, 40300]
    rows = [(day_path("20310203"), str(i), "AAA", "EQ", clock(t), 1.0, 2.0) for i, t in enumerate(times)]
    rows += [(day_path("20310204"), "1", "AAA", "EQ", clock(33901), 1.0, 1.0), (day_path("20310204"), "2", "aaa", "EQ", clock(33902), 1.0, 1.0)]
    got = sorted(map(tuple, A.trading_spells(trades_df(spark, rows)).collect()))
    assert got == [
        ("20310203", "AAA", clock(33300), clock(33600), 3, 6.0), ("20310203", "AAA", clock(33901), clock(33901), 1, 2.0),
        ("20310203", "AAA", clock(40000), clock(40300), 2, 4.0), ("20310204", "AAA", clock(33901), clock(33901), 1, 1.0),
        ("20310204", "aaa", clock(33902), clock(33902), 1, 1.0),
    ]


@pytest.mark.parametrize("parts", [2, 5])
def test_spells_of_parts_join_to_those_of_all_trades(spark, data_dir, parts):
    trades = tables.trades(spark, os.path.join(data_dir, "sf0.001"))
    split = [A.trading_spells(trades.where(F.pmod(F.xxhash64("trade_id", "recv_ts"), F.lit(parts)) == i)) for i in range(parts)]
    found = split[0]
    for other in split[1:]:
        found = found.unionByName(other)
    assert sorted(map(tuple, A.joined_spells(found).collect())) == sorted(map(tuple, A.trading_spells(trades).collect()))


def test_reactions_cross_buckets_once(spark):
    index = spark.createDataFrame(
        [("d", clock(36000), 100.0), ("d", clock(36050), 100.5), ("d", clock(36089), 101.0), ("d", clock(36150), 101.2)],
        "trade_date string, tick_time string, index_value double")
    jumps = A.index_jumps(index)
    # Only 36089 has moved 1% from the latest level that is a minute older; that of 36150 is 0.2% away.
    assert [r["jump_time"] for r in jumps.collect()] == [clock(36089)]
    trades = [("d", str(i), s, "EQ", clock(t), p, 1.0) for i, (s, t, p) in enumerate([
        ("A", 35000, 10.0), ("A", 36089, 20.0), ("A", 36090, 21.0), ("A", 36119, 22.0), ("A", 36120, 23.0), ("B", 36100, 5.0), ("C", 36000, 1.0)])]
    got = sorted(map(tuple, A.jump_reactions(spark.createDataFrame(trades, CLEAN), jumps).collect()))
    assert got == [("d", clock(36089), "A", 1.0, 2, 2.0, 20.0, 22.0, 10.0), ("d", clock(36089), "B", 1.0, 1, 1.0, None, 5.0, None)]


def test_reactions_start_from_trades_consolidated_once(spark, data_dir):
    found = market.index_jump_reactions(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in found.inputFiles() if "/trades.parquet" in f]


def test_planted_outliers_are_found_in_a_busy_symbol(spark):
    draw = random.Random(3)
    rows = [["d", str(i), "BUSY", "EQ", clock(33300 + i // 4), 100.0 + draw.choice([0, 0.05, 0.1]), 1.0] for i in range(4000)]
    for i in (500, 2001, 3999):
        rows[i][5] = 120.0
    # Exactly half a percent above the median of 100 is no outlier.
    rows += [["d", str(i), "EDGE", "EQ", clock(33300 + i), 100.5 if i == 9 else 100.0, 1.0] for i in range(10)]
    got = A.suspicious_prices(spark.createDataFrame([tuple(r) for r in rows], CLEAN)).collect()
    assert {r["trade_id"] for r in got} == {"500", "2001", "3999"}
    assert {r["n_earlier"] for r in got} == {sum(1 for i in range(4000) if 1 <= at // 4 - i // 4 <= 300) for at in (500, 2001, 3999)}


def test_medians_of_many_different_prices_match_a_plain_loop(spark):
    draw = np.random.default_rng(5)
    # A busy stretch that passes a full hour, with more different prices than repeated ones.
    at = np.sort(draw.integers(35700, 36900, 60000))
    price = np.round(100 + draw.normal(0, 0.2, len(at)), 6)
    rows = [("d", str(i), "BUSY", "EQ", clock(int(t)), float(p), 1.0) for i, (t, p) in enumerate(zip(at, price))]
    got = {int(r["trade_id"]): (r["n_earlier"], r["median_price"]) for r in A.suspicious_prices(spark.createDataFrame(rows, CLEAN)).collect()}
    wanted = {}
    for second in np.unique(at):
        earlier = price[np.searchsorted(at, second - 300):np.searchsorted(at, second)]
        if len(earlier) >= 3:
            middle = float(np.median(earlier))
            wanted |= {int(i): (len(earlier), middle) for i in np.flatnonzero(at == second) if abs(price[i] - middle) > 0.005 * middle}
    assert len(wanted) > 100 and got == wanted


def test_error_term_of_a_long_series(spark):
    noise = np.random.default_rng(6).normal(0, 1, 60001)
    rows = [("LONG", f"{i // 400:08d}", f"{i % 400:04d}", float(p)) for i, p in enumerate(1000 + np.cumsum(noise[1:] + 0.6 * noise[:-1]))]
    series = S.index_series(spark.createDataFrame(rows, "symbol string, trade_date string, minute string, price double"))
    assert M.error_term_forecast(series).head()["theta"] == pytest.approx(0.6, abs=0.02)


def test_error_term_is_recovered_and_matches_a_plain_loop(spark):
    noise = np.random.default_rng(4).normal(0, 1, (2, 4001))
    prices = {"UP": 1000 + np.cumsum(noise[0][1:] + 0.6 * noise[0][:-1]), "DOWN": 1000 + np.cumsum(noise[1][1:] - 0.4 * noise[1][:-1]),
              "FLAT": np.full(60, 250.25), "SHORT": np.full(49, 1.0)}
    rows = [(s, f"2031{i // 400:04d}", f"{i % 400:04d}", float(p)) for s, y in prices.items() for i, p in enumerate(y)]
    series = S.index_series(spark.createDataFrame(rows, "symbol string, trade_date string, minute string, price double"))
    got = {r["symbol"]: r for r in M.error_term_forecast(series).collect()}
    assert set(got) == {"UP", "DOWN", "FLAT"}
    assert got["UP"]["theta"] == pytest.approx(0.6, abs=0.05) and got["DOWN"]["theta"] == pytest.approx(-0.4, abs=0.05)
    for symbol, r in got.items():
        y = prices[symbol]
        u = y[2:] - r["phi1"] * y[1:-1] - r["phi2"] * y[:-2]

        def errors(theta: float) -> tuple[float, float]:
            total = e = 0.0
            for x in u:
                e = x - theta * e
                total += e * e
            return total, e

        rss, last = errors(r["theta"])
        assert (r["n"], r["rss"], r["rss_without"]) == (len(y) - 2, pytest.approx(rss), pytest.approx(float(u @ u)))
        assert r["rss"] <= r["rss_without"] and all(rss <= errors(r["theta"] + d)[0] + 1e-9 for d in (-0.002, 0.002))
        assert r["next_price"] == pytest.approx(r["phi1"] * y[-1] + r["phi2"] * y[-2] + r["theta"] * last)


def test_ranges_leave_out_the_outer_tenths(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bars = market.stored_bars(spark, root)
    past = M.walk_forward_forecast(bars, n_windows=None, alignment="causal").where("ar_forecast <> 0").collect()
    errors: dict = {}
    for r in past:
        errors.setdefault((r["symbol"], r["idx"] - 25 * r["window_id"] - 49), []).append(r["actual"] / r["ar_forecast"] - 1)
    got = M.forecast_ranges(bars).collect()
    assert got
    for r in got:
        own = sorted(errors[r["symbol"], r["step"]])
        low = next(e for i, e in enumerate(own, 1) if i >= len(own) / 10)
        high = next(e for i, e in enumerate(own, 1) if i >= 9 * len(own) / 10)
        assert r["n"] == len(own) >= 10
        assert (r["low_price"], r["high_price"]) == (pytest.approx(r["ar_forecast"] * (1 + low)), pytest.approx(r["ar_forecast"] * (1 + high)))


def test_merged_summaries_stay_within_their_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = A.trade_rows(tables.trades(spark, root)).select("trade_date", "symbol", "trade_id", "price").toPandas()
    days = sorted({r[0] for r in L.daily_levels(tables.trades(spark, root)).select("trade_date").distinct().collect()})
    got = market.rolling_week_price_levels(spark, root).toPandas()
    seen = set()
    for r in got.itertuples():
        at = days.index(r.trade_date)
        own = rows[rows.trade_date.isin(days[max(0, at - 4) : at + 1]) & (rows.symbol == r.symbol)]
        exact = own[["trade_date", "trade_id"]].drop_duplicates()
        assert r.n_rows == len(own) and abs(r.approx_trades - len(exact)) <= 0.05 * len(exact)
        prices = np.sort(own.price.to_numpy())
        for q, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            first, last = np.searchsorted(prices, price, "left") + 1, np.searchsorted(prices, price, "right")
            rank, margin = int(np.ceil(q * len(prices))), max(1, 0.01 * len(prices))
            assert last >= first and first - margin <= rank <= last + margin
        seen.add((r.trade_date, r.symbol))
    assert len(seen) == len(got) and {d for d, _ in seen} == set(days)


def test_any_span_is_answered_from_stored_summaries(spark, scratch):
    row = lambda day, i, price: (day_path(day), str(i), "AAA", "EQ", "09:15:00", price, 1.0)
    days = ["20310203", "20310204", "20310205"]
    rows = [row(day, i, float(i + 100 * d)) for d, day in enumerate(days) for i in range(1, 11)]
    spark.createDataFrame([(*r, datetime(2031, 2, 3)) for r in rows], trades_df(spark, []).schema).write.parquet(f"{scratch}/in/trades.parquet")
    market.store_daily_levels(spark, f"{scratch}/in", f"{scratch}/levels")
    assert [tuple(r) for r in market.price_levels(spark, f"{scratch}/levels", days[1], days[2]).collect()] == [("AAA", 20, 20, 101.0, 110.0, 209.0)]
