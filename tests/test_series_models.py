"""The choice of lag counts and the forecast beyond the data, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ticklake.operators import forecast as M
from ticklake.operators import series as S
from ticklake.plans import bars as plans


def _bars(spark, prices):
    rows = [(s, f"203102{3 + i // 60:02d}", f"09:{i % 60:02d}", float(p))
            for s, values in prices.items() for i, p in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trade_date string, minute string, price double")


@pytest.fixture(scope="module")
def prices():
    steps = np.random.default_rng(5).normal(0, 1, (2, 130)).round(2)
    return {"WALK": 900 + steps[0].cumsum(), "SHORT": 500 + steps[1][:52], "FLAT": [250.25] * 60, "NOISE": 70 + steps[1]}


def test_lag_counts_match_least_squares(spark, prices):
    got = M.choose_lag_count(S.index_series(_bars(spark, prices))).toPandas()
    assert set(got.symbol) == {"WALK", "FLAT", "NOISE"}
    for symbol, rows in got.groupby("symbol"):
        y = np.asarray(prices[symbol])
        want = []
        for k in range(1, 6):
            past = np.column_stack([y[5 - j : len(y) - j] for j in range(1, k + 1)])
            want.append(np.sum((y[5:] - past @ np.linalg.lstsq(past, y[5:], rcond=None)[0]) ** 2))
        rows = rows.sort_values("lags")
        assert np.allclose(rows.rss, want, rtol=1e-7, atol=1e-9)
        assert (rows.n == len(y) - 5).all() and rows.chosen.sum() == 1
        if symbol == "FLAT":
            assert (rows.rss == 0).all() and rows.aic.isna().all() and rows.chosen.iloc[0]
        else:
            assert rows.chosen.to_numpy()[np.argmin(len(y[5:]) * np.log(np.array(want) / len(y[5:])) + 2 * rows.lags)]


def test_next_minutes_follow_the_last_window(spark, prices):
    got = M.forecast_next(M.next_rows(_bars(spark, prices | {"FEW": [1.0] * 49}))).toPandas()
    assert set(got.symbol) == {"WALK", "SHORT", "FLAT", "NOISE"}
    for symbol, rows in got.groupby("symbol"):
        y = np.asarray(prices[symbol])
        at = np.arange(max(2, len(y) - 50), len(y))
        p, a, b = y[at], y[at - 1], y[at - 2]
        phi2 = ((p @ b) * (a @ a) - (p @ a) * (a @ b)) / ((a @ b) ** 2 + b @ b)
        phi1 = (p @ a + phi2 * (a @ b)) / (a @ a)
        f = [y[-2], y[-1]]
        for _ in range(25):
            f.append(phi1 * f[-1] + phi2 * f[-2])
        rows = rows.sort_values("step")
        assert rows.step.tolist() == list(range(1, 26)) and rows.idx.tolist() == list(range(len(y), len(y) + 25))
        assert np.allclose(rows.ar_forecast, f[2:], rtol=1e-9)
        assert set(rows.last_minute) == {f"09:{(len(y) - 1) % 60:02d}"}


def test_appended_blocks_keep_repeated_rows_and_match_by_name(spark):
    first = spark.createDataFrame([("A", 0, 1.0), ("A", 0, 1.0)], "symbol string, idx long, ar_forecast double")
    second = spark.createDataFrame([(2.0, "B", 7), (1.0, "A", 0)], "ar_forecast double, symbol string, idx long")
    got = M.concat_forecasts(first, second, first.limit(1))
    assert got.columns == first.columns
    assert sorted(map(tuple, got.collect())) == [("A", 0, 1.0)] * 4 + [("B", 7, 2.0)]


def test_forecasts_from_the_first_minutes_equal_those_from_all(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    bars = plans.build_minute_bars(spark, root)
    few = plans.build_minute_bars(spark, root, 100)
    assert few.groupBy("symbol").count().agg({"count": "max"}).first()[0] == 100
    want, got = (sorted(map(tuple, M.walk_forward_forecast(b, n_windows=2).collect())) for b in (bars, few))
    assert want == got and want
