"""Worked examples on small made-up rows, one per documented rule."""

from __future__ import annotations

import pytest
from ticklake.functions.columns import marker_tail, trade_date_from_path
from ticklake.operators import bars as B
from ticklake.operators import forecast as M
from ticklake.operators import records as R
from ticklake.operators import series as S
from ticklake.operators.universe import clean_symbols, filter_universe
from ticklake.sources import scans

from .helpers import LIST_SCHEMA, RECORD_SCHEMA, day_path, ticks_df, trades_df

DAY = "20150202"
PATH = day_path(DAY)
NFT = f"hdfs://store.test/data/index/level50/{DAY}.nft"

# Made-up trades of one day: ids 99 and 100 share a second, a BE trade, a lone B2B trade.
EXAMPLE_TRADES = [
    (PATH, "99", "AAA", "EQ", "09:15:00", 10.0, 5.0),
    (PATH, "100", "AAA", "EQ", "09:15:00", 11.0, 7.0),
    (PATH, "101", "AAA", "BE", "09:15:01", 12.0, 1.0),
    (PATH, "102", "AAA", "EQ", "09:15:02", 16.0, 2.0),
    (PATH, "103", "B2B", "EQ", "09:15:00", 50.0, 3.0),
]
EXAMPLE_TICKS = [(NFT, 1, "09:15:00", 8000.0), (NFT, 2, "09:15:00", 8004.0), (NFT, 3, "09:15:00", 8010.0),
                 (NFT, 4, "09:15:01", 8020.0)]


def lists(spark, name, entries):
    return spark.createDataFrame([(name, i + 1, e) for i, e in enumerate(entries)], LIST_SCHEMA)


def test_manifest_tail_and_date(spark):
    df = spark.createDataFrame([("/d/NSE/NSE/Feb/20150202.trd",)], "line string")
    row = df.select(marker_tail("line").alias("t"), trade_date_from_path(marker_tail("line")).alias("d")).first()
    assert (row.t, row.d) == ("/Feb/20150202.trd", "20150202")


def test_symbol_cleaning(spark):
    raw = lists(spark, "broad500", ["AAA", " AAA", "", "B2B", "C D", "M&M", "\tAAA\r", "Ärger"])
    assert sorted(r.symbol for r in clean_symbols(raw, "broad500").collect()) == ["AAA", "M&M", "Ärger"]


def test_enriched_second_bars(spark):
    universe = clean_symbols(lists(spark, "u", ["AAA", " AAA", "", "B2B", "C D", "M&M"]), "u")
    bars = B.second_bars(filter_universe(trades_df(spark, EXAMPLE_TRADES), universe))
    index = B.index_per_second(ticks_df(spark, EXAMPLE_TICKS))
    got = sorted(tuple(r) for r in B.join_index(bars, index).select(
        "trade_id", "symbol", "trade_date", "trade_time", "price", "volume", "index_value").collect())
    # 99 beats 100 as text; the index level is the pairwise fold 8006, not the mean.
    assert got == [("101", "AAA", DAY, "09:15:01", 12.0, 1.0, 8020.0),
                   ("99", "AAA", DAY, "09:15:00", 10.0, 12.0, 8006.0)]


def test_numeric_id_order(spark):
    bars = B.second_bars(trades_df(spark, EXAMPLE_TRADES), id_order="numeric")
    row = bars.where("symbol = 'AAA' AND trade_time = '09:15:00'").first()
    assert (row.trade_id, row.price, row.volume) == ("100", 11.0, 12.0)


def test_minute_bars_fold(spark):
    universe = spark.createDataFrame([("AAA",), ("B2B",)], "symbol string")
    rows = filter_universe(trades_df(spark, EXAMPLE_TRADES), universe)
    got = {r.symbol: r for r in B.minute_bars(rows).collect()}
    # 10, 11, 12, 16 fold to 10.5, 11.25, 13.625; their mean would be 12.25.
    assert (got["AAA"].trade_id, got["AAA"].price, got["AAA"].volume, got["AAA"].n_trades) == ("102", 13.625, 15.0, 4)
    assert (got["B2B"].trade_id, got["B2B"].price) == ("103", 50.0)
    mean = {r.symbol: r.price for r in B.minute_bars(rows, average="mean").collect()}
    assert mean["AAA"] == 12.25


def test_repeated_trade_rows_count_each_time(spark):
    dup = EXAMPLE_TRADES + [EXAMPLE_TRADES[1]]
    got = {r.symbol: r for r in B.minute_bars(trades_df(spark, dup)).collect()}
    # Order 10, 11, 11, 12, 16: 10.5, 10.75, 11.375, 13.6875.
    assert (got["AAA"].price, got["AAA"].volume, got["AAA"].n_trades) == (13.6875, 22.0, 5)


def test_grouped_records(spark):
    # Made-up grouped-record lines, including a truncated one.
    lines = ["(AAA,List(x, y))", "(AAA,List(a,b,,))", "(BBB,List())", "(CCC,List(z))", "(DDD,List(,,))",
             "(AAA,List(q, r"]
    df = spark.createDataFrame([("s", "p", i, line) for i, line in enumerate(lines)], RECORD_SCHEMA)
    parsed = scans.read_grouped_records(df)
    assert scans.grouped_record_rejects(df).count() == 1
    companies = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",)], "symbol string")
    got = sorted((r.line_no, r.pos, r.record) for r in R.explode_records(filter_universe(parsed, companies)).collect())
    assert got == [(0, 0, "x"), (0, 1, " y"), (1, 0, "a"), (1, 1, "b"), (2, 0, "")]
    trimmed = sorted(r.record for r in R.explode_records(filter_universe(parsed, companies), trim=True).collect())
    assert trimmed == ["", "a", "b", "x", "y"]
    everything = R.explode_records(parsed)
    assert everything.where("symbol = 'DDD'").count() == 0


def series_bars(spark, prices, symbol="S", days=1):
    """Made-up bars: one symbol, consecutive minutes, spread over ``days`` days."""
    per_day = -(-len(prices) // days)
    rows = []
    for i, p in enumerate(prices):
        d, m = divmod(i, per_day)
        rows.append((symbol, f"2031020{d + 1}", f"{9 + m // 60:02d}:{m % 60:02d}", float(p)))
    return spark.createDataFrame(rows, "symbol string, trade_date string, minute string, price double")


def test_model_example(spark):
    bars = series_bars(spark, [1, 2, 3, 5, 8, 13, 21])
    rows = M.walk_forward_rows(bars, size=5, slide=2, n_windows=1)
    train = rows.where("is_train").orderBy("idx").collect()
    w = train[0]
    assert [w.sy1, w.sy2, w.s12, w.s11, w.s22] == [61, 37, 23, 38, 14]
    assert w.phi1 == pytest.approx(1.608607, abs=1e-6) and w.phi2 == pytest.approx(0.005525, abs=1e-6)
    assert [r.residual for r in train] == pytest.approx([-0.222739, 0.163129, -0.059610], abs=1e-6)
    assert (w.slope, w.intercept) == (pytest.approx(4.083028, abs=1e-6), pytest.approx(5.495594, abs=1e-6))
    fc = M.walk_forward_forecast(bars, size=5, slide=2, n_windows=1).orderBy("idx").collect()
    assert [(r.idx, r.actual) for r in fc] == [(5, 13.0), (6, 21.0)]
    assert [r.ar_forecast for r in fc] == pytest.approx([20.956092, 33.781943], abs=1e-6)
    assert [r.adjusted_forecast for r in fc] == pytest.approx([36.416590, 62.068291], abs=1e-6)
    assert [r.implied_residual for r in fc] == pytest.approx([3.786527, 6.927787], abs=1e-6)


def test_ols_causal_recovers_recurrence(spark):
    bars = series_bars(spark, [1, 2, 3, 5, 8, 13, 21])
    fc = M.walk_forward_forecast(bars, size=5, slide=2, n_windows=1, estimator="ols",
                                 alignment="causal").orderBy("idx").collect()
    assert [r.ar_forecast for r in fc] == pytest.approx([13.0, 21.0], abs=1e-9)
    assert all(r.implied_residual is None and r.adjusted_forecast is None for r in fc)


def test_constant_and_zero_prices(spark):
    const = M.walk_forward_rows(series_bars(spark, [7.5] * 80), n_windows=None).where("is_train").first()
    assert (const.phi1, const.phi2, const.slope, const.intercept) == (1.0, 0.0, None, None)
    zero = M.walk_forward_rows(series_bars(spark, [0.0] * 80), n_windows=None).where("is_train").first()
    assert (zero.phi1, zero.phi2) == (None, None)
    fc = M.walk_forward_forecast(series_bars(spark, [0.0] * 80), n_windows=None).collect()
    assert fc and all(r.ar_forecast is None for r in fc)


@pytest.mark.parametrize("n_bars, rows", [(50, 0), (51, 1), (551, 501), (575, 525), (600, 525)])
def test_forecast_row_counts(spark, n_bars, rows):
    bars = series_bars(spark, [100 + (i % 7) for i in range(n_bars)], days=3)
    assert M.walk_forward_forecast(bars).count() == rows


def test_series_crosses_days(spark):
    bars = series_bars(spark, [1, 2, 3, 4, 5, 6], days=2)
    lagged = S.lag_features(S.index_series(bars)).orderBy("idx").collect()
    assert [r.idx for r in lagged] == list(range(6))
    assert (lagged[3].trade_date, lagged[3].lag1, lagged[3].lag2) == ("20310202", 3.0, 2.0)


def test_index_join_never_crosses_days(spark):
    other = day_path("20150203")
    trades = trades_df(spark, [(other, "1", "AAA", "EQ", "09:15:00", 10.0, 1.0)])
    index = B.index_per_second(ticks_df(spark, EXAMPLE_TICKS))
    assert B.join_index(B.second_bars(trades), index).count() == 0


def test_extra_fields_ignored_short_line_fails(spark, scratch):
    from ticklake.sources.text import read_trade_files

    path = f"{scratch}/{DAY}.trd"
    with open(path, "w") as f:
        f.write("1|AAA|EQ|09:15:00|10.5|3|extra\n")
    row = read_trade_files(spark, path).first()
    assert (row.trade_date, row.trade_id, row.price, row.volume) == (DAY, "1", 10.5, 3.0)
    bad = f"{scratch}/bad/{DAY}.trd"
    import os

    os.makedirs(os.path.dirname(bad))
    with open(bad, "w") as f:
        f.write("1|AAA|EQ|09:15:00|oops|3\n")
    with pytest.raises(Exception):
        read_trade_files(spark, bad).collect()
