"""Every job with a SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from ticklake.plans import bars, forecast, ingest, market, prices, quality, records, universe

from .helpers import assert_same_rows, duck

# Model outputs subtract products near 1e15 and are compared more loosely.
MODEL_RTOL = 1e-6

CASES = {
    "distinct_symbols": (universe.distinct_symbols, universe.DISTINCT_SYMBOLS_SQL),
    "clean_symbols": (universe.clean_symbols, universe.CLEAN_SYMBOLS_SQL),
    "filter_universe": (universe.filter_universe, universe.FILTER_UNIVERSE_SQL),
    "universe_coverage": (universe.universe_coverage, universe.UNIVERSE_COVERAGE_SQL),
    "second_bars": (bars.second_bars, bars.SECOND_BARS_SQL),
    "second_bars_numeric_order": (bars.second_bars_numeric_order, bars.SECOND_BARS_NUMERIC_ORDER_SQL),
    "minute_bars": (bars.minute_bars, bars.MINUTE_BARS_SQL),
    "minute_bars_mean": (bars.minute_bars_mean, bars.MINUTE_BARS_MEAN_SQL),
    "latest_bar": (bars.latest_bar, bars.LATEST_BAR_SQL),
    "minute_close": (bars.minute_close, bars.MINUTE_CLOSE_SQL),
    "index_per_second": (bars.index_per_second, bars.INDEX_PER_SECOND_SQL),
    "index_per_second_mean": (bars.index_per_second_mean, bars.INDEX_PER_SECOND_MEAN_SQL),
    "join_index": (bars.join_index, bars.JOIN_INDEX_SQL),
    "build_minute_bars": (bars.build_minute_bars, bars.BUILD_MINUTE_BARS_SQL),
    "minute_bars_clean_universe": (bars.minute_bars_clean_universe, bars.MINUTE_BARS_CLEAN_UNIVERSE_SQL),
    "build_second_bars_with_index": (bars.build_second_bars_with_index, bars.BUILD_SECOND_BARS_WITH_INDEX_SQL),
    "unmatched_second_bars": (bars.unmatched_second_bars, bars.UNMATCHED_SECOND_BARS_SQL),
    "volume_reconciliation": (bars.volume_reconciliation, bars.VOLUME_RECONCILIATION_SQL),
    "read_manifest": (ingest.read_manifest, ingest.READ_MANIFEST_SQL),
    "manifest_rejects": (ingest.manifest_rejects, ingest.MANIFEST_REJECTS_SQL),
    "unparsed_grouped_records": (records.unparsed_grouped_records, records.UNPARSED_GROUPED_RECORDS_SQL),
    "read_trades": (ingest.read_trades, ingest.READ_TRADES_SQL),
    "read_tagged_trades": (ingest.read_tagged_trades, ingest.READ_TAGGED_TRADES_SQL),
    "read_index_ticks": (ingest.read_index_ticks, ingest.READ_INDEX_TICKS_SQL),
    "read_symbols": (ingest.read_symbols, ingest.READ_SYMBOLS_SQL),
    "read_grouped_records": (ingest.read_grouped_records, records.READ_GROUPED_RECORDS_SQL),
    "read_minute_bars": (ingest.read_minute_bars, ingest.READ_MINUTE_BARS_SQL),
    "trade_date_from_path": (ingest.trade_date_from_path, ingest.TRADE_DATE_FROM_PATH_SQL),
    "tag_trade_lines": (ingest.tag_trade_lines, ingest.TAG_TRADE_LINES_SQL),
    "minute_bucket": (ingest.minute_bucket, ingest.MINUTE_BUCKET_SQL),
    "tag_trade_days": (ingest.tag_trade_days, ingest.TAG_TRADE_DAYS_SQL),
    "explode_records": (records.explode_records, records.EXPLODE_RECORDS_SQL),
    "split_records_by_company": (records.split_records_by_company, records.SPLIT_RECORDS_BY_COMPANY_SQL),
    "split_records_trimmed": (records.split_records_trimmed, records.SPLIT_RECORDS_TRIMMED_SQL),
    "company_record_counts": (records.company_record_counts, records.COMPANY_RECORD_COUNTS_SQL),
    "validate_trades": (quality.validate_trades, quality.VALIDATE_TRADES_SQL),
    "validate_index_ticks": (quality.validate_index_ticks, quality.VALIDATE_INDEX_TICKS_SQL),
    "duplicate_trade_lines": (quality.duplicate_trade_lines, quality.DUPLICATE_TRADE_LINES_SQL),
    "arrival_lag_profile": (quality.arrival_lag_profile, quality.ARRIVAL_LAG_PROFILE_SQL),
    "index_series": (forecast.index_series, forecast.INDEX_SERIES_SQL),
    "lag_features": (forecast.lag_features, forecast.LAG_FEATURES_SQL),
    "drop_warmup": (forecast.drop_warmup, forecast.DROP_WARMUP_SQL),
    "training_windows": (forecast.training_windows, forecast.TRAINING_WINDOWS_SQL),
    "forecast_horizons": (forecast.forecast_horizons, forecast.FORECAST_HORIZONS_SQL),
    "series_length": (forecast.series_length, forecast.SERIES_LENGTH_SQL),
    "select_series": (forecast.select_series, forecast.SELECT_SERIES_SQL),
    "order_series": (forecast.order_series, forecast.ORDER_SERIES_SQL),
    "lag_moments": (forecast.lag_moments, forecast.LAG_MOMENTS_SQL),
    "fit_ar2": (forecast.fit_ar2, forecast.FIT_AR2_SQL),
    "fit_ar2_ols": (forecast.fit_ar2_ols, forecast.FIT_AR2_OLS_SQL),
    "ar_residuals": (forecast.ar_residuals, forecast.AR_RESIDUALS_SQL),
    "residual_moments": (forecast.residual_moments, forecast.RESIDUAL_MOMENTS_SQL),
    "fit_residual_regression": (forecast.fit_residual_regression, forecast.FIT_RESIDUAL_REGRESSION_SQL),
    "horizon_seed": (forecast.horizon_seed, forecast.HORIZON_SEED_SQL),
    "project_ar2": (forecast.project_ar2, forecast.PROJECT_AR2_SQL),
    "project_ar2_causal": (forecast.project_ar2_causal, forecast.PROJECT_AR2_CAUSAL_SQL),
    "adjust_forecast": (forecast.adjust_forecast, forecast.ADJUST_FORECAST_SQL),
    "window_models": (forecast.window_models, forecast.WINDOW_MODELS_SQL),
    "join_actuals": (forecast.join_actuals, forecast.JOIN_ACTUALS_SQL),
    "walk_forward_forecast": (forecast.walk_forward_forecast, forecast.WALK_FORWARD_FORECAST_SQL),
    "walk_forward_forecast_ols": (forecast.walk_forward_forecast_ols, forecast.WALK_FORWARD_FORECAST_OLS_SQL),
    "walk_forward_forecast_causal": (
        forecast.walk_forward_forecast_causal, forecast.WALK_FORWARD_FORECAST_CAUSAL_SQL),
    "walk_forward_forecast_saved_form": (
        forecast.walk_forward_forecast_saved_form, forecast.WALK_FORWARD_FORECAST_SAVED_FORM_SQL),
    "walk_forward_forecast_full_series": (
        forecast.walk_forward_forecast_full_series, forecast.WALK_FORWARD_FORECAST_FULL_SERIES_SQL),
    "walk_forward_forecast_from_closes": (
        forecast.walk_forward_forecast_from_closes, forecast.WALK_FORWARD_FORECAST_FROM_CLOSES_SQL),
    "walk_forward_forecast_one_month": (
        forecast.walk_forward_forecast_one_month, forecast.WALK_FORWARD_FORECAST_ONE_MONTH_SQL),
    "forecast_error_by_symbol": (forecast.forecast_error_by_symbol, forecast.FORECAST_ERROR_BY_SYMBOL_SQL),
    "forecast_skill_by_step": (forecast.forecast_skill_by_step, forecast.FORECAST_SKILL_BY_STEP_SQL),
    "restated_minute_bars": (bars.restated_minute_bars, bars.RESTATED_MINUTE_BARS_SQL),
    "consolidate_trades": (prices.consolidate_trades, prices.CONSOLIDATE_TRADES_SQL),
    "daily_price_summary": (prices.daily_price_summary, prices.DAILY_PRICE_SUMMARY_SQL),
    "symbol_index_beta": (prices.symbol_index_beta, prices.SYMBOL_INDEX_BETA_SQL),
    "second_bars_with_latest_index": (market.second_bars_with_latest_index, market.SECOND_BARS_WITH_LATEST_INDEX_SQL),
    "trading_spells": (market.trading_spells, market.TRADING_SPELLS_SQL),
    "index_jump_reactions": (market.index_jump_reactions, market.INDEX_JUMP_REACTIONS_SQL),
    "suspicious_prices": (market.suspicious_prices, market.SUSPICIOUS_PRICES_SQL),
    "flat_price_stretches": (market.flat_price_stretches, market.FLAT_PRICE_STRETCHES_SQL),
    "market_breadth": (market.market_breadth, market.MARKET_BREADTH_SQL),
    "symbols_moving_together": (market.symbols_moving_together, market.SYMBOLS_MOVING_TOGETHER_SQL),
    "order_forecasts": (forecast.order_forecasts, forecast.WALK_FORWARD_FORECAST_SQL),
    "concat_forecasts": (forecast.concat_forecasts, forecast.WALK_FORWARD_FORECAST_SQL),
}

MODEL_CASES = {n for n in CASES if "forecast" in n or "fit" in n or n in (
    "lag_moments", "ar_residuals", "residual_moments", "project_ar2", "project_ar2_causal", "window_models",
    "join_actuals", "adjust_forecast")}

# The jobs most worth checking on larger and dirtier tables too.
CORE = ["minute_bars", "build_second_bars_with_index", "split_records_by_company", "walk_forward_forecast",
        "tag_trade_days", "volume_reconciliation", "restated_minute_bars", "daily_price_summary", "symbol_index_beta",
        "consolidate_trades", "forecast_skill_by_step", "second_bars_with_latest_index", "trading_spells",
        "index_jump_reactions", "suspicious_prices", "flat_price_stretches", "market_breadth", "symbols_moving_together"]


def _check(spark, root, name):
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    exp = duck(root).sql(sql).df()
    assert_same_rows(got, exp, MODEL_RTOL if name in MODEL_CASES else 1e-9)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_smallest(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_larger(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.01"), name)


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_dirty(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no dirty copy of the tables beside the test data")
    _check(spark, root, name)


def test_order_is_part_of_the_result(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = forecast.order_forecasts(spark, root).select("symbol", "idx").collect()
    keys = [(r.symbol.encode(), r.idx) for r in rows]
    assert keys == sorted(keys)
    series = forecast.order_series(spark, root).select("trade_date", "symbol", "minute").collect()
    skeys = [(r.trade_date.encode(), r.symbol.encode(), r.minute.encode()) for r in series]
    assert skeys == sorted(skeys)
