"""Plan checks: no Python evaluation, no cartesian products, pruned scans, one scan per input."""

from __future__ import annotations

import os
import re

import pytest

from ticklake.plans import bars, forecast, records

from .test_sql_statements import CASES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in CASES if n != "read_minute_bars"))
def test_no_python_or_cartesian(spark, data_dir, name):
    job, _ = CASES[name]
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def _scans(text: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", text))


def test_forecast_scans_trades_once_and_prunes_columns(spark, data_dir):
    text = plan_text(forecast.walk_forward_forecast(spark, os.path.join(data_dir, "sf0.001")))
    assert _scans(text, "trades") == 1
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line and "trades.parquet" in line)
    assert "recv_ts" not in scan and "series" not in scan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(volume)" in scan
    # No join after the bars: every per-window statistic is a window aggregate.
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_universe_filter_is_a_broadcast_semi_join(spark, data_dir):
    text = plan_text(bars.build_minute_bars(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_window_limit_applies_before_the_shuffle(spark, data_dir):
    text = plan_text(forecast.walk_forward_forecast(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_record_split_has_no_shuffle_of_records(spark, data_dir):
    text = plan_text(records.split_records_by_company(spark, os.path.join(data_dir, "sf0.001")))
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "Broadcast" not in line]
    # Only the small lookup sides (distinct tails and companies) are aggregated.
    assert all("hashpartitioning(tail" in e or "hashpartitioning(symbol" in e for e in exchanges), exchanges
