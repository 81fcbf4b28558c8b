"""Small-table builders and result comparison for the tests."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TRADE_SCHEMA = (
    "path string, trade_id string, symbol string, series string, trade_time string, "
    "price double, volume double, recv_ts timestamp_ntz"
)
TICK_SCHEMA = "path string, line_no bigint, tag string, tick_time string, index_value double, recv_ts timestamp_ntz"
LIST_SCHEMA = "list_name string, line_no bigint, entry string"
MANIFEST_SCHEMA = "list_name string, line_no bigint, line string"
RECORD_SCHEMA = "source_file string, part_file string, line_no bigint, line string"

TABLES = ("trades", "index_ticks", "grouped_records", "symbol_lists", "file_manifest")


def day_path(date: str, month: str = "Feb") -> str:
    """A made-up day-file path in the layout the jobs expect."""
    return f"hdfs://store.test/data/NSE/NSE/{month}/{date}.trd"


def trades_df(spark: SparkSession, rows) -> DataFrame:
    """Trades from ``(path, trade_id, symbol, series, trade_time, price, volume)`` tuples."""
    ts = datetime(2031, 2, 2, 10, 0, 0)
    return spark.createDataFrame([tuple(r) + (ts,) for r in rows], TRADE_SCHEMA)


def ticks_df(spark: SparkSession, rows) -> DataFrame:
    """Index ticks from ``(path, line_no, tick_time, index_value)`` tuples."""
    ts = datetime(2031, 2, 2, 10, 0, 0)
    return spark.createDataFrame([(p, n, "L50", t, v, ts) for p, n, t, v in rows], TICK_SCHEMA)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles within ``rtol`` (nulls equal nulls)."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if len(got) == 0:
        return
    got, exp = _norm(got), _norm(exp)
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(exp[c])]
    others = [c for c in got.columns if c not in floats]

    def ordered(df: pd.DataFrame) -> pd.DataFrame:
        key = df[others].astype(str) if others else pd.DataFrame(index=df.index)
        for c in floats:
            key[c] = pd.to_numeric(df[c]).round(6).astype(str)
        return df.assign(_k=key.agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)

    g, e = ordered(got), ordered(exp)
    for c in others:
        a, b = g[c].astype(str).to_numpy(), e[c].astype(str).to_numpy()
        assert (a == b).all(), f"{c}: {a[a != b][:3]} vs {b[a != b][:3]}"
    for c in floats:
        a = pd.to_numeric(g[c]).to_numpy(dtype=float)
        b = pd.to_numeric(e[c]).to_numpy(dtype=float)
        ok = np.isclose(a, b, rtol=rtol, atol=rtol, equal_nan=True)
        assert ok.all(), f"{c}: {a[~ok][:3]} vs {b[~ok][:3]}"


def sequential_fold(values) -> float:
    """The one-pass pairwise fold, as a plain loop."""
    acc = None
    for v in values:
        acc = v if acc is None else (acc + v) / 2
    return acc
