"""Per-symbol price series: numbering, lags and sliding count windows.

A series is one symbol's minute bars in ``(trade_date, minute)`` order,
numbered from 0 across day and month boundaries. Everything here is a
window function partitioned by symbol, so one shuffle by symbol serves the
numbering, both lags and every later per-window computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.joins import lookup_join

SERIES_ORDER = ["trade_date", "minute"]


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy(*SERIES_ORDER)


def index_series(bars: DataFrame, limit: int | None = None) -> DataFrame:
    """Number each symbol's bars from 0 in time order.

    ``limit`` keeps only the first ``limit`` positions of each symbol; the
    filter is on the raw row number, so Spark applies it per partition
    before the shuffle (a window group limit).
    """
    rn = F.row_number().over(_by_symbol())
    numbered = bars.select("symbol", "trade_date", "minute", "price", rn.alias("__rn"))
    if limit is not None:
        numbered = numbered.where(F.col("__rn") <= limit)
    return numbered.select(
        "symbol", (F.col("__rn") - 1).cast("bigint").alias("idx"), "trade_date", "minute", "price"
    )


def lag_features(series: DataFrame, lags: int = 2) -> DataFrame:
    """Attach the previous ``lags`` prices (``lag1``, ``lag2``, ...) to each position.

    Lags cross day boundaries but never symbols; a lag before position 0 is
    null.
    """
    w = _by_symbol()
    return series.select(
        "*", *[F.lag("price", k).over(w).alias(f"lag{k}") for k in range(1, lags + 1)]
    )


def flat_stretches(series: DataFrame) -> DataFrame:
    """Runs of two or more consecutive positions at one price, across missing minutes and day ends.

    Prices are equal if they differ by less than a billionth of the larger.
    """
    order = Window.partitionBy("symbol").orderBy("idx")
    before = F.lag("price").over(order)
    moved = F.abs(F.col("price") - before) >= 1e-9 * F.greatest(F.abs("price"), F.abs(before))
    # Two prices of zero have no distance and no size.
    starts = F.when((F.col("price") == before), False).otherwise(F.coalesce(moved, F.lit(True)))
    runs = series.withColumn("starts", starts.cast("int")).withColumn(
        "run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    bar = F.struct("idx", "trade_date", "minute", "price")
    found = runs.groupBy("symbol", "run").agg(F.min(bar).alias("a"), F.max(bar).alias("b"), F.count(F.lit(1)).alias("n_bars"))
    return found.where(F.col("n_bars") > 1).select(
        "symbol", F.col("a.idx").alias("start_idx"), "n_bars", F.col("a.trade_date").alias("start_date"),
        F.col("a.minute").alias("start_minute"), F.col("b.trade_date").alias("end_date"), F.col("b.minute").alias("end_minute"),
        F.col("a.price").alias("price"),
    )


def drop_warmup(lagged: DataFrame, lags: int = 2) -> DataFrame:
    """Drop the first ``lags`` positions, which lack lags; positions keep their numbers."""
    return lagged.where(F.col("idx") >= lags)


def _floor_div(num: Column, den: int) -> Column:
    return F.floor(num / F.lit(den)).cast("bigint")


def training_window_range(idx: Column, size: int, slide: int, n_windows: int | None) -> tuple[Column, Column]:
    """First and last training window holding ``idx``: ``i*slide <= idx < i*slide + size``."""
    lo = F.greatest(F.lit(0).cast("bigint"), _floor_div(idx - size, slide) + 1)
    hi = _floor_div(idx, slide)
    if n_windows is not None:
        hi = F.least(hi, F.lit(n_windows - 1).cast("bigint"))
    return lo, hi


def horizon_window(idx: Column, size: int, slide: int, n_windows: int | None) -> Column:
    """Window whose horizon holds ``idx`` (``i*slide + size <= idx < (i+1)*slide + size``), else null."""
    wid = _floor_div(idx - size, slide)
    ok = idx >= size
    if n_windows is not None:
        ok = ok & (wid < n_windows)
    return F.when(ok, wid)


def training_windows(
    lagged: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21, lags: int = 2
) -> DataFrame:
    """One row per (symbol, window_id, idx) training membership.

    Each row with both lags joins every overlapping window containing it (one
    or two with the defaults). The membership is computed arithmetically and
    exploded, so there is no range join.
    """
    lo, hi = training_window_range(F.col("idx"), size, slide, n_windows)
    rows = drop_warmup(lagged, lags).where(lo <= hi)
    exploded = rows.select("symbol", F.explode(F.sequence(lo, hi)).alias("window_id"), "idx", "price", "lag1", "lag2")
    return exploded.withColumn("window_id", F.col("window_id").cast("int"))


def forecast_horizons(
    lagged: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21
) -> DataFrame:
    """Rows of each window's horizon: the ``slide`` positions after its training block."""
    wid = horizon_window(F.col("idx"), size, slide, n_windows)
    return lagged.where(wid.isNotNull()).select(
        "symbol", wid.cast("int").alias("window_id"), "idx", "price", "lag1"
    )


def series_length(bars: DataFrame) -> DataFrame:
    """Number of bars of each symbol's series."""
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))


def select_series(bars: DataFrame, symbols: DataFrame | None = None, month: str | None = None) -> DataFrame:
    """Bars of the chosen symbols (a one-column table) and month directory."""
    out = bars
    if month is not None:
        out = out.where(F.col("month") == month)
    if symbols is not None:
        out = lookup_join(out, symbols.select("symbol").distinct(), "symbol", "left_semi")
    return out


def order_series(bars: DataFrame) -> DataFrame:
    """Bar prices sorted by date, symbol and minute (a global range sort)."""
    return bars.select("trade_date", "symbol", "minute", "price").orderBy("trade_date", "symbol", "minute")
