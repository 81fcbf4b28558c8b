"""Series and walk-forward forecast jobs over a folder of input tables.

The forecasting series is the index members' minute bars
(:func:`ticklake.plans.bars.build_minute_bars`), one series per symbol in
``(trade_date, minute)`` order. Defaults: training windows of 50 positions
sliding by 25, 21 windows, the ratio coefficient formula, the look-ahead
seed and a plus sign in the adjustment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import forecast as M
from ticklake.operators import series as S
from ticklake.operators.bars import minute_close as closes, trade_rows
from ticklake.operators.universe import raw_universe
from ticklake.plans.bars import BUILD_MINUTE_BARS_SQL, build_minute_bars
from ticklake.session import fresh_subdir
from ticklake.sinks.text import publish_partitioned
from ticklake.sources.text import read_minute_bar_files
from ticklake.sources import tables

SIZE, SLIDE, N_WINDOWS = 50, 25, 21


def _model_sql(final: str, estimator: str = "ratio", alignment: str = "seed", sign: int = 1,
               n_windows: int | None = N_WINDOWS, bars_sql: str = BUILD_MINUTE_BARS_SQL) -> str:
    """The walk-forward model as DuckDB CTEs, followed by ``final``.

    CTEs: ``bars``, ``series``, ``lagged``, ``train`` (training memberships),
    ``mom`` (lag moments), ``coef``, ``res`` (residuals), ``rs`` (residual
    sums), ``fit`` (coefficients and residual line), ``hz`` (horizon rows),
    ``seed``, ``proj`` (the recursive projection) and ``fc`` (forecast rows).
    """
    if estimator == "ratio":
        phi2 = "(sy2*s11 - sy1*s12) / NULLIF(s12*s12 + s22, 0)"
        phi1 = "(sy1 + phi2*s12) / NULLIF(s11, 0)"
    else:
        phi2 = "(sy2*s11 - sy1*s12) / NULLIF(s11*s22 - s12*s12, 0)"
        phi1 = "(sy1 - phi2*s12) / NULLIF(s11, 0)"
    seeds = ("sl1", "sp") if alignment == "seed" else ("sl2", "sl1")
    hi = f"least(idx // {SLIDE}, {n_windows - 1})" if n_windows is not None else f"idx // {SLIDE}"
    hmax = f"AND (idx - {SIZE}) // {SLIDE} < {n_windows}" if n_windows is not None else ""
    return f"""
WITH RECURSIVE bars AS ({bars_sql}),
series AS (SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date, minute) - 1 AS idx, price
           FROM bars),
lagged AS (SELECT *, lag(price, 1) OVER (PARTITION BY symbol ORDER BY idx) AS lag1,
                     lag(price, 2) OVER (PARTITION BY symbol ORDER BY idx) AS lag2 FROM series),
train AS (SELECT symbol, CAST(w AS INTEGER) AS window_id, idx, price, lag1, lag2 FROM (
            SELECT *, unnest(range(greatest(0, CAST(floor((idx - {SIZE}) / {SLIDE}) AS BIGINT) + 1), {hi} + 1)) AS w
            FROM lagged WHERE idx >= 2)),
mom AS (SELECT symbol, window_id, count(*) AS n, sum(price*lag1) AS sy1, sum(price*lag2) AS sy2,
               sum(lag1*lag2) AS s12, sum(lag1*lag1) AS s11, sum(lag2*lag2) AS s22 FROM train GROUP BY ALL),
c2 AS (SELECT *, {phi2} AS phi2 FROM mom),
coef AS (SELECT *, {phi1} AS phi1 FROM c2),
res AS (SELECT t.symbol, t.window_id, t.idx, t.price, c.phi1*t.lag1 + c.phi2*t.lag2 AS fitted,
               t.price - (c.phi1*t.lag1 + c.phi2*t.lag2) AS e
        FROM train t JOIN coef c USING (symbol, window_id)),
rs AS (SELECT symbol, window_id, count(*) AS n, sum(price) FILTER (WHERE e IS NOT NULL) AS sy, sum(e) AS se,
              sum(price*e) AS sye, sum(e*e) AS se2 FROM res GROUP BY ALL),
line AS (SELECT *, (sye - se*sy/n) / NULLIF(se2 - se*se/n, 0) AS slope FROM rs),
fit AS (SELECT c.symbol, c.window_id, c.n, c.phi1, c.phi2, l.slope, l.sy/l.n - l.slope*l.se/l.n AS intercept
        FROM coef c JOIN line l USING (symbol, window_id)),
hz AS (SELECT symbol, CAST((idx - {SIZE}) // {SLIDE} AS INTEGER) AS window_id, idx, price, lag1, lag2
       FROM lagged WHERE idx >= {SIZE} {hmax}),
seed AS (SELECT symbol, window_id, min(idx) AS s, count(*) AS m, arg_min(lag2, idx) AS sl2,
                arg_min(lag1, idx) AS sl1, arg_min(price, idx) AS sp FROM hz GROUP BY ALL),
proj(symbol, window_id, j, m, phi1, phi2, f1, f2) AS (
  SELECT s.symbol, s.window_id, 0, s.m, f.phi1, f.phi2, f.phi1*s.{seeds[1]} + f.phi2*s.{seeds[0]}, s.{seeds[1]}
  FROM seed s JOIN fit f USING (symbol, window_id)
  UNION ALL
  SELECT symbol, window_id, j + 1, m, phi1, phi2, phi1*f1 + phi2*f2, f1 FROM proj WHERE j + 1 < m),
fc AS (SELECT h.symbol, h.window_id, h.idx, h.price AS actual, p.f1 AS ar_forecast,
              p.f1 + {float(sign)} * f.slope * ((p.f1 - f.intercept) / NULLIF(f.slope, 0)) AS adjusted_forecast,
              (p.f1 - f.intercept) / NULLIF(f.slope, 0) AS implied_residual
       FROM hz h JOIN seed s USING (symbol, window_id) JOIN fit f USING (symbol, window_id)
       JOIN proj p ON p.symbol = h.symbol AND p.window_id = h.window_id AND p.j = h.idx - s.s)
{final}
"""


_FORECAST_ROWS = "SELECT symbol, window_id, idx, actual, ar_forecast, adjusted_forecast, implied_residual FROM fc"

# Minute closes of every traded symbol, in SQL.
_CLOSES_SQL = """
SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS trade_date, symbol,
       substr(trade_time, 1, 5) AS minute, arg_max(price, (TRY_CAST(trade_id AS BIGINT), price)) AS price
FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
"""

WALK_FORWARD_FORECAST_SQL = _model_sql(_FORECAST_ROWS)
WALK_FORWARD_FORECAST_OLS_SQL = _model_sql(_FORECAST_ROWS, estimator="ols")
WALK_FORWARD_FORECAST_CAUSAL_SQL = _model_sql(_FORECAST_ROWS, alignment="causal")
WALK_FORWARD_FORECAST_SAVED_FORM_SQL = _model_sql(_FORECAST_ROWS, sign=-1)
WALK_FORWARD_FORECAST_FULL_SERIES_SQL = _model_sql(_FORECAST_ROWS, n_windows=None)
WALK_FORWARD_FORECAST_FROM_CLOSES_SQL = _model_sql(_FORECAST_ROWS, bars_sql=_CLOSES_SQL)
WALK_FORWARD_FORECAST_ONE_MONTH_SQL = _model_sql(
    _FORECAST_ROWS, bars_sql=f"SELECT * FROM ({BUILD_MINUTE_BARS_SQL}) WHERE month = 'Feb'"
)
TRAINING_WINDOWS_SQL = _model_sql("SELECT symbol, window_id, idx, price, lag1, lag2 FROM train")
FORECAST_HORIZONS_SQL = _model_sql("SELECT symbol, window_id, idx, price, lag1 FROM hz")
LAG_MOMENTS_SQL = _model_sql("SELECT symbol, window_id, n, sy1, sy2, s12, s11, s22 FROM mom")
FIT_AR2_SQL = _model_sql("SELECT symbol, window_id, n, phi1, phi2 FROM coef")
FIT_AR2_OLS_SQL = _model_sql("SELECT symbol, window_id, n, phi1, phi2 FROM coef", estimator="ols")
AR_RESIDUALS_SQL = _model_sql("SELECT symbol, window_id, idx, price, fitted, e AS residual FROM res")
RESIDUAL_MOMENTS_SQL = _model_sql(
    "SELECT symbol, window_id, n, sy AS sum_y, se AS sum_e, sye AS sum_ye, se2 AS sum_e2 FROM rs"
)
FIT_RESIDUAL_REGRESSION_SQL = _model_sql("SELECT symbol, window_id, n, slope, intercept FROM fit")
HORIZON_SEED_SQL = _model_sql("SELECT symbol, window_id, s, sl1 AS seed_lag1, sp AS seed_price, m FROM seed")
PROJECT_AR2_SQL = _model_sql("SELECT symbol, window_id, idx, ar_forecast FROM fc")
PROJECT_AR2_CAUSAL_SQL = _model_sql("SELECT symbol, window_id, idx, ar_forecast FROM fc", alignment="causal")
ADJUST_FORECAST_SQL = _model_sql(
    "SELECT symbol, window_id, idx, ar_forecast, implied_residual, adjusted_forecast FROM fc"
)
JOIN_ACTUALS_SQL = _model_sql("SELECT symbol, window_id, idx, actual, ar_forecast FROM fc")
WINDOW_MODELS_SQL = _model_sql(
    "SELECT f.symbol, f.window_id, f.n AS n_train, f.phi1, f.phi2, f.slope, f.intercept, s.s, s.m "
    "FROM fit f JOIN seed s USING (symbol, window_id)"
)
DROP_WARMUP_SQL = _model_sql("SELECT symbol, idx, price, lag1, lag2 FROM lagged WHERE idx >= 2")

INDEX_SERIES_SQL = f"""
WITH bars AS ({BUILD_MINUTE_BARS_SQL})
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date, minute) - 1 AS idx,
       trade_date, minute, price FROM bars
"""

LAG_FEATURES_SQL = f"""
WITH s AS ({INDEX_SERIES_SQL})
SELECT symbol, idx, price, lag(price, 1) OVER (PARTITION BY symbol ORDER BY idx) AS lag1,
       lag(price, 2) OVER (PARTITION BY symbol ORDER BY idx) AS lag2 FROM s
"""

SERIES_LENGTH_SQL = f"""
WITH bars AS ({BUILD_MINUTE_BARS_SQL}) SELECT symbol, count(*) AS n_bars FROM bars GROUP BY ALL
"""

FORECAST_ERROR_BY_SYMBOL_SQL = _model_sql(
    "SELECT symbol, count(ar_forecast) AS n, avg(abs(ar_forecast - actual)) AS mae, "
    "sqrt(avg((ar_forecast - actual) * (ar_forecast - actual))) AS rmse, avg(ar_forecast - actual) AS bias "
    "FROM fc GROUP BY ALL",
    alignment="causal",
)

FORECAST_SKILL_BY_STEP_SQL = _model_sql(
    f"SELECT CAST(idx - {SLIDE} * window_id - {SIZE - 1} AS INTEGER) AS step, count(*) AS n, "
    "avg(abs(ar_forecast - actual) / abs(actual)) AS model_error, avg(abs(sl1 - actual) / abs(actual)) AS naive_error "
    "FROM fc JOIN seed USING (symbol, window_id) WHERE ar_forecast IS NOT NULL AND actual <> 0 GROUP BY 1",
    alignment="causal",
)

SELECT_SERIES_SQL = f"""
SELECT symbol, trade_date, minute, trade_id, price FROM ({BUILD_MINUTE_BARS_SQL})
WHERE month = 'Feb' AND symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'companies')
"""

ORDER_SERIES_SQL = f"""
SELECT trade_date, symbol, minute, price FROM ({BUILD_MINUTE_BARS_SQL}) ORDER BY trade_date, symbol, minute
"""


def _bars(spark: SparkSession, root: str, n_windows: int | None = None) -> DataFrame:
    """The minute bars, or only those that the first ``n_windows`` windows and their horizons use."""
    return build_minute_bars(spark, root, SIZE + SLIDE * n_windows if n_windows else None)


def stored_bars(spark: SparkSession, root: str, n_windows: int | None = None) -> DataFrame:
    """These minute bars, computed once into the shared folder for several uses."""
    folder = fresh_subdir(spark, "minute-bars")
    _bars(spark, root, n_windows).write.parquet(folder)
    return spark.read.parquet(folder)


def index_series(spark: SparkSession, root: str) -> DataFrame:
    """Each index member's minute bars numbered from 0 across days."""
    return S.index_series(_bars(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Each series position with the two previous prices."""
    return S.lag_features(S.index_series(_bars(spark, root))).select("symbol", "idx", "price", "lag1", "lag2")


def drop_warmup(spark: SparkSession, root: str) -> DataFrame:
    """Series positions that have both lags."""
    lagged = S.lag_features(S.index_series(_bars(spark, root)))
    return S.drop_warmup(lagged).select("symbol", "idx", "price", "lag1", "lag2")


def _lagged(spark: SparkSession, root: str, n_windows: int | None = N_WINDOWS) -> DataFrame:
    limit = SIZE + SLIDE * n_windows if n_windows is not None else None
    return S.lag_features(S.index_series(_bars(spark, root, n_windows), limit))


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every training-window membership of every series position."""
    return S.training_windows(_lagged(spark, root), SIZE, SLIDE, N_WINDOWS)


def forecast_horizons(spark: SparkSession, root: str) -> DataFrame:
    """The block of positions after each training window."""
    return S.forecast_horizons(_lagged(spark, root), SIZE, SLIDE, N_WINDOWS)


def series_length(spark: SparkSession, root: str) -> DataFrame:
    """Number of minute bars in each symbol's series."""
    return S.series_length(_bars(spark, root))


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the listed companies in February, as forecasting input."""
    companies = raw_universe(tables.symbol_lists(spark, root), "companies")
    return S.select_series(_bars(spark, root), companies, "Feb").select(
        "symbol", "trade_date", "minute", "trade_id", "price"
    )


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Bar prices sorted by date, symbol and minute."""
    return S.order_series(_bars(spark, root))


def lag_moments(spark: SparkSession, root: str) -> DataFrame:
    """The five lag-product sums of each training window."""
    return M.lag_moments(training_windows(spark, root))


def fit_ar2(spark: SparkSession, root: str) -> DataFrame:
    """Lag coefficients of each window by the ratio formula."""
    return M.fit_ar2(lag_moments(spark, root), "ratio")


def fit_ar2_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lag coefficients (no intercept) of each window."""
    return M.fit_ar2(lag_moments(spark, root), "ols")


def _rows(spark: SparkSession, root: str, **kw) -> DataFrame:
    return M.walk_forward_rows(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS, **kw)


def ar_residuals(spark: SparkSession, root: str) -> DataFrame:
    """In-sample fitted value and residual of every training membership."""
    return M.ar_residuals(_rows(spark, root))


def residual_moments(spark: SparkSession, root: str) -> DataFrame:
    """Count and residual sums of each training window."""
    return M.residual_moments(ar_residuals(spark, root))


def fit_residual_regression(spark: SparkSession, root: str) -> DataFrame:
    """Line of price on in-sample residual for each window."""
    return M.fit_residual_regression(residual_moments(spark, root))


def horizon_seed(spark: SparkSession, root: str) -> DataFrame:
    """First position, seed prices and length of each horizon."""
    return M.horizon_seed(forecast_horizons(spark, root))


def _projection(spark: SparkSession, root: str, alignment: str) -> DataFrame:
    return _rows(spark, root, alignment=alignment).where(~F.col("is_train"))


def project_ar2(spark: SparkSession, root: str) -> DataFrame:
    """Recursive projection of each window's model over its horizon, look-ahead seed."""
    return _projection(spark, root, "seed").select("symbol", "window_id", "idx", "ar_forecast")


def project_ar2_causal(spark: SparkSession, root: str) -> DataFrame:
    """Recursive projection seeded only from prices before the horizon."""
    return _projection(spark, root, "causal").select("symbol", "window_id", "idx", "ar_forecast")


def adjust_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Implied residual and adjusted forecast of every projected step."""
    return _projection(spark, root, "seed").select(
        "symbol", "window_id", "idx", "ar_forecast", "implied_residual", "adjusted_forecast"
    )


def window_models(spark: SparkSession, root: str) -> DataFrame:
    """Every fitted parameter of every window with a horizon."""
    return M.window_models(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS)


def walk_forward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast of every index member."""
    return M.walk_forward_forecast(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS)


def walk_forward_forecast_ols(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast with least-squares coefficients."""
    return M.walk_forward_forecast(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS, estimator="ols")


def walk_forward_forecast_causal(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast seeded only from prices before each horizon."""
    return M.walk_forward_forecast(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS, alignment="causal")


def walk_forward_forecast_saved_form(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast with the minus sign in the adjustment."""
    return M.walk_forward_forecast(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS, sign=-1)


def walk_forward_forecast_full_series(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast over every window the series allows."""
    return M.walk_forward_forecast(_bars(spark, root), SIZE, SLIDE, None)


def walk_forward_forecast_from_closes(spark: SparkSession, root: str) -> DataFrame:
    """The walk-forward forecast on minute closes of every traded symbol."""
    bars = closes(trade_rows(tables.trades(spark, root))).withColumnRenamed("close", "price")
    return M.walk_forward_forecast(bars, SIZE, SLIDE, N_WINDOWS)


def walk_forward_forecast_one_month(spark: SparkSession, root: str, month: str = "Feb") -> DataFrame:
    """The walk-forward forecast on one month of the index members' bars."""
    bars = _bars(spark, root).where(F.col("month") == month)
    return M.walk_forward_forecast(bars, SIZE, SLIDE, N_WINDOWS)


def forecast_error_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Error of the look-ahead-free forecast against the actual prices, per symbol."""
    return M.forecast_error(walk_forward_forecast_causal(spark, root))


def forecast_skill_by_step(spark: SparkSession, root: str) -> DataFrame:
    """How the forecast's accuracy fades with each minute ahead, beside that of repeating the last known price."""
    return M.forecast_skill(_bars(spark, root, N_WINDOWS), SIZE, SLIDE, N_WINDOWS)


def forecast_next_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The 25 minute bars that follow the end of each index member's series."""
    return M.forecast_next(M.next_rows(_bars(spark, root), SIZE, SLIDE))


def run_forecast_next_minutes(spark: SparkSession, root: str, out: str) -> None:
    """Write the next minutes' forecasts to ``<out>/forecasts`` and the fitted models to ``<out>/models``."""
    rows = M.next_rows(stored_bars(spark, root), SIZE, SLIDE)
    base = out.rstrip("/")
    M.forecast_next(rows).write.parquet(f"{base}/forecasts")
    models = rows.where(F.col("idx") == F.col("s"))
    models.select("symbol", "n_train", "phi1", "phi2", "slope", "intercept").write.parquet(f"{base}/models")


def choose_lag_count(spark: SparkSession, root: str) -> DataFrame:
    """How many past prices each index member's model should use."""
    return M.choose_lag_count(index_series(spark, root))


def join_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Projected values paired with the observed price at the same position."""
    bars = stored_bars(spark, root, N_WINDOWS)
    rows = M.walk_forward_rows(bars, SIZE, SLIDE, N_WINDOWS).where(~F.col("is_train"))
    projections = rows.select("symbol", "window_id", "idx", "ar_forecast")
    series = S.index_series(bars, SIZE + SLIDE * N_WINDOWS)
    return M.join_actuals(projections, series)


def order_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows ordered by symbol, then position."""
    return M.order_forecasts(walk_forward_forecast(spark, root))


def concat_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast blocks of all windows appended into one result, nothing removed.

    Each (symbol, window) block is a group of one distributed plan rather
    than a separate job, so the blocks arrive already appended; the union
    operator applies to forecasts produced by separate runs.
    """
    return M.concat_forecasts(walk_forward_forecast(spark, root))


def forecast_stored_bars(spark: SparkSession, paths: str | Sequence[str], n_windows: int | None = N_WINDOWS) -> DataFrame:
    """The walk-forward forecast from minute bars that were stored as text, without the trades.

    Of several lines for the same day, symbol and minute, the one with the
    greatest trade number counts, or the higher price if they share it. So a
    month that is stored twice changes nothing.
    """
    lines = read_minute_bar_files(spark, paths)
    last = F.max(F.struct("trade_no", "price"))["price"].alias("price")
    bars = lines.groupBy("trade_date", "symbol", "minute").agg(last)
    return M.walk_forward_forecast(bars, SIZE, SLIDE, n_windows)


def run_walk_forward_forecast(spark: SparkSession, root: str, out: str, n_windows: int | None = N_WINDOWS):
    """Write forecasts one folder per symbol ordered by position, and the model table beside them.

    The bars are computed once, into the shared folder, and serve both.
    """
    bars = stored_bars(spark, root, n_windows)
    forecasts = M.walk_forward_forecast(bars, SIZE, SLIDE, n_windows)
    report = publish_partitioned(
        forecasts, f"{out.rstrip('/')}/forecasts", ["symbol"], fmt="parquet", order_by=["idx"]
    )
    models = M.window_models(bars, SIZE, SLIDE, n_windows)
    publish_partitioned(models, f"{out.rstrip('/')}/models", ["symbol"], fmt="parquet")
    return report


def run_walk_forward_forecast_full_series(spark: SparkSession, root: str, out: str):
    """As :func:`run_walk_forward_forecast`, over every window each series allows."""
    return run_walk_forward_forecast(spark, root, out, n_windows=None)
