"""Walk-forward two-lag forecasts over sliding count windows.

For every symbol and window the model fits two lag coefficients on the
window's training rows, fits a line of the price on the in-sample residual,
projects the following block recursively and adjusts the projection with
that line. The default coefficient formula is the "ratio" form, which is
not least squares; ``estimator="ols"`` gives the least-squares fit without
intercept. The residual line uses no lagged error, so it is not a
moving-average model either.

With ``y`` the price, ``x1`` and ``x2`` its lags, and sums over the ``n``
training rows of one window::

    Sy1 = Σ y·x1   Sy2 = Σ y·x2   S12 = Σ x1·x2   S11 = Σ x1²   S22 = Σ x2²
    ratio:  phi2 = (Sy2·S11 − Sy1·S12) / (S12² + S22)       phi1 = (Sy1 + phi2·S12) / S11
    ols:    phi2 = (Sy2·S11 − Sy1·S12) / (S11·S22 − S12²)   phi1 = (Sy1 − phi2·S12) / S11
    e = y − phi1·x1 − phi2·x2
    slope = (Σ y·e − Σe·Σy/n) / (Σe² − (Σe)²/n)   intercept = Σy/n − slope·Σe/n
    f[-2], f[-1] = seeds;  f[j] = phi1·f[j−1] + phi2·f[j−2], labelled idx = s + j
    implied_residual = (f − intercept) / slope
    adjusted_forecast = f + sign·slope·implied_residual

Seeds: ``alignment="seed"`` uses the prices at s − 1 and s (the row labelled
s then already uses its own actual price); ``"causal"`` uses the prices at
s − 2 and s − 1, so no forecast sees a price at or after s. A zero divisor
gives null, which propagates.

The end-to-end plan (:func:`walk_forward_forecast`) shuffles once by symbol:
the series numbering and lags are window functions by symbol, each row is
exploded into its training and horizon windows, and every per-window sum is
a window aggregate over ``(symbol, window_id)``, which reuses the symbol
partitioning. No join, no loop on the Spark driver and no per-window job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.series import (
    drop_warmup,
    horizon_window,
    index_series,
    lag_features,
    training_window_range,
)

WINDOW_KEYS = ["symbol", "window_id"]
FORECAST_COLUMNS = [
    "symbol", "window_id", "idx", "actual", "ar_forecast", "adjusted_forecast", "implied_residual",
]


def ar2_coefficients(sy1: Column, sy2: Column, s12: Column, s11: Column, s22: Column,
                     estimator: str = "ratio") -> tuple[Column, Column]:
    """``(phi1, phi2)`` from the five lag moments."""
    num = sy2 * s11 - sy1 * s12
    if estimator == "ratio":
        phi2 = F.try_divide(num, s12 * s12 + s22)
        phi1 = F.try_divide(sy1 + phi2 * s12, s11)
    elif estimator == "ols":
        phi2 = F.try_divide(num, s11 * s22 - s12 * s12)
        phi1 = F.try_divide(sy1 - phi2 * s12, s11)
    else:
        raise ValueError("estimator is 'ratio' or 'ols'")
    return phi1, phi2


def residual_line(n: Column, sum_y: Column, sum_e: Column, sum_ye: Column, sum_e2: Column) -> tuple[Column, Column]:
    """``(slope, intercept)`` of the least-squares line of price on residual."""
    slope = F.try_divide(sum_ye - sum_e * sum_y / n, sum_e2 - sum_e * sum_e / n)
    intercept = sum_y / n - slope * sum_e / n
    return slope, intercept


def project(phi1: Column, phi2: Column, f_m2: Column, f_m1: Column, steps: Column) -> Column:
    """The first ``steps`` values of ``f[j] = phi1·f[j−1] + phi2·f[j−2]`` from two seeds, as an array."""
    seeds = F.array(f_m2.cast("double"), f_m1.cast("double"))
    values = F.aggregate(
        F.sequence(F.lit(1), steps.cast("int")), seeds,
        lambda f, _j: F.concat(f, F.array(phi1 * F.element_at(f, -1) + phi2 * F.element_at(f, -2))),
    )
    return F.slice(values, 3, steps.cast("int"))


def adjust(f: Column, slope: Column, intercept: Column, sign: int = 1) -> tuple[Column, Column]:
    """``(implied_residual, adjusted_forecast)``; a zero or null slope gives nulls."""
    implied = F.try_divide(f - intercept, slope)
    return implied, f + F.lit(float(sign)) * slope * implied


# ---------------------------------------------------------------------------
# Stage-by-stage operators (group-by form), for inspecting each step.


def lag_moments(train: DataFrame) -> DataFrame:
    """Per (symbol, window_id): row count and the five sums of lag products."""
    y, x1, x2 = F.col("price"), F.col("lag1"), F.col("lag2")
    return train.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y * x1).alias("sy1"),
        F.sum(y * x2).alias("sy2"),
        F.sum(x1 * x2).alias("s12"),
        F.sum(x1 * x1).alias("s11"),
        F.sum(x2 * x2).alias("s22"),
    )


def fit_ar2(moments: DataFrame, estimator: str = "ratio") -> DataFrame:
    """Per window: ``n, phi1, phi2`` from :func:`lag_moments` output."""
    phi1, phi2 = ar2_coefficients(*(F.col(c) for c in ("sy1", "sy2", "s12", "s11", "s22")), estimator=estimator)
    return moments.select(*WINDOW_KEYS, "n", phi1.alias("phi1"), phi2.alias("phi2"))


def ar_residuals(rows: DataFrame) -> DataFrame:
    """In-sample fitted value and residual of every training membership.

    Takes :func:`walk_forward_rows` output, where each training row already
    carries its window's coefficients, so no join is needed.
    """
    fitted = F.col("phi1") * F.col("lag1") + F.col("phi2") * F.col("lag2")
    return rows.where(F.col("is_train")).select(
        *WINDOW_KEYS, "idx", "price", fitted.alias("fitted"), (F.col("price") - fitted).alias("residual")
    )


def residual_moments(residuals: DataFrame) -> DataFrame:
    """Per window: ``n`` and the sums of price, residual, their product and squared residual."""
    y, e = F.col("price"), F.col("residual")
    return residuals.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(e.isNotNull(), y)).alias("sum_y"),
        F.sum(e).alias("sum_e"),
        F.sum(y * e).alias("sum_ye"),
        F.sum(e * e).alias("sum_e2"),
    )


def fit_residual_regression(moments: DataFrame) -> DataFrame:
    """Per window: ``n, slope, intercept`` from :func:`residual_moments` output."""
    slope, intercept = residual_line(*(F.col(c) for c in ("n", "sum_y", "sum_e", "sum_ye", "sum_e2")))
    return moments.select(*WINDOW_KEYS, "n", slope.alias("slope"), intercept.alias("intercept"))


def horizon_seed(horizons: DataFrame) -> DataFrame:
    """Per horizon: first position ``s``, the prices at ``s − 1`` and ``s``, and its length ``m``."""
    first = F.min(F.struct("idx", "lag1", "price"))
    return horizons.groupBy(*WINDOW_KEYS).agg(first.alias("__f"), F.count(F.lit(1)).alias("m")).select(
        *WINDOW_KEYS,
        F.col("__f.idx").alias("s"),
        F.col("__f.lag1").alias("seed_lag1"),
        F.col("__f.price").alias("seed_price"),
        "m",
    )


# ---------------------------------------------------------------------------
# End-to-end plan (window form).


def window_memberships(lagged: DataFrame, size: int, slide: int, n_windows: int | None,
                       lags: int = 2) -> DataFrame:
    """Explode each series row into its training windows and its horizon window.

    Adds ``window_id`` and ``is_train``; a row appears once per training
    window that holds it (rows with both lags only) and once for the horizon
    that holds it.
    """
    idx = F.col("idx")
    lo, hi = training_window_range(idx, size, slide, n_windows)
    train_ids = F.when((idx >= lags) & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    hz = horizon_window(idx, size, slide, n_windows)
    members = F.concat(
        F.transform(train_ids, lambda w: F.struct(w.alias("w"), F.lit(True).alias("t"))),
        F.when(hz.isNotNull(), F.array(F.struct(hz.alias("w"), F.lit(False).alias("t")))).otherwise(
            F.array().cast("array<struct<w:bigint,t:boolean>>")
        ),
    )
    return lagged.select("*", F.explode(members).alias("__m")).select(
        *[c for c in lagged.columns],
        F.col("__m.w").cast("int").alias("window_id"),
        F.col("__m.t").alias("is_train"),
    )


def model_rows(members: DataFrame, estimator: str = "ratio", alignment: str = "seed", sign: int = 1) -> DataFrame:
    """Attach every fitted quantity of its window to each membership row.

    Two projections of window aggregates over ``(symbol, window_id)``: the
    first computes the lag moments, the coefficients, the residuals and the
    horizon seed; the second the residual sums, the residual line, the
    projection and the adjustment. Both reuse one sort of the partition.
    """
    if alignment not in ("seed", "causal"):
        raise ValueError("alignment is 'seed' or 'causal'")
    w = Window.partitionBy(*WINDOW_KEYS)
    train = F.col("is_train")
    y, x1, x2 = F.col("price"), F.col("lag1"), F.col("lag2")

    def tsum(c: Column) -> Column:
        return F.sum(F.when(train, c)).over(w)

    moments = [tsum(y * x1), tsum(y * x2), tsum(x1 * x2), tsum(x1 * x1), tsum(x2 * x2)]
    phi1, phi2 = ar2_coefficients(*moments, estimator=estimator)
    first = F.min(F.when(~train, F.struct("idx", "lag2", "lag1", "price"))).over(w)
    fitted = members.select(
        "*",
        F.count(F.when(train, F.lit(1))).over(w).alias("n_train"),
        *[m.alias(n) for m, n in zip(moments, ("sy1", "sy2", "s12", "s11", "s22"))],
        phi1.alias("phi1"),
        phi2.alias("phi2"),
        F.count(F.when(~train, F.lit(1))).over(w).alias("m"),
        first.alias("__first"),
    )
    e = F.when(train, y - F.col("phi1") * x1 - F.col("phi2") * x2)
    pass1 = fitted.withColumn("residual", e)

    ee = F.col("residual")
    sums = [F.sum(F.when(ee.isNotNull(), y)).over(w), F.sum(ee).over(w), F.sum(y * ee).over(w), F.sum(ee * ee).over(w)]
    slope, intercept = residual_line(F.col("n_train"), *sums)
    s = F.col("__first.idx")
    f_m2, f_m1 = (("__first.lag1", "__first.price") if alignment == "seed" else ("__first.lag2", "__first.lag1"))
    # The horizon's first row projects all of it; the other rows take their step from that array.
    path = F.when(~train & (F.col("idx") == s), project(F.col("phi1"), F.col("phi2"), F.col(f_m2), F.col(f_m1), F.col("m")))
    f = F.when(~train, F.get(F.first(path, ignorenulls=True).over(w), (F.col("idx") - s).cast("int")))
    implied, adjusted = adjust(f, slope, intercept, sign)
    return pass1.select(
        "*",
        *[c.alias(n) for c, n in zip(sums, ("sum_y", "sum_e", "sum_ye", "sum_e2"))],
        slope.alias("slope"),
        intercept.alias("intercept"),
        s.alias("s"),
        f.alias("ar_forecast"),
        implied.alias("implied_residual"),
        adjusted.alias("adjusted_forecast"),
    )


def walk_forward_rows(bars: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21,
                      estimator: str = "ratio", alignment: str = "seed", sign: int = 1) -> DataFrame:
    """Every membership row of every window with its window's model attached."""
    limit = size + slide * n_windows if n_windows is not None else None
    lagged = lag_features(index_series(bars, limit))
    return model_rows(window_memberships(lagged, size, slide, n_windows), estimator, alignment, sign)


def walk_forward_forecast(bars: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21,
                          estimator: str = "ratio", alignment: str = "seed", sign: int = 1) -> DataFrame:
    """Forecast rows: one per horizon position of every window with a non-empty horizon.

    ``bars`` needs ``symbol, trade_date, minute, price``; ``n_windows=None``
    runs every window the series allows.
    """
    rows = walk_forward_rows(bars, size, slide, n_windows, estimator, alignment, sign)
    return rows.where(~F.col("is_train")).select(
        "symbol", "window_id", "idx", F.col("price").alias("actual"),
        "ar_forecast", "adjusted_forecast", "implied_residual",
    )


def window_models(bars: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21,
                  estimator: str = "ratio") -> DataFrame:
    """One row per window with training rows and a non-empty horizon, with all its parameters."""
    rows = walk_forward_rows(bars, size, slide, n_windows, estimator)
    return rows.where(~F.col("is_train") & (F.col("idx") == F.col("s")) & (F.col("n_train") > 0)).select(
        "symbol", "window_id", "n_train", "phi1", "phi2", "slope", "intercept", "s", "m"
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Per symbol: count, mean absolute error, root mean squared error and bias."""
    err = F.col("ar_forecast") - F.col("actual")
    ok = F.col("ar_forecast").isNotNull()
    return forecasts.groupBy("symbol").agg(
        F.count(F.when(ok, F.lit(1))).alias("n"),
        F.avg(F.when(ok, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
        F.avg(F.when(ok, err)).alias("bias"),
    )


def forecast_skill(bars: DataFrame, size: int = 50, slide: int = 25, n_windows: int | None = 21) -> DataFrame:
    """Relative error of the causal forecast for each step ahead, beside that of repeating the last known price.

    Both are means over the same rows: those with a forecast and an actual other than 0.
    """
    rows = walk_forward_rows(bars, size, slide, n_windows, alignment="causal").where(
        ~F.col("is_train") & F.col("ar_forecast").isNotNull() & (F.col("price") != 0)
    )

    def error(forecast: str) -> Column:
        return F.avg(F.abs(F.col(forecast) - F.col("price")) / F.abs("price"))

    return rows.groupBy((F.col("idx") - F.col("s") + 1).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("n"),
        error("ar_forecast").alias("model_error"),
        error("__first.lag1").alias("naive_error"),
    )


def next_rows(bars: DataFrame, size: int = 50, steps: int = 25, lags: int = 2) -> DataFrame:
    """The ``steps`` positions after the end of each series, with the model of its last ``size`` bars attached.

    A series of fewer than ``size`` bars gives nothing. The last bar stands for
    the positions that follow it: its price and lag are the seeds.
    """
    length = F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("length")
    last = lag_features(index_series(bars)).select("*", length).where(
        (F.col("length") >= size) & (F.col("idx") >= F.col("length") - size)
    )
    kept = ["symbol", F.lit(0).alias("window_id"), "trade_date", "minute"]
    train = last.where(F.col("idx") >= lags).select(*kept, "idx", "price", "lag1", "lag2", F.lit(True).alias("is_train"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    future = last.where(F.col("idx") == F.col("length") - 1).select("*", ahead.alias("j")).select(
        *kept, (F.col("length") + F.col("j")).alias("idx"), F.lit(None).cast("double").alias("price"),
        F.col("price").alias("lag1"), F.col("lag1").alias("lag2"), F.lit(False).alias("is_train"),
    )
    return model_rows(train.unionByName(future), alignment="causal").where(~F.col("is_train"))


def forecast_next(rows: DataFrame) -> DataFrame:
    """The forecasts in :func:`next_rows`, with the day and minute of each series' last bar."""
    return rows.select(
        "symbol", (F.col("idx") - F.col("s") + 1).cast("int").alias("step"), "idx",
        F.col("trade_date").alias("last_date"), F.col("minute").alias("last_minute"),
        "ar_forecast", "adjusted_forecast", "implied_residual",
    )


def forecast_ranges(bars: DataFrame, size: int = 50, steps: int = 25, least: int = 10, share: int = 10) -> DataFrame:
    """How far each of the next ``steps`` forecasts may be off, by the errors of earlier forecasts of the same step.

    The range leaves out the outer ``1 / share`` of the relative errors at
    either end. Steps with fewer than ``least`` errors have no range. There
    is one error for each window of a symbol's series.
    """
    past = walk_forward_rows(bars, size, steps, None, alignment="causal").where(~F.col("is_train") & (F.col("ar_forecast") != 0))
    error = F.col("price") / F.col("ar_forecast") - 1
    errors = past.groupBy("symbol", (F.col("idx") - F.col("s") + 1).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(error)).alias("errors")).where(F.col("n") >= least)
    rank = lambda part: F.ceil(F.col("n") * part / share).cast("int")
    limit = lambda part: F.col("ar_forecast") * (1 + F.element_at("errors", rank(part)))
    ahead = forecast_next(next_rows(bars, size, steps)).select("symbol", "step", "ar_forecast")
    return ahead.join(errors, ["symbol", "step"]).select(
        "symbol", "step", "n", "ar_forecast", limit(1).alias("low_price"), limit(share - 1).alias("high_price"))


THETA_LIMIT = 0.99


def _least_errors(u: np.ndarray) -> tuple[float, float, float]:
    """The ``theta`` with the least sum of squared errors in ``u[t] = e[t] + theta·e[t−1]``, that sum and the last error.

    All values of a grid are followed at once, so ``u`` is read once for the
    whole range and once for the finer grid around its best value.
    """
    theta = 0.0
    for width, n in ((THETA_LIMIT, 50), (2 * THETA_LIMIT / 50, 40)):
        grid = np.clip(theta + np.arange(-n, n + 1) * (width / n), -THETA_LIMIT, THETA_LIMIT)
        e, rss = np.zeros(len(grid)), np.zeros(len(grid))
        for x in u.tolist():
            e = x - grid * e
            rss += e * e
        best = np.lexsort((grid, np.abs(grid), rss))[0]
        theta = float(grid[best])
    return theta, float(rss[best]), float(e[best])


def _error_terms(series: pa.Array) -> pa.Array:
    """The error term of each array of first-stage errors, null if one of them is."""
    fits = [_least_errors(u.values.to_numpy()) if u.values.null_count == 0 else None for u in series]
    names = ("theta", "rss", "e")
    return pa.array([f and dict(zip(names, f)) for f in fits], pa.struct([(n, pa.float64()) for n in names]))


def error_term_forecast(series: DataFrame, least: int = 50, estimator: str = "ratio") -> DataFrame:
    """The next price of each series by a model that also learns from its last error.

    First the two lag coefficients are fitted to the whole series, leaving
    ``u[t]``. Then ``u[t] = e[t] + theta·e[t−1]``, so every error depends on
    all before it. ``theta`` has the least sum of squared errors, found on a
    grid that is refined around its best value. Series shorter than ``least``
    give nothing. A symbol's errors are one array, as long as its minutes.
    """
    lagged = lag_features(series)
    sums = lag_moments(drop_warmup(lagged).withColumn("window_id", F.lit(0)))
    last = lagged.groupBy("symbol").agg(F.max(F.struct("idx", "price", "lag1")).alias("last"))
    fits = fit_ar2(sums, estimator).where(F.col("n") >= least - 2).join(last, "symbol")
    u = F.col("price") - F.col("phi1") * F.col("lag1") - F.col("phi2") * F.col("lag2")
    left = drop_warmup(lagged).join(fits, "symbol").groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("idx", u.alias("u")))).alias("rows"),
        *(F.first(c).alias(c) for c in ("n", "phi1", "phi2", "last")),
    ).withColumn("u", F.transform("rows", lambda r: r["u"]))
    found = left.withColumn("fit", F.arrow_udf(_error_terms, "theta double, rss double, e double")("u"))
    next_price = F.col("phi1") * F.col("last.price") + F.col("phi2") * F.col("last.lag1") + F.col("fit.theta") * F.col("fit.e")
    return found.select(
        "symbol", "n", "phi1", "phi2", "fit.theta", "fit.rss",
        F.aggregate("u", F.lit(0.0), lambda a, x: a + x * x).alias("rss_without"), next_price.alias("next_price"),
    )


def choose_lag_count(series: DataFrame, most: int = 5, least_rows: int = 50) -> DataFrame:
    """How well 1 to ``most`` past prices explain each symbol's price, and the best count by Akaike's criterion.

    All counts are judged on the same rows. Past prices span the same space as
    the last price and the steps between them, and the errors are those of the
    next step, so these are regressed: their products are small, an unchanging
    price gives exact zeros, and one pass of elimination over their sums gives
    the squared error of every lag count.
    """
    lagged = lag_features(series, most).where(F.col("idx") >= most)
    names = [f"lag{k}" for k in range(1, most + 1)]
    terms = [F.col("price") - F.col("lag1"), F.col("lag1")]
    terms += [F.col(a) - F.col(b) for a, b in zip(names, names[1:])]
    pairs = [(i, j) for i in range(most + 1) for j in range(i, most + 1)]
    sums = lagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(terms[i] * terms[j]).alias(f"m{i}{j}") for i, j in pairs]
    ).where(F.col("n") >= least_rows)
    sums = sums.select("*", *[F.col(f"m{k}{k}").alias(f"size{k}") for k in range(1, most + 1)])
    for k in range(1, most + 1):
        # A term that earlier ones already explain adds nothing.
        new = F.col(f"m{k}{k}") > 1e-12 * F.col(f"size{k}")

        def rest(i: int, j: int) -> Column:
            a, b = (F.col(f"m{min(i, k)}{max(i, k)}"), F.col(f"m{min(j, k)}{max(j, k)}"))
            return F.col(f"m{i}{j}") - F.when(new, F.try_divide(a * b, F.col(f"m{k}{k}"))).otherwise(0.0)

        left = {f"m{i}{j}": rest(i, j) for i, j in pairs if j > k and (i == 0 or i > k)}
        sums = sums.withColumns(left | {"m00": F.greatest(rest(0, 0), F.lit(0.0))}).withColumn(f"rss{k}", F.col("m00"))

    def judged(k: int) -> Column:
        rss = F.col(f"rss{k}")
        aic = F.when(rss > 0, F.col("n") * F.ln(rss / F.col("n")) + 2 * k)
        return F.struct((rss > 0).alias("inexact"), aic.alias("aic"), F.lit(k).alias("lags"), rss.alias("rss"))

    counts = sums.select("symbol", "n", F.array(*[judged(k) for k in range(1, most + 1)]).alias("counts"))
    return counts.select("symbol", "n", F.array_min("counts")["lags"].alias("best"), F.explode("counts").alias("c")).select(
        "symbol", "c.lags", "n", "c.rss", "c.aic", (F.col("c.lags") == F.col("best")).alias("chosen")
    )


def order_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows in ascending order of symbol, then position."""
    return forecasts.orderBy("symbol", "idx")



def join_actuals(projections: DataFrame, series: DataFrame) -> DataFrame:
    """Pair each projection with the observed price at the same symbol and position."""
    actuals = series.select("symbol", "idx", F.col("price").alias("actual"))
    return projections.join(actuals, ["symbol", "idx"]).select("symbol", "window_id", "idx", "actual", "ar_forecast")


def concat_forecasts(*blocks: DataFrame) -> DataFrame:
    """Append forecast blocks by column name, keeping every row (``UNION ALL``)."""
    out = blocks[0]
    for block in blocks[1:]:
        out = out.unionByName(block)
    return out
