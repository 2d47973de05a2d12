"""ARIMA, additive and multiplicative models for daily time series.

Spark aggregates the records to one value per series per day, then fits the series in parallel. Each task processes
one series at a time, so its memory use is bounded by the date range rather than the record count.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

DAYS_PER_WEEK = 7
# Half-width of a 95% interval, in standard errors.
Z_95 = 1.96
# Strength of the prior that shrinks ARIMA coefficients towards zero, in days of data. Only matters for short series.
PRIOR_DAYS = 4
# Days between trend changepoints in the multiplicative model, and the expected relative drift over that interval.
BEND_DAYS, DRIFT = 28, 0.05


def forecast_arima(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    differences: Sequence[int] = (DAYS_PER_WEEK,),
    ar_lags: Sequence[int] = (1, 2),
    ma_lags: Sequence[int] = (1, DAYS_PER_WEEK),
) -> DataFrame:
    """Return rows of gap-free `series` (*keys, day, value) from `cutoff` on, with a `forecast` and standard `error`.

    Orders are specified as lags to support seasonal terms: ARIMA(2,1,1) is differences (1,), ar_lags (1, 2) and
    ma_lags (1,). The model is trained only on days before `cutoff`.
    """
    fit_fn = partial(
        _fit_arima, differences=differences, ar_lags=ar_lags, ma_lags=ma_lags
    )
    return _fit_per_series(
        series, keys, cutoff, fit_fn, "forecast double, error double"
    ).where(col("day") >= cutoff)


def forecast_additive(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date = date.max,
    changepoint_days: int = 14,
) -> DataFrame:
    """Add a piecewise linear `trend`, `weekly` seasonality and the residual standard deviation `error` to each day.

    This is the decomposable model of Taylor and Letham (2018). Gaussian priors on the slope changes make the fit
    a ridge regression. The model is trained only on days before `cutoff`.
    """
    fit_fn = partial(_fit_additive, changepoint_days=changepoint_days)
    return _fit_per_series(
        series, keys, cutoff, fit_fn, "trend double, weekly double, error double"
    )


def forecast_multiplicative(
    series: DataFrame, keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Add a `forecast` (trend * weekday effect * `phase` effect) and its standard `error` to each day.

    Fits a Poisson regression with Gaussian priors on the days before `cutoff`. The trend is a random walk, so it is
    extrapolated as a constant. Phases not seen before `cutoff` get the average effect.
    """
    return _fit_per_series(
        series,
        keys,
        cutoff,
        _fit_multiplicative,
        "forecast double, error double",
        "phase",
    )


def with_prediction_interval(forecasts: DataFrame) -> DataFrame:
    """Clip `forecast` at 0, since demand cannot be negative, and replace `error` with a 95% prediction interval."""
    forecast = greatest("forecast", lit(0.0))
    margin = Z_95 * col("error")
    bounds = {
        "lower_bound": greatest(forecast - margin, lit(0.0)),
        "upper_bound": forecast + margin,
    }
    return forecasts.withColumns({"forecast": forecast, **bounds}).drop("error")


def _fit_per_series(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    fit_fn: Callable,
    output_ddl: str,
    *feature_cols: str
) -> DataFrame:
    """Apply `fit_fn` to each series and its `feature_cols`, dropping series with no non-zero value before `cutoff`."""
    schema = StructType([*series.schema, *StructType.fromDDL(output_ddl)])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        known = pdf.loc[pdf["day"] < cutoff, "value"].to_numpy(float)
        if not known.any():
            return pd.DataFrame(columns=schema.names)
        return pdf.assign(
            **fit_fn(known, len(pdf), *(pdf[name].to_numpy() for name in feature_cols))
        )

    return series.groupBy(*keys).applyInPandas(fit_group, schema)


def _fit_ridge(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray | float = 0.0
) -> np.ndarray:
    prior = np.eye(design.shape[1]) * np.sqrt(penalties)
    return np.linalg.lstsq(
        np.vstack([design, prior]), np.r_[target, np.zeros(len(prior))]
    )[0]


def _fit_additive(known: np.ndarray, length: int, changepoint_days: int) -> dict:
    day = np.arange(length)[:, None]
    # Omit changepoints near the end of the history so the extrapolated slope is based on several weeks of data.
    changepoints = np.arange(0, len(known) - 3 * changepoint_days, changepoint_days)
    trend = np.hstack(
        [np.ones((length, 1)), np.maximum(day - changepoints, 0) / changepoint_days]
    )
    angles = (
        2
        * np.pi
        * (day % DAYS_PER_WEEK)
        / DAYS_PER_WEEK
        * np.arange(1, DAYS_PER_WEEK // 2 + 1)
    )
    weekly = np.hstack([np.sin(angles), np.cos(angles)])
    design = np.hstack([trend, weekly])[: len(known)]
    penalties = np.r_[
        0.0, np.full(len(changepoints), 0.5), np.full(weekly.shape[1], 0.1)
    ]
    weights = _fit_ridge(design, known, penalties)
    trend_weights, weekly_weights = np.split(weights, [trend.shape[1]])
    return {
        "trend": trend @ trend_weights,
        "weekly": weekly @ weekly_weights,
        "error": np.std(known - design @ weights),
    }


def _fit_multiplicative(known: np.ndarray, length: int, phases: np.ndarray) -> dict:
    day = np.arange(length)[:, None]
    trend_basis = np.clip(
        (day - np.arange(len(known) - BEND_DAYS, -BEND_DAYS, -BEND_DAYS)) / BEND_DAYS,
        0,
        1,
    )
    effects = np.hstack(
        [
            day % DAYS_PER_WEEK == np.arange(DAYS_PER_WEEK),
            phases[:, None] == np.unique(phases),
        ]
    )
    design = np.hstack([np.ones((length, 1)), trend_basis, effects])
    precisions = np.r_[
        0.0, np.full(trend_basis.shape[1], DRIFT**-2), np.ones(effects.shape[1])
    ]
    fitted = np.full(len(known), known.mean())
    dispersion = max(known.var() / known.mean(), 1.0)
    for _ in range(25):
        sqrt_w = np.sqrt(fitted)
        working_response = np.log(fitted) + known / fitted - 1
        weights = _fit_ridge(
            design[: len(known)] * sqrt_w[:, None],
            working_response * sqrt_w,
            dispersion * precisions,
        )
        # Clip because early iterations can overshoot when the series is a single spike.
        forecast = np.exp(np.clip(design @ weights, -30, np.log(2 * known.max())))
        fitted = forecast[: len(known)]
        dispersion = max(np.sum((known - fitted) ** 2) / fitted.sum(), 1.0)
    drift_variance = (
        DRIFT**2 * np.maximum(np.arange(length) - len(known) + BEND_DAYS, 0) / BEND_DAYS
    )
    return {
        "forecast": forecast,
        "error": np.sqrt(dispersion * forecast + drift_variance * forecast**2),
    }


def _fit_arima(
    known: np.ndarray,
    length: int,
    differences: Sequence[int],
    ar_lags: Sequence[int],
    ma_lags: Sequence[int],
) -> dict:
    # Left-pad the series with its own first values so that it can be differenced regardless of length.
    pad_len = sum(differences)
    known = np.r_[np.resize(known, pad_len), known]
    length = length + pad_len
    diff_polynomial = np.ones(1)
    for lag in differences:
        diff_polynomial = np.convolve(diff_polynomial, _lag_polynomial([lag], [-1.0]))
    level = 0.0 if differences else known.mean()
    stationary = np.convolve(known - level, diff_polynomial)[
        len(diff_polynomial) - 1 : len(known)
    ]
    ar, ma = _hannan_rissanen(stationary, ar_lags, ma_lags)
    residuals = _solve_recurrence(
        ma, np.convolve(np.r_[stationary, 0.0], ar)[: len(stationary)]
    )

    horizon = length - len(known)
    integrated_ar = np.convolve(ar, diff_polynomial)
    padded_residuals = np.r_[
        np.zeros(len(known) - len(residuals)), residuals, np.zeros(horizon)
    ]
    forecast = level + _solve_recurrence(
        integrated_ar, np.convolve(padded_residuals, ma)[:length], known - level
    )
    impulse_response = _solve_recurrence(
        integrated_ar, np.r_[ma, np.zeros(horizon)][:horizon]
    )
    variance = residuals @ residuals / max(len(residuals), 1)
    error = np.r_[
        np.zeros(len(known)), np.sqrt(variance * np.cumsum(impulse_response**2))
    ]
    return {"forecast": forecast[pad_len:], "error": error[pad_len:]}


def _hannan_rissanen(
    values: np.ndarray, ar_lags: Sequence[int], ma_lags: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Estimate the AR and MA polynomials by regressing on lagged values and residuals from a long autoregression."""
    long_lags = _lag_matrix(values, range(1, 2 * max([3, *ar_lags, *ma_lags]) + 1))
    penalty = PRIOR_DAYS * np.mean(values**2)
    residuals = values - long_lags @ _fit_ridge(long_lags, values, penalty)
    weights = _fit_ridge(
        np.hstack([_lag_matrix(values, ar_lags), _lag_matrix(residuals, ma_lags)]),
        values,
        penalty,
    )
    ar_weights, ma_weights = np.split(weights, [len(ar_lags)])
    return _stabilize_polynomial(
        _lag_polynomial(ar_lags, -ar_weights)
    ), _stabilize_polynomial(_lag_polynomial(ma_lags, ma_weights))


def _lag_matrix(values: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    indices = np.arange(len(values))[:, None] - np.array(lags, dtype=int)
    return np.where(indices >= 0, values[np.maximum(indices, 0)], 0.0)


def _lag_polynomial(lags: Sequence[int], weights: Sequence[float]) -> np.ndarray:
    polynomial = np.zeros(max(lags, default=0) + 1)
    polynomial[[0, *lags]] = [1.0, *weights]
    return polynomial


def _stabilize_polynomial(
    polynomial: np.ndarray, max_radius: float = 0.98
) -> np.ndarray:
    """Scale the polynomial's roots to lie within `max_radius` so that its recurrence decays instead of diverging."""
    radius = np.abs(np.roots(polynomial)).max(initial=max_radius)
    return polynomial * (max_radius / radius) ** np.arange(len(polynomial))


def _solve_recurrence(
    polynomial: np.ndarray, forcing: np.ndarray, initial: Sequence[float] = ()
) -> np.ndarray:
    """Solve for the series that starts with `initial` and then gives `forcing` when convolved with `polynomial`."""
    order = len(polynomial) - 1
    values = np.r_[np.zeros(order), initial, forcing[len(initial) :]]
    for t in range(order + len(initial), len(values)):
        values[t] -= polynomial[:0:-1] @ values[t - order : t]
    return values[order:]
