"""Backtests of baseline forecasts, and model accuracy relative to the baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    first,
    floor,
    greatest,
    last,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from carrel.functions.labels import unpivot
from carrel.functions.numbers import sum_columns
from carrel.learning.series import forecast_additive, forecast_arima
from carrel.plans.dates import BACKTEST_CUTOFF, FORECAST_CUTOFF
from carrel.plans.forecasting.demand import (
    RESOURCE_KEYS,
    build_daily_series,
    get_gate_usage,
    get_resource_usage,
)
from carrel.sources import Library

MOVING_AVERAGE_WEEKS = 4
BASELINE = "last_week"


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, cut: date = BACKTEST_CUTOFF, weeks: int = 8
) -> DataFrame:
    """Compute per-gate errors for three baseline entry forecasts in a weekly walk-forward backtest starting at `cut`.

    'last_week' repeats the same weekday of the previous week, 'weekday_mean' averages that weekday over four weeks,
    and 'recent_mean' averages all days of the previous four weeks.
    """
    start = cut - timedelta(weeks=MOVING_AVERAGE_WEEKS)
    end = cut + timedelta(weeks=weeks)
    series = build_daily_series(
        get_gate_usage(Library(spark, data_dir)), start, end - timedelta(days=1)
    )
    gate_window = Window.partitionBy("gate").orderBy("day")
    week_window = Window.partitionBy(
        "gate", floor(datediff("day", lit(cut)) / 7)
    ).orderBy("day")
    trailing_mean = avg("value").over(
        gate_window.rowsBetween(-7 * MOVING_AVERAGE_WEEKS, -1)
    )
    weekly_lags = [
        F.lag("value", 7 * lag).over(gate_window)
        for lag in range(1, MOVING_AVERAGE_WEEKS + 1)
    ]
    forecasts = {
        BASELINE: weekly_lags[0],
        "weekday_mean": sum_columns(weekly_lags) / MOVING_AVERAGE_WEEKS,
        "recent_mean": first("trailing_mean").over(week_window),
    }
    gate_series = series.withColumnRenamed("resource", "gate").withColumn(
        "trailing_mean", trailing_mean
    )
    return _compute_error_metrics(gate_series, ["gate"], forecasts, cut)


def forecast_model_accuracy(
    spark: SparkSession, data_dir: str, *, cut: date = FORECAST_CUTOFF, days: int = 14
) -> DataFrame:
    """Compute ARIMA and additive model errors per gate, room and book category over the `days` from `cut`.

    A `relative_mae` below 1 means the model beats the seasonal naive baseline of repeating the week before `cut`.
    """
    series = build_daily_series(
        get_resource_usage(Library(spark, data_dir)),
        last=cut + timedelta(days=days - 1),
    )
    arima_forecasts = forecast_arima(series, RESOURCE_KEYS, cut).select(
        *RESOURCE_KEYS, "day", "forecast"
    )
    fitted = forecast_additive(series, RESOURCE_KEYS, cut).join(
        arima_forecasts, [*RESOURCE_KEYS, "day"], "left"
    )
    forecasts = {
        BASELINE: seasonal_naive_forecast(cut),
        "arima": col("forecast"),
        "additive": col("trend") + col("weekly"),
    }
    return _compute_error_metrics(
        fitted,
        RESOURCE_KEYS,
        {name: greatest(value, lit(0.0)) for name, value in forecasts.items()},
        cut,
    )


def seasonal_naive_forecast(cut: date) -> Column:
    """Return the baseline forecast for a daily series: the last value for the same weekday before `cut`."""
    weekday_window = Window.partitionBy(*RESOURCE_KEYS, weekday("day")).orderBy("day")
    return last(when(col("day") < cut, col("value")), ignorenulls=True).over(
        weekday_window
    )


def _compute_error_metrics(
    series: DataFrame, keys: list[str], forecasts: dict[str, Column], cut: date
) -> DataFrame:
    """Compute error metrics per series and method from `cut` onwards. MAPE excludes days with zero demand."""
    abs_error = F.abs(col("value") - col("forecast"))
    baseline_mae = F.max(when(col("method") == BASELINE, col("mae"))).over(
        Window.partitionBy(*keys)
    )
    return (
        series.withColumns(forecasts)
        .filter(col("day") >= cut)
        .select(
            *keys,
            "value",
            unpivot({name: col(name) for name in forecasts}, "method", "forecast")
        )
        .groupBy(*keys, "method")
        .agg(
            avg(abs_error).alias("mae"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            avg(try_divide(abs_error, "value")).alias("mape"),
        )
        .withColumn("relative_mae", try_divide("mae", baseline_mae))
    )
