"""Daily forecasts. Each is fitted on data before `cut` and returned alongside the actual values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrel.functions.labels import UNKNOWN
from carrel.learning.series import (
    forecast_additive,
    forecast_arima,
    with_prediction_interval,
)
from carrel.plans.dates import FORECAST_CUTOFF
from carrel.plans.forecasting.demand import (
    RESOURCE_KEYS,
    build_daily_series,
    get_gate_usage,
    get_room_usage,
)
from carrel.sources import Library, Output


def arima_entry_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = FORECAST_CUTOFF,
    days: int = 14
) -> DataFrame:
    """Write `entry_forecast`: a seasonal ARIMA forecast of daily entries per gate, with 95% intervals."""
    series = build_daily_series(
        get_gate_usage(Library(spark, data_dir)), last=cut + timedelta(days=days - 1)
    )
    forecasts = forecast_arima(series, RESOURCE_KEYS, cut).select(
        col("resource").alias("gate"),
        "day",
        col("value").cast("long").alias("actual"),
        "forecast",
        "error",
    )
    return Output(spark, out_dir).replace(
        "entry_forecast", with_prediction_interval(forecasts)
    )


def additive_seat_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = FORECAST_CUTOFF,
    days: int = 14
) -> DataFrame:
    """Write `seat_forecast`: daily study minutes per room as trend plus weekly seasonality, with 95% intervals."""
    return Output(spark, out_dir).replace(
        "seat_forecast", forecast_seat_demand(Library(spark, data_dir), cut, days)
    )


def college_study_forecast(
    spark: SparkSession, data_dir: str, *, cut: date = FORECAST_CUTOFF, days: int = 14
) -> DataFrame:
    """Forecast daily study minutes per college as trend plus weekly seasonality, with 95% intervals."""
    library = Library(spark, data_dir)
    colleges = library.patrons.select(
        "user_id", col("college").alias("resource")
    ).fillna(UNKNOWN)
    usage = get_room_usage(library).drop("resource").join(colleges, "user_id")
    return _additive_forecast(usage, cut, days).withColumnRenamed("resource", "college")


def forecast_seat_demand(library: Library, cut: date, days: int) -> DataFrame:
    """Forecast daily study minutes per room over a horizon of `days` starting at `cut`."""
    return _additive_forecast(get_room_usage(library), cut, days).withColumnRenamed(
        "resource", "room"
    )


def _additive_forecast(usage: DataFrame, cut: date, days: int) -> DataFrame:
    series = build_daily_series(usage, last=cut + timedelta(days=days - 1))
    holdout = forecast_additive(series, RESOURCE_KEYS, cut).filter(col("day") >= cut)
    forecasts = holdout.withColumn("forecast", col("trend") + col("weekly")).drop(
        "kind"
    )
    return with_prediction_interval(forecasts).withColumnRenamed("value", "actual")
