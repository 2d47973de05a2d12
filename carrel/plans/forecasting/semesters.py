"""Daily demand forecasts across academic calendar phases: term, exam weeks and vacation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, min_by, sequence

from carrel.learning.metrics import regression_errors
from carrel.learning.series import forecast_multiplicative, with_prediction_interval
from carrel.plans.dates import SEMESTER_CUTOFF
from carrel.plans.forecasting.backtest import seasonal_naive_forecast
from carrel.plans.forecasting.demand import (
    RESOURCE_KEYS,
    build_daily_series,
    get_resource_usage,
)
from carrel.session import materialize
from carrel.sources import Library, Output

DEFAULT_PHASE = "term"


def semester_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = SEMESTER_CUTOFF,
    days: int = 91
) -> DataFrame:
    """Write `semester_forecast`: daily demand per gate, room and book category over the `days` from `cut`.

    Each resource's trend, weekly seasonality and academic phase effects are fitted on all days before `cut`.
    Also write `semester_forecast_errors`, which compares model and seasonal naive baseline errors per kind and phase.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    series = build_daily_series(
        get_resource_usage(library), last=cut + timedelta(days=days - 1)
    )
    series_with_phase = series.join(
        _daily_phases(library.calendar), "day", "left"
    ).fillna(DEFAULT_PHASE, "phase")
    fitted = (
        forecast_multiplicative(series_with_phase, RESOURCE_KEYS, cut)
        .withColumn("previous", seasonal_naive_forecast(cut))
        .fillna(0, "previous")
    )
    holdout = materialize(
        with_prediction_interval(fitted.filter(col("day") >= cut)).withColumnRenamed(
            "value", "actual"
        )
    )
    errors = regression_errors(
        holdout.withColumnRenamed("forecast", "predicted"), ["kind", "phase"]
    )
    output.replace("semester_forecast_errors", errors)
    forecasts = holdout.select(
        *RESOURCE_KEYS,
        "day",
        "phase",
        "actual",
        "forecast",
        "lower_bound",
        "upper_bound"
    )
    return output.replace("semester_forecast", forecasts)


def _daily_phases(calendar: DataFrame) -> DataFrame:
    """Explode calendar periods into one `phase` per `day`, using the lowest `period_id` where periods overlap."""
    days = calendar.filter("first_day <= last_day").withColumn(
        "day", explode(sequence("first_day", "last_day"))
    )
    return days.groupBy("day").agg(min_by("phase", "period_id").alias("phase"))
