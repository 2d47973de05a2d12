"""Multi-step forecast of each patron's weekly activity, based on their weekly history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    get,
    lit,
    log1p,
    sequence,
    stack,
    transform,
)

from carrel.learning.metrics import regression_errors
from carrel.learning.networks import RATES, Lstm
from carrel.learning.training import train
from carrel.plans.dates import PREDICTION_CUTOFF
from carrel.plans.prediction.weekly import HORIZON_WEEKS, training_and_test_windows
from carrel.sources import Library, Output

SERIES = ("entries", "loans")


def lstm_behaviour_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = PREDICTION_CUTOFF,
    past_weeks: int = 24,
    epochs: int = 2,
) -> DataFrame:
    """Write `weekly_forecast`: each patron's weekly entries and loans for the four weeks from `cut` (a Monday).

    A single LSTM is trained on all patrons' history before `cut`, scaled by each patron's baseline. It is checkpointed
    to `weekly_model` after every epoch, and a rerun resumes from there. Error metrics are written to `weekly_errors`.
    """
    out = Output(spark, out_dir)
    features = transform(_scale_by_baseline("past"), lambda ratio: log1p(ratio))
    training_windows, test_windows = training_and_test_windows(
        Library(spark, data_dir), SERIES, cut, past_weeks
    )
    examples = training_windows.select(
        "example",
        features.alias("features"),
        _scale_by_baseline("next").alias("target"),
    )
    model = train(
        Lstm(len(SERIES), 12, len(SERIES) * HORIZON_WEEKS, RATES),
        examples,
        out.path("weekly_model"),
        epochs,
    )
    forecast = out.replace(
        "weekly_forecast",
        _to_weekly_forecast(
            test_windows.withColumn("multiples", model.predict(features)), cut
        ),
    )
    out.replace("weekly_errors", _forecast_errors(forecast))
    return forecast


def _scale_by_baseline(prefix: str) -> Column:
    """Concatenate the 'past' or 'next' weeks of all series, each divided by its baseline; unknown weeks are null."""

    def scale_series(series: str) -> Column:
        weekly_counts = coalesce(
            f"{prefix}_{series}", array_repeat(lit(None), HORIZON_WEEKS)
        )
        return transform(weekly_counts, lambda count: count / col(f"usual_{series}"))

    return concat(*map(scale_series, SERIES))


def _to_weekly_forecast(windows: DataFrame, cut: date) -> DataFrame:
    week = col("week")
    actual_cols = [
        get(f"next_{series}", week).cast("long").alias(f"actual_{series}")
        for series in SERIES
    ]
    predicted_cols = [
        (get("multiples", index * HORIZON_WEEKS + week) * col(f"usual_{series}")).alias(
            f"predicted_{series}"
        )
        for index, series in enumerate(SERIES)
    ]
    weekly_df = windows.withColumn(
        "week", explode(sequence(lit(0), lit(HORIZON_WEEKS - 1)))
    )
    return weekly_df.select(
        "user_id",
        date_add(lit(cut), 7 * week).alias("week_start"),
        *actual_cols,
        *predicted_cols,
    )


def _forecast_errors(forecast: DataFrame) -> DataFrame:
    stack_args = [
        arg
        for series in SERIES
        for arg in (lit(series), f"actual_{series}", f"predicted_{series}")
    ]
    eval_df = forecast.select(
        stack(lit(len(SERIES)), *stack_args).alias("measure", "actual", "predicted")
    )
    return regression_errors(eval_df, ["measure"])
