"""Hourly study time distribution and visit periodicity per user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    desc,
    element_at,
    lit,
    pmod,
    row_number,
    to_date,
    transform,
    unix_date,
    when,
)

from carrel.functions.numbers import comparable, share_of_group, sum_if
from carrel.functions.times import HOUR, MINUTE
from carrel.operators.intervals import fold_into_cycle
from carrel.session import materialize
from carrel.sources import Library


def study_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seat time by hour of day, splitting each seat session across the hours it overlaps."""
    peak_window = Window.partitionBy("user_id").orderBy(desc("minutes"), "hour")
    return (
        fold_into_cycle(Library(spark, data_dir).sits, HOUR, 24)
        .groupBy("user_id", pmod("slot", lit(24)).cast("int").alias("hour"))
        .agg((F.sum("overlap") / MINUTE).alias("minutes"))
        .withColumns(
            {
                "share": share_of_group("minutes", "user_id"),
                "is_peak": row_number().over(peak_window) == 1,
            }
        )
    )


def study_cycle_detection(
    spark: SparkSession, data_dir: str, *, max_lag: int = 14
) -> DataFrame:
    """Detect each user's study cycle as the lag, in days, that maximises the autocorrelation of their daily entries.

    All series cover the same date range, and days without entries count as 0. A constant series has no cycle.
    """
    entries = Library(spark, data_dir).entries
    by_user_day = entries.groupBy("user_id", unix_date(to_date("ts")).alias("day"))
    user_correlations = autocorrelations(
        materialize(by_user_day.agg(count("*").cast("double").alias("value"))),
        max(max_lag, 7),
    )
    rounded = transform(
        F.slice("correlations", 1, max_lag), lambda correlation: comparable(correlation)
    )
    best_lag = array_position(rounded, array_max(rounded)).cast("int")
    return user_correlations.select(
        "user_id",
        "active_days",
        best_lag.alias("cycle_days"),
        element_at("correlations", best_lag).alias("cycle_strength"),
        element_at("correlations", 7).alias("weekly_strength"),
    )


def autocorrelations(daily_series: DataFrame, max_lag: int) -> DataFrame:
    """Compute each user's `correlations` at lags 1 to `max_lag` from a sparse (user_id, day number, value) series.

    The series is never densified. When expanded, the sum of (x - mean)(y - mean) over the pairs at a given lag needs
    only the products of stored values and the sum of stored values whose paired day falls within the date range.
    """
    first_day, last_day = daily_series.agg(F.min("day"), F.max("day")).fillna(0).first()
    num_days = last_day - first_day + 1
    lags = range(1, max_lag + 1)
    day, value = col("day"), col("value")
    user_window = Window.partitionBy("user_id").orderBy("day")
    lead_columns = {
        f"after_{lag}": F.max(value).over(user_window.rangeBetween(lag, lag))
        for lag in lags
    }
    mean = F.sum(value) / num_days

    def sum_deviation_products(lag: int) -> Column:
        product_sum = F.sum(value * coalesce(f"after_{lag}", lit(0.0)))
        paired_sum = sum_if(day + lag <= last_day, value) + sum_if(
            day - lag >= first_day, value
        )
        return product_sum - mean * paired_sum + max(num_days - lag, 0) * mean * mean

    has_variance = (count("*") < num_days) | (F.min(value) < F.max(value))
    sum_of_squares = F.sum(value * value) - num_days * mean * mean
    return (
        daily_series.withColumns(lead_columns)
        .groupBy("user_id")
        .agg(
            count("*").alias("active_days"),
            when(
                has_variance,
                array(*[sum_deviation_products(lag) / sum_of_squares for lag in lags]),
            ).alias("correlations"),
        )
    )
