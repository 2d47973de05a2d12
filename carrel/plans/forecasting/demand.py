"""Gap-filled demand time series and their trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    to_date,
    weekofyear,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import comparable
from carrel.functions.times import MINUTE, semester, week_start, weekday
from carrel.session import materialize
from carrel.sources import Library, Output

RESOURCE_KEYS = ["kind", "resource"]


def daily_demand_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `daily_demand`, partitioned by kind: entries per gate, seat minutes per room and loans per category."""
    rolling_window = (
        Window.partitionBy(*RESOURCE_KEYS).orderBy("day").rowsBetween(-6, 0)
    )
    series = build_daily_series(get_resource_usage(Library(spark, data_dir))).select(
        *RESOURCE_KEYS,
        "day",
        col("value").alias("demand"),
        avg("value").over(rolling_window).alias("mean_7_days"),
        weekday("day").alias("weekday"),
        weekofyear("day").alias("iso_week"),
        semester("day").alias("semester"),
    )
    return Output(spark, out_dir).replace("daily_demand", series, partition_by=["kind"])


def resource_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear trend to each resource's weekly demand and extrapolate it one week ahead."""
    series = build_daily_series(get_resource_usage(Library(spark, data_dir)))
    weekly = series.groupBy(*RESOURCE_KEYS, week_start("day").alias("monday")).agg(
        F.sum("value").alias("demand")
    )
    indexed = weekly.withColumn(
        "week",
        row_number().over(Window.partitionBy(*RESOURCE_KEYS).orderBy("monday")) - 1,
    )
    trends = indexed.groupBy(*RESOURCE_KEYS).agg(
        count("*").cast("int").alias("weeks"),
        regr_slope("demand", "week").alias("slope"),
        regr_intercept("demand", "week").alias("intercept"),
    )
    projected = col("intercept") + col("slope") * col("weeks")
    slope = comparable("slope")
    return trends.withColumns(
        {
            "next_week": when(projected < 0, 0.0).otherwise(projected),
            "direction": when(slope > 0, "rising")
            .when(slope < 0, "falling")
            .when(slope == 0, "flat"),
        }
    )


def get_gate_usage(library: Library) -> DataFrame:
    """Return one row (kind, resource, user_id, day, value) per gate entry."""
    return _to_usage_records(library.gate_entries, "gate", "ts", lit(1.0))


def get_room_usage(library: Library, seat_unit: int = MINUTE) -> DataFrame:
    """Return one row (kind, resource, user_id, day, value) per seat session, with its full duration in `seat_unit`."""
    return _to_usage_records(
        library.sits, "room", "sit_at", col("duration") / seat_unit
    )


def get_resource_usage(library: Library, seat_unit: int = MINUTE) -> DataFrame:
    """Union gate entries, seat sessions and catalogued book loans as usage records. Null resources become 'unknown'."""
    category_usage = _to_usage_records(
        library.catalogued_loans, "doc_type", "borrowed_at", lit(1.0)
    )
    return (
        get_gate_usage(library)
        .union(get_room_usage(library, seat_unit))
        .union(category_usage)
        .fillna(UNKNOWN, "resource")
    )


def build_daily_series(
    usage: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Sum `usage` to one `value` per non-null resource and day, filling missing days with 0.

    All series of a kind run from `first` to `last`, which default to the kind's earliest and latest day.
    """
    daily_totals = (
        usage.filter(col("resource").isNotNull())
        .groupBy(*RESOURCE_KEYS, "day")
        .agg(F.sum("value").alias("value"))
    )
    daily_totals = materialize(daily_totals)
    kind_window = Window.partitionBy("kind")
    date_ranges = daily_totals.groupBy(*RESOURCE_KEYS).agg(
        (lit(first) if first else F.min(F.min("day")).over(kind_window)).alias("first"),
        (lit(last) if last else F.max(F.max("day")).over(kind_window)).alias("last"),
    )
    date_spine = date_ranges.filter(col("first") <= col("last")).select(
        *RESOURCE_KEYS, explode(sequence("first", "last")).alias("day")
    )
    return date_spine.join(daily_totals, [*RESOURCE_KEYS, "day"], "left").fillna(
        0, "value"
    )


def _to_usage_records(
    records: DataFrame, kind: str, timestamp_col: str, value: Column
) -> DataFrame:
    columns = {
        "kind": lit(kind),
        "resource": col(kind),
        "day": to_date(timestamp_col),
        "value": value,
    }
    return records.withColumns(columns).select(
        *RESOURCE_KEYS, "user_id", "day", "value"
    )
