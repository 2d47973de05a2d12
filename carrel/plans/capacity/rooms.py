"""Reading room occupancy, utilisation and opening hours recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    lag,
    last_day,
    lead,
    least,
    lit,
    make_ym_interval,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.times import DAY, HOUR, MINUTE, from_micros, month_start, weekday
from carrel.operators.intervals import (
    fold_into_cycle,
    peak_concurrency,
    split_into_slots,
)
from carrel.session import materialize
from carrel.sources import Library, Output
from carrel.sources.records import valid_sits

HOURS_PER_WEEK = 7 * 24
PERCENTILES = (50, 90, 99)
# Load thresholds for closing an hour and for extending opening hours, as fractions of the room's busiest hour.
CLOSE_THRESHOLD = 0.1
EXTEND_THRESHOLD = 0.5


def room_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seat session count, distinct users, and mean and peak occupancy per room and clock hour."""
    segments = split_into_slots(
        Library(spark, data_dir).sits.fillna(UNKNOWN, "room"), HOUR
    )
    keys = ["room", "slot"]
    hourly_stats = segments.groupBy(*keys).agg(
        count("*").alias("sits"),
        count_distinct("user_id").alias("users"),
        (F.sum((col("end") - col("start")).cast("double")) / HOUR).alias(
            "mean_occupancy"
        ),
    )
    return hourly_stats.join(peak_concurrency(segments, keys), keys).select(
        "room",
        from_micros(col("slot") * HOUR).alias("hour_start"),
        "sits",
        "users",
        "mean_occupancy",
        col("peak").alias("peak_occupancy"),
    )


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seat hours used during and outside opening hours, and capacity utilisation, per room and month."""
    library = Library(spark, data_dir)
    opens = least(greatest("opens_hour", lit(0)), lit(24)).cast("long")
    closes = least(greatest("closes_hour", opens), lit(24))
    rooms = library.rooms.select("room", opens.alias("opens"), closes.alias("closes"))

    # Duplicates do not affect the date bounds or distinct seat counts, so skip the deduplication shuffle for both.
    raw_sessions = valid_sits(library.raw("seat_records"))
    first_date, last_date = _date_bounds(raw_sessions)
    months = sequence(
        month_start(first_date), month_start(last_date), make_ym_interval(months=lit(1))
    )
    days = (
        datediff(
            least(last_day("month_start"), last_date),
            greatest("month_start", first_date),
        )
        + 1
    )
    monthly_open_hours = rooms.withColumn("month_start", explode(months)).withColumn(
        "open_hours", (col("closes") - col("opens")) * days
    )
    return (
        monthly_open_hours.join(seats_per_room(raw_sessions), "room", "left")
        .join(_monthly_usage(library.sits, rooms), ["room", "month_start"], "left")
        .fillna(0)
        .select(
            "room", "month_start", "seats", "open_hours", "used_hours", "after_hours"
        )
        .withColumn(
            "utilisation", try_divide("used_hours", col("seats") * col("open_hours"))
        )
    )


def approx_seat_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of seat session duration per room and month, with at most 0.1% rank error."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        Library(spark, data_dir)
        .sits.fillna(UNKNOWN, "room")
        .groupBy("room", month_start("sit_at").alias("month_start"))
        .agg(
            count("*").alias("sits"),
            percentile_approx(col("duration") / MINUTE, probabilities, 1000).alias(
                "at"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(PERCENTILES)), "at")).alias(
                "percent", "minutes"
            ),
        )
        .select("room", "month_start", "percent", "sits", "minutes")
    )


def opening_hours_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    close_below: float = CLOSE_THRESHOLD,
    extend_from: float = EXTEND_THRESHOLD,
) -> DataFrame:
    """Write `opening_hours_advice`: a 'close', 'extend' or 'keep' recommendation per room and hour of the week."""
    library = Library(spark, data_dir)
    advice = recommend_opening_hours(
        library.sits, library.rooms, close_below, extend_from
    )
    return Output(spark, out_dir).replace("opening_hours_advice", advice)


def recommend_opening_hours(
    seat_sessions: DataFrame,
    rooms: DataFrame,
    close_below: float = CLOSE_THRESHOLD,
    extend_from: float = EXTEND_THRESHOLD,
    growth: Column | float = 1.0,
) -> DataFrame:
    """Recommend closing open hours with low load and extending into closed hours adjacent to a busy open hour.

    An hour's load is its mean occupancy relative to the room's busiest hour, multiplied by the expected `growth`.
    """
    day_window = Window.partitionBy("room", "weekday").orderBy("hour")
    load = growth * try_divide(
        "mean_occupancy", F.max("mean_occupancy").over(Window.partitionBy("room"))
    )
    is_open = col("is_open")
    is_busy = col("is_open") & (col("relative_load") >= extend_from)
    advice = (
        when(is_open & (col("relative_load") < close_below), "close")
        .when(
            ~is_open & (lag(is_busy).over(day_window) | lead(is_busy).over(day_window)),
            "extend",
        )
        .otherwise("keep")
    )
    return (
        _weekly_occupancy(seat_sessions, rooms)
        .select(
            "room",
            "weekday",
            "hour",
            "mean_occupancy",
            coalesce(load, lit(0.0)).alias("relative_load"),
            (
                (col("opens_hour") <= col("hour")) & (col("hour") < col("closes_hour"))
            ).alias("is_open"),
        )
        .withColumn("advice", advice)
    )


def seats_per_room(seat_sessions: DataFrame) -> DataFrame:
    """Count the distinct `seats` used in each room."""
    return seat_sessions.groupBy("room").agg(count_distinct("seat_id").alias("seats"))


def _date_bounds(seat_sessions: DataFrame) -> tuple[Column, Column]:
    """Return the earliest `sit_at` and latest `leave_at` as date literals, or nulls if the input is empty."""
    first_date, last_date = seat_sessions.agg(
        to_date(F.min("sit_at")), to_date(F.max("leave_at"))
    ).first()
    return lit(first_date).cast("date"), lit(last_date).cast("date")


def _monthly_usage(seat_sessions: DataFrame, rooms: DataFrame) -> DataFrame:
    midnight = col("slot") * DAY
    opens_at = midnight + col("opens") * HOUR
    closes_at = midnight + col("closes") * HOUR
    open_overlap = greatest(
        least("end", closes_at) - greatest("start", opens_at), lit(0)
    ).cast("double")
    return (
        split_into_slots(seat_sessions.join(rooms, "room"), DAY)
        .groupBy("room", month_start(from_micros(midnight)).alias("month_start"))
        .agg(
            (F.sum(open_overlap) / HOUR).alias("used_hours"),
            (F.sum(col("end") - col("start") - open_overlap) / HOUR).alias(
                "after_hours"
            ),
        )
    )


def _weekly_occupancy(seat_sessions: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute mean occupancy per room, weekday and hour over the full date range of `seat_sessions`."""
    slot_start = from_micros(col("slot") * HOUR)
    usage = materialize(
        fold_into_cycle(seat_sessions, HOUR, HOURS_PER_WEEK)
        .groupBy(
            "room", weekday(slot_start).alias("weekday"), hour(slot_start).alias("hour")
        )
        .agg(
            F.sum("overlap").alias("time"),
            F.min("sit_at").alias("sit_at"),
            F.max("leave_at").alias("leave_at"),
        )
    )
    first_date, last_date = _date_bounds(usage)
    weekday_occurrences = (
        floor(
            (
                datediff(last_date, first_date)
                - pmod(col("weekday") - weekday(first_date), lit(7))
            )
            / 7
        )
        + 1
    )
    return (
        rooms.withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(usage, ["room", "weekday", "hour"], "left")
        .withColumn(
            "mean_occupancy",
            coalesce(try_divide(col("time") / HOUR, weekday_occurrences), lit(0.0)),
        )
    )
