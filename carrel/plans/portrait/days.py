"""Daily library activity per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, to_date, when

from carrel.functions.numbers import sum_if
from carrel.functions.times import MINUTE, to_micros
from carrel.operators.ordered import with_previous
from carrel.sources import Library


def daily_behaviour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last gate passage, time in the building, study time and rooms used per user and day."""
    library = Library(spark, data_dir)
    daily_stats = _daily_gate_stats(library.passages).join(
        _daily_seat_stats(library.sits), ["user_id", "day"], "full"
    )
    return daily_stats.fillna(
        0, ["entries", "inside_minutes", "study_minutes", "areas"]
    )


def with_previous_passage(passages: DataFrame) -> DataFrame:
    """Add the user's `previous` gate passage (ts, is_entry) and the elapsed microseconds (`since`) to each passage."""
    projected = passages.select("record_id", "user_id", "ts", "is_entry")
    lagged = with_previous(projected, ["user_id"], ["ts", "record_id"], ["is_entry"])
    return lagged.withColumn("since", to_micros("ts") - to_micros("previous.ts"))


def _daily_gate_stats(passages: DataFrame) -> DataFrame:
    day = to_date("ts")
    is_same_day_exit = (
        ~col("is_entry") & col("previous.is_entry") & (to_date("previous.ts") == day)
    )
    return (
        with_previous_passage(passages)
        .groupBy("user_id", day.alias("day"))
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count_if("is_entry").alias("entries"),
            (sum_if(is_same_day_exit, col("since")) / MINUTE).alias("inside_minutes"),
        )
    )


def _daily_seat_stats(seat_sessions: DataFrame) -> DataFrame:
    by_room = seat_sessions.groupBy(
        "user_id", to_date("sit_at").alias("day"), "room"
    ).agg(F.sum("duration").alias("duration"))
    room_sort_key = when(col("room").isNotNull(), struct(-col("duration"), "room"))
    return by_room.groupBy("user_id", "day").agg(
        (F.sum("duration") / MINUTE).alias("study_minutes"),
        count("room").cast("int").alias("areas"),
        min_by("room", room_sort_key).alias("main_area"),
    )
