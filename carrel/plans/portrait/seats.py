"""Seat usage and room preferences per user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)

from carrel.functions.numbers import share_of_group
from carrel.functions.times import MINUTE, week_start
from carrel.operators.quantiles import compute_medians
from carrel.sources import Library


def seat_usage_portrait(
    spark: SparkSession, data_dir: str, *, rooms_listed: int = 3
) -> DataFrame:
    """Summarise each user's seat session durations, weekly rate from first to last session, and most used rooms."""
    seat_sessions = Library(spark, data_dir).sits
    by_room = seat_sessions.groupBy("user_id", "room").agg(
        count("*").alias("sits"),
        F.sum("duration").alias("duration"),
        F.max("duration").alias("longest"),
        F.min("sit_at").alias("first"),
        F.max("sit_at").alias("last"),
    )
    room_sort_key = when(col("room").isNotNull(), struct(-col("sits"), "room"))
    user_stats = by_room.groupBy("user_id").agg(
        F.sum("sits").alias("sits"),
        (F.sum("duration") / MINUTE).alias("total_minutes"),
        (F.max("longest") / MINUTE).alias("max_minutes"),
        (datediff(week_start(F.max("last")), week_start(F.min("first"))) / 7 + 1).alias(
            "weeks"
        ),
        sort_array(collect_list(room_sort_key)).alias("rooms"),
    )
    return user_stats.join(
        compute_medians(seat_sessions, ["user_id"], "duration"), "user_id"
    ).select(
        "user_id",
        "sits",
        "total_minutes",
        (col("total_minutes") / col("sits")).alias("mean_minutes"),
        (col("median") / MINUTE).alias("median_minutes"),
        "max_minutes",
        (col("sits") / col("weeks")).alias("sits_per_week"),
        F.slice("rooms.room", 1, rooms_listed).alias("top_rooms"),
    )


def room_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's reading room shares and ranks, by seat session count and by time spent."""

    def rank_by(metric_col: str) -> Column:
        return row_number().over(
            Window.partitionBy("user_id").orderBy(desc(metric_col), "room")
        )

    return (
        Library(spark, data_dir)
        .sits.filter(col("room").isNotNull())
        .groupBy("user_id", "room")
        .agg(count("*").alias("sits"), (F.sum("duration") / MINUTE).alias("minutes"))
        .withColumns(
            {
                "sit_share": share_of_group("sits", "user_id"),
                "minute_share": share_of_group("minutes", "user_id"),
                "rank_by_sits": rank_by("sits"),
                "rank_by_minutes": rank_by("minutes"),
            }
        )
    )
