"""Possible seating environment issues, inferred from breaks between seat sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from carrel.functions.times import DAY, MINUTE, slot_index
from carrel.operators.ordered import with_previous
from carrel.operators.quantiles import compute_medians
from carrel.plans.portrait.totals import seat_totals
from carrel.session import materialize
from carrel.sources import Library, Output


def seat_environment_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    short_minutes: float = 15.0
) -> DataFrame:
    """Write `seat_issues`, which flags frequent seat users with short breaks, and its summary `room_issues`."""
    output = Output(spark, out_dir)
    seat_sessions = materialize(
        Library(spark, data_dir).sits.select(
            "record_id", "user_id", "room", "start", "end", "duration"
        )
    )
    user_stats = materialize(
        seat_totals(seat_sessions)
        .join(compute_medians(seat_sessions, ["user_id"], "duration"), "user_id")
        .join(seat_break_stats(seat_sessions), "user_id", "left")
        .select(
            "user_id",
            col("sit_count").alias("sits"),
            coalesce("breaks", lit(0)).alias("breaks"),
            "median_away_minutes",
            (col("median") / MINUTE).alias("median_stay_minutes"),
            col("top_room").alias("main_room"),
        )
    )
    is_frequent = (
        col("sits") >= compute_medians(user_stats, [], "sits").first()["median"]
    )
    has_short_breaks = (col("breaks") > 0) & (
        col("median_away_minutes") <= short_minutes
    )
    flags = {"frequent": is_frequent, "possible_issue": is_frequent & has_short_breaks}
    seat_issues = output.replace("seat_issues", user_stats.withColumns(flags))
    by_room = seat_issues.groupBy("main_room").agg(
        count("*").alias("users"),
        count_if("possible_issue").alias("flagged_users"),
        (count_if("possible_issue") / count("*")).alias("flagged_share"),
    )
    output.replace("room_issues", by_room)
    return seat_issues


def seat_break_stats(seat_sessions: DataFrame) -> DataFrame:
    """Return the count and median minutes of same-day breaks between seat sessions, for each user who has any."""
    order_cols = ["start", "record_id"]
    lagged = with_previous(
        seat_sessions.select("user_id", *order_cols, "end"),
        ["user_id"],
        order_cols,
        ["end"],
    )
    previous_end = col("previous.end")
    start = col("start")
    is_break = (start > previous_end) & (
        slot_index(start, DAY) == slot_index(previous_end, DAY)
    )
    breaks = lagged.filter(is_break).select(
        "user_id", (start - previous_end).alias("away")
    )
    return compute_medians(materialize(breaks), ["user_id"], "away").select(
        "user_id",
        col("observations").alias("breaks"),
        (col("median") / MINUTE).alias("median_away_minutes"),
    )
