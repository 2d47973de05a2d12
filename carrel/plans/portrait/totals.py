"""Per-user entry, loan and seat aggregates, shared by profiling, segmentation and outlier detection.

Each table is aggregated to one row per user before joining. Callers select the totals they need, and Spark prunes
the rest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, hour

from carrel.functions.labels import most_frequent, argmax_name
from carrel.functions.times import HOUR, MINUTE, count_distinct_days
from carrel.session import materialize
from carrel.sources import Library
from carrel.sources.records import renewal_count

# Metrics used to segment and compare patrons.
ACTIVITY_COLUMNS = ("entry_count", "loan_count", "seat_hours")
ZERO_FILL_COLUMNS = (
    *ACTIVITY_COLUMNS,
    "active_days",
    "night_entries",
    "titles",
    "renewals",
    "sit_count",
)

# Hours of the day.
NIGHT_HOURS = range(0, 5)
EARLY_HOURS = range(5, 9)
LATE_HOURS = (*range(20, 24), *NIGHT_HOURS)
TIME_BANDS = {
    "morning": range(5, 12),
    "afternoon": range(12, 18),
    "evening": (*range(18, 24), *NIGHT_HOURS),
}


def count_entries_during(hours: Iterable[int]) -> Column:
    """Return an aggregate expression that counts entries in the given hours of the day."""
    return count_if(hour("ts").isin(*hours))


def entry_totals(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute entry count, active days, time-of-day metrics and `extra_aggs` for each user with an entry."""
    return entries.groupBy("user_id").agg(
        count("*").alias("entry_count"),
        count_distinct_days("ts").alias("active_days"),
        count_entries_during(NIGHT_HOURS).alias("night_entries"),
        (count_entries_during(EARLY_HOURS) / count("*")).alias("early_share"),
        (count_entries_during(LATE_HOURS) / count("*")).alias("night_share"),
        argmax_name(
            {band: count_entries_during(hours) for band, hours in TIME_BANDS.items()}
        ).alias("usual_band"),
        *extra_aggs,
    )


def loan_totals(loans: DataFrame) -> DataFrame:
    """Compute loan count, distinct titles and renewal metrics for each borrower."""
    return (
        loans.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("loan_count"),
            count_distinct("book_id").alias("titles"),
            F.sum(renewal_count()).alias("renewals"),
            avg((renewal_count() > 0).cast("int")).alias("renewed_share"),
        )
    )


def seat_totals(seat_sessions: DataFrame) -> DataFrame:
    """Compute session count, total and mean duration, and most used room for each user with a seat session."""
    return seat_sessions.groupBy("user_id").agg(
        count("*").alias("sit_count"),
        (F.sum("duration") / HOUR).alias("seat_hours"),
        (avg("duration") / MINUTE).alias("mean_sit_minutes"),
        most_frequent("room").alias("top_room"),
    )


def join_patron_totals(patrons: DataFrame, *user_totals: DataFrame) -> DataFrame:
    """Left-join each of `user_totals` onto `patrons`, filling missing counts and sums with 0."""
    for totals in user_totals:
        patrons = patrons.join(totals, "user_id", "left")
    return patrons.fillna(
        0, [name for name in ZERO_FILL_COLUMNS if name in patrons.columns]
    )


def patron_totals(library: Library) -> DataFrame:
    """Return each patron's attributes with their entry, loan and seat totals."""
    totals = (
        entry_totals(library.entries),
        loan_totals(library.loans),
        seat_totals(library.sits),
    )
    return join_patron_totals(library.patrons, *totals)


def patron_activity(library: Library) -> DataFrame:
    """Return each patron's `ACTIVITY_COLUMNS`, materialised for jobs that scan them repeatedly."""
    return materialize(patron_totals(library).select("user_id", *ACTIVITY_COLUMNS))
