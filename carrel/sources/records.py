"""Shared cleaning rules for gate passages, seat records, article visits and loans.

The `valid_*` functions are stateless row-level transformations, so they work on both batch and streaming DataFrames.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from carrel.functions.labels import label
from carrel.functions.times import days_until, exponential_decay, from_micros, to_micros

# Each action's contribution to an article's popularity score (heat). Other actions, such as keep-alives, are not visits.
ACTION_WEIGHTS = {"view": 1, "click": 2}
INTEREST_HALF_LIFE_DAYS = 180


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records. In every log, rows with the same record_id are identical.

    String columns are added to the deduplication key because aggregating them would force a sort. Drop unneeded
    string columns first; other columns are pruned as usual.
    """
    return records.dropDuplicates(
        ["record_id", *(name for name, dtype in records.dtypes if dtype == "string")]
    )


def logged_between(log: DataFrame, after: int, until: int | None = None) -> DataFrame:
    """Return the rows with logged_at in the range (`after`, `until`]. Both bounds are in microseconds."""
    filtered = log.filter(col("logged_at") > from_micros(lit(after)))
    return (
        filtered
        if until is None
        else filtered.filter(col("logged_at") <= from_micros(lit(until)))
    )


def valid_passages(entry_records: DataFrame) -> DataFrame:
    """Return gate records with a user, a timestamp and a direction of 'in' or 'out', adding an `is_entry` flag."""
    return (
        entry_records.withColumns(
            {"gate": label("gate"), "direction": label("direction")}
        )
        .filter(
            col("user_id").isNotNull()
            & col("ts").isNotNull()
            & col("direction").isin("in", "out")
        )
        .withColumn("is_entry", col("direction") == "in")
    )


def sit_duration() -> Column:
    """Return microseconds from sit_at to leave_at as a double, so sums never overflow and are exact up to 285 years."""
    return (to_micros("leave_at") - to_micros("sit_at")).cast("double")


def valid_sits(seat_records: DataFrame) -> DataFrame:
    """Return seat records with a user and a positive duration, adding `start`, `end` and `duration` in microseconds."""
    return seat_records.filter(
        col("user_id").isNotNull() & (col("leave_at") > col("sit_at"))
    ).withColumns(
        {
            "room": label("room"),
            "start": to_micros("sit_at"),
            "end": to_micros("leave_at"),
            "duration": sit_duration(),
        }
    )


def valid_visits(access_log: DataFrame) -> DataFrame:
    """Return views and clicks with a timestamp and an article, adding the action's `weight`. The user may be null."""
    weight = coalesce(
        *[
            when(col("action") == action, value)
            for action, value in ACTION_WEIGHTS.items()
        ]
    )
    return (
        access_log.withColumn("action", label("action"))
        .filter(
            col("ts").isNotNull()
            & col("article_id").isNotNull()
            & col("action").isin(*ACTION_WEIGHTS)
        )
        .withColumn("weight", weight)
    )


def renewal_count() -> Column:
    """Return a loan's renewal count, treating null and negative values as zero."""
    return greatest(col("renewals"), lit(0))


def loan_strength() -> Column:
    """Return a loan's interest score: 1 for the loan plus 0.5 per renewal."""
    return 1 + 0.5 * renewal_count()


def loan_recency_weight(as_of: date) -> Column:
    """Return a loan's exponential time-decay weight on the `as_of` date."""
    return exponential_decay(days_until(as_of, "borrowed_at"), INTEREST_HALF_LIFE_DAYS)


def copy_count() -> Column:
    """Return a book's copy count with a minimum of 1, since a borrowable title must have at least one copy."""
    return greatest(col("copies"), lit(1))
