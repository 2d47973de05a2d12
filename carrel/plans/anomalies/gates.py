"""Detection of long absences and abnormal passages in the gate log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    hour,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from carrel.functions.labels import unpivot
from carrel.functions.pseudonyms import DEMO_KEY, pseudonymize
from carrel.functions.times import HOUR, SECOND, is_before, days_until
from carrel.plans.dates import AS_OF
from carrel.plans.portrait.days import with_previous_passage
from carrel.plans.portrait.totals import NIGHT_HOURS
from carrel.sources import Library, Output
from carrel.sources.records import valid_passages

ABSENT_AFTER_DAYS = 30
MAX_STAY = 16 * HOUR
# A repeated direction within this interval is treated as a duplicate card swipe rather than a missed passage.
SWIPE_TOLERANCE = 60 * SECOND
# Minimum number of events of one type for a high-severity alert.
SEVERE_THRESHOLD = 5


def long_absence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    absent_days: int = ABSENT_AFTER_DAYS,
    gap_days: int = 90,
) -> DataFrame:
    """Return patrons with a long absence, labelled with a `reason`.

    The reason is 'never' (no visits), 'absent' (last visit over `absent_days` ago) or 'past_gap' (an earlier gap
    between visits of over `gap_days`).
    """
    library = Library(spark, data_dir)
    passages = valid_passages(library.raw("entry_records")).filter(
        is_before("ts", as_of)
    )
    # Deduplicate by user and date so that each window partition is bounded by the number of calendar days.
    visit_days = passages.select("user_id", to_date("ts").alias("day")).distinct()
    gap = datediff("day", lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    user_stats = (
        visit_days.withColumn("gap", gap)
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_day"),
            days_until(as_of, F.max("day")).alias("days_absent"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    reason = (
        when(col("last_day").isNull(), "never")
        .when(col("days_absent") > absent_days, "absent")
        .when(col("longest_gap_days") > gap_days, "past_gap")
    )
    flagged_patrons = library.patrons.join(user_stats, "user_id", "left").filter(
        reason.isNotNull()
    )
    return flagged_patrons.select(
        "user_id", reason.alias("reason"), "last_day", "days_absent", "longest_gap_days"
    )


def abnormal_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_entries: int = 30,
    rare_share: float = 0.02,
) -> DataFrame:
    """Flag out-of-sequence passages, overlong stays and entries at unusual hours, with one row per passage and reason.

    For a user with at least `min_entries` entries, an hour is unusual if it has less than `rare_share` of them.
    """
    passages = Library(spark, data_dir).passages
    total_entries = F.sum("count").over(Window.partitionBy("user_id"))
    rare_hours = (
        passages.filter("is_entry")
        .groupBy("user_id", hour("ts").alias("hour"))
        .count()
        .withColumn(
            "is_rare",
            (total_entries >= min_entries)
            & (col("count") / total_entries < rare_share),
        )
        .filter("is_rare")
    )
    is_entry = col("is_entry")
    conditions = {
        "repeated_entry": is_entry & _is_repeated_direction(),
        "exit_without_entry": ~is_entry
        & (col("previous").isNull() | _is_repeated_direction()),
        "overlong_stay": _ends_overlong_stay(),
        "unusual_hour": is_entry & col("is_rare"),
    }
    return (
        with_previous_passage(passages)
        .withColumn("hour", hour("ts"))
        .join(rare_hours, ["user_id", "hour"], "left")
        .select("*", unpivot(conditions, "reason", "applies"))
        .filter("applies")
        .select(
            "record_id",
            "reason",
            "user_id",
            "ts",
            col("previous.ts").alias("previous_ts"),
        )
    )


def campus_safety_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the `safety_alerts` partition for `as_of`, with the event count and date range per pseudonym and reason.

    The table contains no user ids or personal attributes; re-identifying a patron requires `key`.
    Rerunning the job overwrites that date's partition.
    """
    pseudo_id = pseudonymize("user_id", key)
    day = to_date("ts")
    conditions = {
        "night_entry": col("is_entry") & hour("ts").isin(*NIGHT_HOURS),
        "overlong_stay": _ends_overlong_stay(),
        "broken_sequence": _is_repeated_direction(),
    }
    findings = [
        _finding_struct(
            reason,
            count_if(condition),
            F.min(when(condition, day)),
            F.max(when(condition, day)),
        )
        for reason, condition in conditions.items()
    ]
    is_absent = days_until(as_of, F.max(day)) > ABSENT_AFTER_DAYS
    findings.append(
        _finding_struct("long_absence", is_absent.cast("long"), F.max(day), F.max(day))
    )
    is_severe = (col("reason") == "long_absence") | (col("events") >= SEVERE_THRESHOLD)
    alerts = (
        with_previous_passage(
            Library(spark, data_dir).passages.filter(is_before("ts", as_of))
        )
        .groupBy("user_id")
        .agg(array(*findings).alias("findings"))
        .select(pseudo_id, inline("findings"))
        .filter(col("events") > 0)
        .withColumn("severity", when(is_severe, "high").otherwise("low"))
    )
    return Output(spark, out_dir).replace(f"safety_alerts/as_of={as_of}", alerts)


def demo_safety_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `campus_safety_alerts` with the public demo key. Never use this on real records."""
    return campus_safety_alerts(spark, data_dir, key=DEMO_KEY)


def _is_repeated_direction() -> Column:
    return (col("is_entry") == col("previous.is_entry")) & (
        col("since") > SWIPE_TOLERANCE
    )


def _ends_overlong_stay() -> Column:
    return ~col("is_entry") & col("previous.is_entry") & (col("since") > MAX_STAY)


def _finding_struct(
    reason: str, events: Column, first_day: Column, last_day: Column
) -> Column:
    return struct(
        lit(reason).alias("reason"),
        events.alias("events"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
