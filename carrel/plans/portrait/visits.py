"""Sessionisation of gate passages into library visits, with the seat and loan activity during each visit.

A range join of visits to seat sessions and loans would be quadratic for a shared card. Instead, each user's events
are unioned into one timeline, where two running counts identify the current visit and whether the user is seated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, lit, stack, when

from carrel.functions.numbers import sum_if
from carrel.functions.times import MINUTE, from_micros, to_micros
from carrel.operators.ordered import with_running_totals
from carrel.plans.portrait.days import with_previous_passage
from carrel.session import materialize
from carrel.sources import Library, Output

# Tie-break order for events with the same timestamp, which makes visits and seat sessions half-open: [start, end).
LEAVE, RISE, ENTER, SIT, BORROW, RETURN = range(6)


def library_visit_fusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `library_visits`: each entry directly followed by an exit, with the seat and loan activity in between.

    `activity` classifies the visit as 'study', 'lending', 'both' or 'other'. `visit_coverage` reports how many
    passages, seat sessions and loans match no visit.
    """
    library = Library(spark, data_dir)
    out = Output(spark, out_dir)
    timeline = materialize(_build_timeline(library))
    has_seat_use = col("sits") > 0
    has_lending = col("borrowed") + col("returned") > 0
    activity = (
        when(has_seat_use & has_lending, "both")
        .when(has_seat_use, "study")
        .when(has_lending, "lending")
        .otherwise("other")
    )
    visits = out.replace(
        "library_visits", _aggregate_visits(timeline).withColumn("activity", activity)
    )
    out.replace("visit_coverage", _visit_coverage(library, timeline, visits))
    return visits


def _is_event(*event_types: int) -> Column:
    return col("event").isin(*event_types)


def _build_timeline(library: Library) -> DataFrame:
    """Union all events, with running counts of entries and exits (`crossings`) and open seat sessions (`seated`)."""

    def to_events(
        records: DataFrame, id_col: str, timestamps: dict[int, Column | str]
    ) -> DataFrame:
        stack_args = [
            arg
            for event_type, timestamp in timestamps.items()
            for arg in (lit(event_type), timestamp)
        ]
        return records.select(
            "user_id",
            col(id_col).alias("id"),
            stack(lit(2), *stack_args).alias("event", "instant"),
        )

    exits = with_previous_passage(library.passages).filter(
        ~col("is_entry") & col("previous.is_entry") & (col("since") > 0)
    )
    events = (
        to_events(
            exits,
            "previous.record_id",
            {ENTER: to_micros("previous.ts"), LEAVE: to_micros("ts")},
        )
        .union(to_events(library.sits, "record_id", {SIT: "start", RISE: "end"}))
        .union(
            to_events(
                library.loans,
                "loan_id",
                {BORROW: to_micros("borrowed_at"), RETURN: to_micros("returned_at")},
            )
        )
    )
    deltas = {
        "crossings": _is_event(ENTER, LEAVE).cast("int"),
        "seated": _is_event(SIT).cast("int") - _is_event(RISE).cast("int"),
    }
    timeline = with_running_totals(
        events.dropna(), ["user_id"], ["instant", "event", "id"], deltas
    )
    return timeline.select(*events.columns, *deltas)


def _aggregate_visits(timeline: DataFrame) -> DataFrame:
    open_sessions = col("seated")
    timestamp = col("instant").cast("decimal(20)")
    is_seated_start = (_is_event(ENTER) & (open_sessions > 0)) | (
        _is_event(SIT) & (open_sessions == 1)
    )
    is_seated_end = (_is_event(LEAVE) & (open_sessions > 0)) | (
        _is_event(RISE) & (open_sessions == 0)
    )
    seated_micros = sum_if(is_seated_end, timestamp) - sum_if(
        is_seated_start, timestamp
    )
    return (
        timeline.filter((col("crossings") % 2 == 1) | _is_event(LEAVE))
        .groupBy("user_id", ceil(col("crossings") / 2))
        .agg(
            F.max(when(_is_event(ENTER), col("id"))).alias("record_id"),
            from_micros(F.min("instant")).alias("entered_at"),
            from_micros(F.max("instant")).alias("left_at"),
            (sum_if(_is_event(ENTER), open_sessions) + count_if(_is_event(SIT))).alias(
                "sits"
            ),
            (seated_micros.cast("double") / MINUTE).alias("seated_minutes"),
            count_if(_is_event(BORROW)).alias("borrowed"),
            count_if(_is_event(RETURN)).alias("returned"),
        )
        .select(
            "record_id",
            "user_id",
            "entered_at",
            "left_at",
            "sits",
            "seated_minutes",
            "borrowed",
            "returned",
        )
    )


def _visit_coverage(
    library: Library, timeline: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count all records and those matching no visit, per record type. Loans are matched on their borrow time."""
    is_outside = (F.min("crossings") == F.max("crossings")) & (
        F.min("crossings") % 2 == 0
    )
    seat_sessions = (
        timeline.filter(_is_event(SIT, RISE))
        .groupBy("id")
        .agg(is_outside.alias("is_outside"))
    )
    visit_count, matched_loan_count = visits.agg(
        count("*"), coalesce(F.sum("borrowed"), lit(0))
    ).first()
    return (
        library.passages.agg(lit("passages"), count("*"), count("*") - 2 * visit_count)
        .union(seat_sessions.agg(lit("sits"), count("*"), count_if("is_outside")))
        .union(
            library.loans.agg(lit("loans"), count("*"), count("*") - matched_loan_count)
        )
        .toDF("kind", "records", "without_visit")
    )
