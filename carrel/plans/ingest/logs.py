"""Ingest the gate and seat logs into tables partitioned by day, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, to_date, when

from carrel.functions.labels import label
from carrel.functions.times import MINUTE, month_start
from carrel.session import materialize
from carrel.sources import Library, Output
from carrel.sources.records import deduplicate_records, sit_duration

CLEAN = "clean"


def entry_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the gate log into `passages`, partitioned by event date, and invalid rows into `passages_quarantine`.

    Records are merged on `record_id`, so overlapping batches and reruns are safe. Returns the union of both tables.
    """
    library = Library(spark, data_dir)
    records = classify_gate_records(library.raw("entry_records"), library.patrons)
    return _write_clean_and_quarantine(
        records, Output(spark, out_dir), "passages"
    ).drop("logged_at")


def seat_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_minutes: float = 720.0,
) -> DataFrame:
    """Load seat records into `sits`, partitioned by day, and invalid or incomplete ones into `sits_quarantine`.

    `bounded_minutes` caps a session at `max_minutes` to handle missed check-outs. Returns the union of both tables.
    """
    library = Library(spark, data_dir)
    records = classify_seat_records(
        library.raw("seat_records"), library.rooms, max_minutes
    )
    return _write_clean_and_quarantine(records, Output(spark, out_dir), "sits").drop(
        "seat_id", "sit_at", "leave_at", "logged_at"
    )


def classify_gate_records(entry_records: DataFrame, patrons: DataFrame) -> DataFrame:
    """Deduplicate gate records and add an occurrence count, a registered-user flag and a validation status."""
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("ts").isNull(), "no_time")
        .when(col("direction").isin("in", "out"), CLEAN)
        .otherwise("bad_direction")
    )
    grouped = entry_records.groupBy(
        "record_id", "user_id", "ts", label("gate"), label("direction"), "logged_at"
    )
    return (
        grouped.count()
        .join(patrons.select("user_id", lit(True).alias("found")), "user_id", "left")
        .select(
            "record_id",
            "user_id",
            "ts",
            to_date("ts").alias("day"),
            "gate",
            "direction",
            col("found").isNotNull().alias("registered"),
            col("count").alias("deliveries"),
            status.alias("status"),
            "logged_at",
        )
    )


def classify_seat_records(
    seat_records: DataFrame, rooms: DataFrame, max_minutes: float
) -> DataFrame:
    """Deduplicate seat records and add a known-room flag, a validation status and, if valid, the minutes seated."""
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("sit_at").isNull(), "no_start")
        .when(col("leave_at").isNull(), "no_end")
        .when(col("leave_at") <= col("sit_at"), "bad_duration")
        .otherwise(CLEAN)
    )
    minutes = sit_duration() / MINUTE
    records = deduplicate_records(seat_records).withColumn("room", label("room"))
    return records.join(
        rooms.select("room", lit(True).alias("found")), "room", "left"
    ).select(
        "record_id",
        "user_id",
        "room",
        col("found").isNotNull().alias("known_room"),
        "seat_id",
        "sit_at",
        "leave_at",
        to_date("sit_at").alias("day"),
        when(status == CLEAN, minutes).alias("minutes"),
        when(status == CLEAN, least(minutes, lit(max_minutes))).alias(
            "bounded_minutes"
        ),
        status.alias("status"),
        "logged_at",
    )


def _write_clean_and_quarantine(
    records: DataFrame, output: Output, table_name: str
) -> DataFrame:
    records = materialize(records)
    is_clean = col("status") == CLEAN
    clean = output.merge(
        table_name, records.filter(is_clean), key="record_id", partition="day"
    )
    # Partition rejected rows by log month because `day` may be null, while `logged_at` is always set.
    rejected = records.filter(~is_clean).withColumn(
        "logged_month", month_start("logged_at")
    )
    quarantine = output.merge(
        f"{table_name}_quarantine", rejected, key="record_id", partition="logged_month"
    )
    return clean.unionByName(quarantine.drop("logged_month"))
