"""Entry frequency and gate preferences per user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    row_number,
    to_date,
)

from carrel.functions.labels import unpivot
from carrel.functions.numbers import share_of_group
from carrel.functions.times import calendar_buckets
from carrel.operators.lift import with_share_and_lift
from carrel.session import num_partitions_for
from carrel.sources import Library
from carrel.sources.records import valid_passages

# Each gate record expands to at most three rows, one per time grain.
RECORDS_PER_TASK = 500_000


def entry_time_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's entry frequency by hour of day, weekday and week."""
    entry_records = Library(spark, data_dir).raw("entry_records")
    num_partitions = num_partitions_for(spark, entry_records.count(), RECORDS_PER_TASK)
    entries = (
        valid_passages(entry_records)
        .filter("is_entry")
        .select("record_id", "user_id", "ts", to_date("ts").alias("day"))
    )
    # Resent records are exact duplicates, so deduplicating within each user and hour is sufficient.
    hourly = (
        entries.repartition(num_partitions, "user_id", "day")
        .groupBy("user_id", "day", hour("ts"))
        .agg(F.min("ts").alias("ts"), count_distinct("record_id").alias("entries"))
        .withColumn(
            "opens_day",
            row_number().over(Window.partitionBy("user_id", "day").orderBy("ts")) == 1,
        )
    )
    is_new_day = (col("grain") == "hour") | col("opens_day")
    # Each user now has at most one row per calendar hour, so a single shuffle by user covers all remaining steps.
    return (
        hourly.repartition(num_partitions, "user_id")
        .select(
            "*",
            unpivot(
                calendar_buckets("ts", "hour", "weekday", "week"), "grain", "bucket"
            ),
        )
        .groupBy("user_id", "grain", "bucket")
        .agg(
            F.sum("entries").alias("entries"), count_if(is_new_day).alias("active_days")
        )
        .select(
            "user_id",
            "grain",
            "bucket",
            "entries",
            share_of_group("entries", "user_id", "grain").alias("share"),
            "active_days",
            (col("entries") / col("active_days")).alias("entries_per_active_day"),
        )
    )


def entry_location_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's gates by share of entries; `lift` compares that share with the gate's overall share."""
    entries = Library(spark, data_dir).gate_entries
    gate_counts = (
        entries.groupBy("user_id", "gate")
        .agg(count("*").alias("entries"))
        .filter(col("gate").isNotNull())
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("entries"), "gate")
    )
    gate_stats = with_share_and_lift(gate_counts, ["user_id"], "gate", "entries")
    return gate_stats.select(*gate_counts.columns, "share", rank.alias("rank"), "lift")
