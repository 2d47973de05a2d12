"""Incremental refresh of per-user totals, without re-aggregating old records."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    size,
    to_date,
)

from carrel.functions.times import MINUTE, between, month_start
from carrel.operators.joins import join_totals
from carrel.session import run_concurrently
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.receipts import BatchIdStore, fingerprint
from carrel.sources.records import valid_passages, valid_sits

LOGS = ("entry_records", "seat_records")
# `entry_days` stores the distinct dates (at most one element per calendar day) rather than a count, so a date whose
# entries arrive in two batches is not double-counted.
TOTALS_SCHEMA = """user_id bigint, entry_count bigint, entry_days array<date>, first_entry timestamp_ntz,
    last_entry timestamp_ntz, sit_count bigint, duration double"""


def portrait_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge gate and seat records into the `user_totals` table, one batch per `logged_at` month.

    A rerun reads only the IDs of unchanged months, merges new records from changed months, and upserts only the
    affected users. Returns the current totals.
    """
    library = Library(spark, data_dir)
    out = Output(spark, out_dir)
    table = VersionedTable(
        spark, out.path("user_totals"), TOTALS_SCHEMA, keys=["user_id"], max_folders=6
    )
    id_stores = [
        BatchIdStore(spark, out.path(f"_receipts/user_totals/{log}")) for log in LOGS
    ]
    for batch_id, batch_dfs in _monthly_batches([library.raw(log) for log in LOGS]):
        if batch_id not in (committed_batches := set(table.batches())):
            tasks = [
                partial(store.admit, batch_id, df, committed_batches)
                for store, df in zip(id_stores, batch_dfs, strict=True)
            ]
            table.upsert(
                batch_id, merge_totals(table.read(), *run_concurrently(spark, *tasks))
            )
    return table.read().select(
        "user_id",
        "entry_count",
        size("entry_days").cast("long").alias("active_days"),
        "first_entry",
        "last_entry",
        "sit_count",
        (col("duration") / MINUTE).alias("seat_minutes"),
    )


def merge_totals(
    stored_totals: DataFrame, entry_records: DataFrame, seat_records: DataFrame
) -> DataFrame:
    """Return updated totals for the users in a deduplicated batch, treating each record as a partial aggregate."""
    entries = (
        valid_passages(entry_records)
        .filter("is_entry")
        .select(
            "user_id",
            lit(1).alias("entry_count"),
            array(to_date("ts")).alias("entry_days"),
            col("ts").alias("first_entry"),
            col("ts").alias("last_entry"),
        )
    )
    seat_sessions = valid_sits(seat_records).select(
        "user_id", lit(1).alias("sit_count"), "duration"
    )
    increments = entries.unionByName(seat_sessions, allowMissingColumns=True)
    return (
        join_totals(
            stored_totals,
            increments.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        .unionByName(increments)
        .groupBy("user_id")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            array_distinct(flatten(collect_set("entry_days"))).alias("entry_days"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
            F.sum("sit_count").alias("sit_count"),
            F.sum("duration").alias("duration"),
        )
        .fillna(0, ["entry_count", "sit_count", "duration"])
    )


def _monthly_batches(
    logs: Sequence[DataFrame],
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield a fingerprint-based batch ID and each log's rows for every `logged_at` month, oldest first."""
    id_dfs = [
        log.select("record_id", "logged_at", lit(index).alias("log"))
        for index, log in enumerate(logs)
    ]
    monthly_fingerprints = (
        reduce(DataFrame.union, id_dfs)
        .groupBy(month_start("logged_at"))
        .agg(fingerprint("log", "record_id"))
    )
    for month, digest in sorted(monthly_fingerprints.collect()):
        in_month = between(
            "logged_at", month, (month + timedelta(days=31)).replace(day=1)
        )
        yield f"{month}_{digest}", [log.filter(in_month) for log in logs]
