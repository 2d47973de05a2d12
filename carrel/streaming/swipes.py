"""Deduplicate the gate stream by removing redelivered records and double swipes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
)

from carrel.functions.times import SECOND, to_micros, slot_index
from carrel.session import materialize
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.records import valid_passages
from carrel.streaming.feed import REPLAY_DELIVERIES, Consumer, replay

# A passage is a double swipe if it follows another with the same user, gate and direction by at most this interval.
DOUBLE_SWIPE_WINDOW = 30 * SECOND

# Events are bucketed into slots of DOUBLE_SWIPE_WINDOW. Only the first passage in a slot can be kept, depending on the
# last passage in the previous slot. State is therefore bounded to one row per slot, even for a heavily shared card.
SWIPE_SCHEMA = """user_id bigint, gate string, direction string, slot bigint, record_id bigint, ts timestamp_ntz,
    last_ts timestamp_ntz, is_double boolean"""
SWIPE_KEYS = ["user_id", "gate", "direction", "slot"]


def stream_gate_deduplication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Stream the gate log into `swipes` and return the passages, excluding redelivered records and double swipes."""
    output = Output(spark, out_dir)
    swipe_table = VersionedTable(spark, output.path("swipes"), SWIPE_SCHEMA, SWIPE_KEYS)
    replay(
        Library(spark, data_dir),
        swipe_consumer(swipe_table),
        output,
        "swipes",
        deliveries,
    )
    return deduplicated_passages(swipe_table)


def deduplicated_passages(swipe_table: VersionedTable) -> DataFrame:
    """Return the deduplicated passages as of the latest batch."""
    return (
        swipe_table.read()
        .filter(~col("is_double"))
        .select("record_id", "user_id", "ts", "gate", "direction")
    )


def swipe_consumer(swipe_table: VersionedTable) -> Consumer:
    """Build a consumer that recomputes `is_double` for each slot in a batch and for the slot after it.

    A late passage can turn the next slot's first passage into a double swipe. Slots store only min/max aggregates,
    so reprocessing a record is idempotent.
    """

    def merge_batch(passages: DataFrame, batch_id: str) -> None:
        incoming = passages.withColumns(
            {
                "slot": slot_index(to_micros("ts"), DOUBLE_SWIPE_WINDOW),
                "last_ts": col("ts"),
            }
        )
        affected_keys = incoming.select(
            explode(array(*map(_slot_key, (-1, 0, 1)))).alias("touched")
        ).distinct()
        recent_slots = swipe_table.read().filter(
            col("slot") >= incoming.agg(F.min("slot")).first()[0] - 1
        )
        existing = recent_slots.join(
            affected_keys, _slot_key(0) == col("touched"), "left_semi"
        )
        slots = materialize(
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*SWIPE_KEYS)
            .agg(
                min_by("record_id", struct("ts", "record_id")).alias("record_id"),
                F.min("ts").alias("ts"),
                F.max("last_ts").alias("last_ts"),
                bool_or("is_double").alias("is_double"),
            )
        )
        previous_slots = slots.select(
            _slot_key(1).alias("next"), col("last_ts").alias("earlier_ts")
        )
        # New passages can only shorten gaps, so an existing double-swipe flag is never cleared.
        is_double = col("is_double") | (
            to_micros("ts") - to_micros("earlier_ts") <= DOUBLE_SWIPE_WINDOW
        )
        with_previous = slots.join(previous_slots, _slot_key(0) == col("next"), "left")
        swipe_table.upsert(
            batch_id,
            with_previous.withColumn("is_double", coalesce(is_double, lit(False))),
        )

    return Consumer(
        "entry_records",
        lambda log: valid_passages(log).drop("logged_at", "is_entry"),
        merge_batch,
    )


def _slot_key(slots_later: int) -> Column:
    """Return the slot's join key, offset by `slots_later`. Using a struct makes null gates compare as equal."""
    return struct(
        "user_id", "gate", "direction", (col("slot") + slots_later).alias("slot")
    )
