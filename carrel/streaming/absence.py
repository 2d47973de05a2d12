"""Open and close absence alerts for inactive users based on the gate stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when

from carrel.functions.times import DAY, from_micros, to_micros
from carrel.operators.intervals import merge_intervals
from carrel.operators.joins import join_totals
from carrel.session import materialize
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.records import valid_passages
from carrel.streaming.feed import REPLAY_DELIVERIES, Consumer, replay

ABSENCE_THRESHOLD = 30 * DAY
# One row per activity period (spell): a user's consecutive passages with no gap over ABSENCE_THRESHOLD, so at most
# about a dozen rows per user per year. A non-null `status` means the period ended in an alert.
SPELL_SCHEMA = """user_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, alert_at timestamp_ntz,
    returned_at timestamp_ntz, status string"""
SPELL_KEYS = ["user_id", "first_seen"]


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Stream the gate log into `presence` and return an alert for each user absence longer than 30 days."""
    output = Output(spark, out_dir)
    presence_table = VersionedTable(
        spark, output.path("presence"), SPELL_SCHEMA, SPELL_KEYS
    )
    replay(
        Library(spark, data_dir),
        absence_consumer(presence_table),
        output,
        "presence",
        deliveries,
    )
    return absence_alerts(presence_table)


def absence_alerts(presence_table: VersionedTable) -> DataFrame:
    """Return the alerts as of the latest batch: 'open' while the user is absent, 'closed' once they have returned."""
    return presence_table.read().filter(col("status").isNotNull()).drop("first_seen")


def absence_consumer(presence_table: VersionedTable) -> Consumer:
    """Build a consumer that recomputes activity periods for users in the batch or newly past the absence threshold.

    Absence is measured against the maximum event time across all users. Alerts are therefore raised even for users
    with no new events, and retracted when a late-arriving passage fills the gap.
    """

    def merge_batch(passages: DataFrame, batch_id: str) -> None:
        existing = presence_table.read().withColumns(
            {"start": to_micros("first_seen"), "end": to_micros("last_seen")}
        )
        incoming = passages.select(
            "user_id", to_micros("ts").alias("start"), to_micros("ts").alias("end")
        )
        (max_event_time,) = (
            existing.select("end")
            .union(incoming.select("end"))
            .agg(F.max("end"))
            .first()
        )
        alert_at = col("end") + ABSENCE_THRESHOLD
        newly_absent = existing.filter(
            col("status").isNull() & (alert_at < max_event_time)
        )
        affected_users = (
            incoming.select("user_id").union(newly_absent.select("user_id")).distinct()
        )
        to_replace = materialize(
            join_totals(existing, affected_users, "user_id", "left_semi")
        )
        returned_at = lead("start").over(Window.partitionBy("user_id").orderBy("start"))
        status = when(returned_at.isNotNull(), "closed").when(
            alert_at < max_event_time, "open"
        )
        ts_cols = map(from_micros, (col("start"), col("end"), alert_at, returned_at))
        merged = merge_intervals(
            incoming.union(to_replace.select(*incoming.columns)),
            ["user_id"],
            ABSENCE_THRESHOLD,
        )
        presence_table.upsert(
            batch_id,
            merged.select("user_id", *ts_cols, status).toDF(*presence_table.columns),
            removed=to_replace,
        )

    return Consumer(
        "entry_records",
        lambda log: valid_passages(log).select("user_id", "ts"),
        merge_batch,
    )
