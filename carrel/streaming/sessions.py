"""Incremental, gap-based sessionization of streaming seat records into study sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carrel.functions.times import MINUTE, from_micros, to_micros
from carrel.operators.intervals import merge_intervals
from carrel.operators.joins import join_totals
from carrel.session import materialize
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.records import valid_sits
from carrel.streaming.feed import REPLAY_DELIVERIES, Consumer, replay

SESSION_SCHEMA = """user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, sits bigint,
    seat_minutes double"""
SESSION_KEYS = ["user_id", "session_start", "session_end"]
MAX_SESSION_GAP = 30 * MINUTE


def stream_study_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Stream seat records into `study_sessions`, sessionizing per user with a maximum gap of 30 minutes."""
    output = Output(spark, out_dir)
    session_table = VersionedTable(
        spark, output.path("study_sessions"), SESSION_SCHEMA, SESSION_KEYS
    )
    replay(
        Library(spark, data_dir),
        session_consumer(session_table),
        output,
        "study_sessions",
        deliveries,
    )
    return session_table.read()


def session_consumer(session_table: VersionedTable) -> Consumer:
    """Build a consumer that merges each batch with the existing sessions it could affect.

    State is kept in the table rather than in a watermarked session window, so a seat record can extend or merge
    sessions no matter how late it arrives.
    """

    def merge_batch(seat_records: DataFrame, batch_id: str) -> None:
        cutoff = from_micros(
            lit(seat_records.agg(F.min("start")).first()[0] - MAX_SESSION_GAP)
        )
        candidates = session_table.read().filter(col("session_end") >= cutoff)
        users = seat_records.select("user_id").distinct()
        existing = materialize(join_totals(candidates, users, "user_id", "left_semi"))
        session_table.upsert(
            batch_id, merge_sessions(existing, seat_records), removed=existing
        )

    return Consumer("seat_records", valid_sits, merge_batch, adds_up=True)


def merge_sessions(sessions: DataFrame, seat_records: DataFrame) -> DataFrame:
    """Merge new `seat_records` into existing `sessions` and return the resulting sessions."""
    existing = sessions.withColumns(
        {"start": to_micros("session_start"), "end": to_micros("session_end")}
    )
    incoming = seat_records.withColumns(
        {"sits": lit(1), "seat_minutes": col("duration") / MINUTE}
    )
    intervals = existing.unionByName(incoming, allowMissingColumns=True)
    merged = merge_intervals(
        intervals, ["user_id"], MAX_SESSION_GAP, ["sits", "seat_minutes"]
    )
    ts_cols = {
        "session_start": from_micros(col("start")),
        "session_end": from_micros(col("end")),
    }
    return merged.withColumns(ts_cols).select(*sessions.columns)
