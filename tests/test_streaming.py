"""Test streaming jobs against restarts, varying batch boundaries, late data and redelivered records."""

import pytest

from carrel.sources import Library, Output, VersionedTable
from carrel.streaming import (
    stream_absence_alerts,
    stream_article_traffic,
    stream_gate_deduplication,
    stream_study_sessions,
)
from carrel.streaming.feed import Consumer, replay, start_merge_stream
from carrel.streaming.sessions import SESSION_KEYS, SESSION_SCHEMA, session_consumer
from tests.support import (
    assert_matches_sql_definition,
    at,
    gate_record,
    rows,
    seat_record,
    stopping_at,
)

STREAMS = [
    stream_absence_alerts,
    stream_article_traffic,
    stream_gate_deduplication,
    stream_study_sessions,
]


@pytest.mark.parametrize("job", STREAMS)
def test_restart_after_mid_batch_failure_matches_sql_definition(
    spark, awkward, tmp_path, job
):
    with stopping_at("00000001"):
        job(spark, awkward, str(tmp_path), deliveries=5)
    assert_matches_sql_definition(
        job, job(spark, awkward, str(tmp_path), deliveries=2), awkward
    )


def test_late_seat_record_merges_sessions_and_redelivery_is_idempotent(
    spark, library, tmp_path
):
    sessions = VersionedTable(
        spark, str(tmp_path / "sessions"), SESSION_SCHEMA, SESSION_KEYS
    )

    def process_batch(*records: dict) -> list[tuple]:
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        Library(spark, library(seat_records=list(records))).raw(
            "seat_records"
        ).write.mode("append").parquet(input_dir)
        start_merge_stream(
            spark, session_consumer(sessions), input_dir, checkpoint, availableNow=True
        ).awaitTermination()
        return rows(sessions.read().select("sits", "seat_minutes"))

    morning = seat_record(1, 7, "2025-01-06 09:00", "2025-01-06 10:00")
    assert process_batch(
        morning, seat_record(2, 7, "2025-01-06 11:30", "2025-01-06 12:00")
    ) == [(1, 30.0), (1, 60.0)]
    late_record = seat_record(
        3, 7, "2025-01-06 10:30", "2025-01-06 11:00", logged_at="2025-05-01 00:00"
    )
    assert process_batch(morning, late_record) == [(3, 120.0)]
    assert process_batch(morning, late_record) == [(3, 120.0)]
    delayed_batch = [seat_record(4, 7, "2025-01-10 09:00", "2025-01-10 09:05"), morning]
    assert (
        process_batch(*delayed_batch)
        == process_batch(*delayed_batch)
        == [(1, 5.0), (3, 120.0)]
    )


@pytest.mark.parametrize("job", STREAMS)
def test_rerun_ingests_rows_logged_at_or_before_last_merged_timestamp(
    spark, library, tmp_path, job
):
    def write_logs(*timestamps: str) -> str:
        visit = {"article_id": 5, "action": "view"}
        indexed_times = list(enumerate(timestamps))
        return library(
            entry_records=[
                gate_record(i, i, "2024-06-01 09:00" if i else ts, logged_at=ts)
                for i, ts in indexed_times
            ],
            seat_records=[
                seat_record(i, i, "2025-01-09 09:00", ts) for i, ts in indexed_times
            ],
            access_log=[
                {**visit, "record_id": i, "ts": at(ts), "logged_at": at(ts)}
                for i, ts in indexed_times
            ],
        )

    job(spark, write_logs("2025-01-20 09:00"), str(tmp_path), deliveries=1)
    updated_dir = write_logs("2025-01-20 09:00", "2025-01-20 09:00", "2025-01-10 09:00")
    assert_matches_sql_definition(
        job, job(spark, updated_dir, str(tmp_path), deliveries=1), updated_dir
    )


def test_stateful_stream_merges_batches_with_adaptive_execution(
    spark, awkward, tmp_path
):
    aqe_settings = []

    def capture_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    consumer = Consumer(
        "seat_records", lambda df: df.dropDuplicates(["record_id"]), capture_aqe_setting
    )
    replay(
        Library(spark, awkward),
        consumer,
        Output(spark, str(tmp_path)),
        "probe",
        deliveries=2,
    )
    assert aqe_settings == ["true", "true"]


def test_deduplication_keeps_earliest_swipe_when_it_arrives_late(
    spark, library, tmp_path
):
    records = [gate_record(1, 7, "2025-01-06 09:00:40")]
    assert (
        stream_gate_deduplication(spark, library(entry_records=records), str(tmp_path))
        .first()
        .record_id
        == 1
    )
    records.append(
        gate_record(2, 7, "2025-01-06 09:00:10", logged_at="2025-04-01 00:00")
    )
    assert rows(
        stream_gate_deduplication(
            spark, library(entry_records=records), str(tmp_path)
        ).select("record_id")
    ) == [(2,)]


def test_absence_alert_is_opened_then_closed_then_retracted(spark, library, tmp_path):
    records = [gate_record(1, 7, "2025-01-01 09:00")]

    def ingest_and_get_alerts(record: dict) -> list[tuple]:
        records.append(record)
        alerts_df = stream_absence_alerts(
            spark, library(entry_records=records), str(tmp_path), deliveries=1
        )
        return rows(alerts_df.select("user_id", "status"))

    assert ingest_and_get_alerts(gate_record(2, 8, "2025-02-05 09:00")) == [(7, "open")]
    assert ingest_and_get_alerts(gate_record(3, 7, "2025-02-06 09:00")) == [
        (7, "closed")
    ]
    assert (
        ingest_and_get_alerts(
            gate_record(4, 7, "2025-01-20 09:00", logged_at="2025-02-07 09:00")
        )
        == []
    )


def test_visits_logged_over_a_day_late_are_written_to_late_visits(
    spark, library, tmp_path
):
    visit = {"ts": at("2025-01-06 09:10"), "article_id": 5, "action": "click"}
    records = [
        {**visit, "record_id": 1, "logged_at": at("2025-01-07 09:10:00")},
        {**visit, "record_id": 2, "logged_at": at("2025-01-07 09:10:01")},
    ]
    traffic_df = stream_article_traffic(
        spark, library(access_log=records), str(tmp_path), deliveries=2
    )
    assert rows(traffic_df) == [
        (at("2025-01-06 08:30"), "unknown", 1, 2),
        (at("2025-01-06 09:00"), "unknown", 1, 2),
    ]
    assert rows(
        VersionedTable(
            spark, str(tmp_path / "late_visits"), "record_id bigint", ["record_id"]
        ).read()
    ) == [(2,)]


def test_batch_rewrites_only_users_with_new_records_or_due_alerts(
    spark, library, tmp_path
):
    initial_records = [
        gate_record(1, 6, "2025-01-01 09:00"),
        gate_record(2, 7, "2025-01-20 09:00"),
    ]
    for records in (
        initial_records,
        [*initial_records, gate_record(3, 8, "2025-02-05 09:00")],
    ):
        stream_absence_alerts(
            spark, library(entry_records=records), str(tmp_path), deliveries=1
        )
    (second_version_dir,) = (tmp_path / "presence").glob("00000001-*")
    assert rows(
        spark.read.parquet(str(second_version_dir)).select("user_id").distinct()
    ) == [(6,), (8,)]
