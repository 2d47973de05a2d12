"""Tests for ingestion job output and the handling of reruns, late-arriving data and crashes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from carrel.plans.ingest import (
    entry_log_ingest,
    homepage_visit_extraction,
    load_catalogue,
    loan_ledger_upsert,
    seat_log_ingest,
)
from carrel.plans.ingest.ledger import (
    current_loans,
    merge_changes,
    open_ledger,
    initialise_ledger,
)
from carrel.plans.portrait import portrait_incremental_refresh
from carrel.sources import Library
from tests.support import (
    assert_matches_sql_definition,
    at,
    gate_record,
    rows,
    seat_record,
    stopping_at,
)


@pytest.mark.parametrize(
    "job", [entry_log_ingest, seat_log_ingest, homepage_visit_extraction]
)
def test_ingestion_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, str(tmp_path))
    assert_matches_sql_definition(job, job(spark, awkward, str(tmp_path)), awkward)


def test_late_records_merge_into_event_date_partition(spark, library, tmp_path):
    initial_records = [
        gate_record(1, 7, "2025-03-01 09:00"),
        gate_record(2, None, "2025-03-01 10:00"),
    ]
    entry_log_ingest(spark, library(entry_records=initial_records), str(tmp_path))
    late_records = [
        gate_record(3, 7, "2025-03-01 17:00", "out", logged_at="2025-03-04 08:00")
    ] * 2
    loaded_df = entry_log_ingest(
        spark, library(entry_records=late_records), str(tmp_path)
    )
    assert rows(loaded_df.select("record_id", "deliveries", "status")) == [
        (1, 1, "clean"),
        (2, 1, "no_user"),
        (3, 2, "clean"),
    ]
    assert [partition.name for partition in (tmp_path / "passages").glob("day=*")] == [
        "day=2025-03-01"
    ]


def test_malformed_log_lines_are_quarantined_and_ip_addresses_redacted(
    spark, library, tmp_path
):
    # Synthetic log lines.
    lines = [
        "2025-03-04T10:11:12 192.0.2.7 - GET /article/5 200 A",
        "2025-13-04T10:11:12 192.0.2.7 - GET / 200",
        "# x",
        None,
        "192.0.2.7 - 2001:db8::7",
    ]
    data_dir = library(
        server_lines=[
            {"line_id": line_id, "line": line} for line_id, line in enumerate(lines)
        ]
    )
    homepage_visit_extraction(spark, data_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "visits_quarantine"))
    reasons = rows(quarantine_df.select("line_id", "reason"))
    assert reasons == [
        (1, "invalid_time"),
        (2, "too_few_fields"),
        (3, "too_few_fields"),
        (4, "too_few_fields"),
    ]
    (visit,) = rows(spark.read.parquet(str(tmp_path / "visits")))
    assert "192.0.2.7" not in str(visit)
    assert [line for _, line in rows(quarantine_df.select("line_id", "line"))] == [
        "2025-13-04T10:11:12 * - GET / 200",
        "# *",
        None,
        "* * *",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_catalogue_loads_valid_records_and_quarantines_malformed_ones(
    spark, tmp_path, line_end
):
    def write_input_file(path: Path, text: str) -> None:
        path.parent.mkdir(parents=True)
        path.write_text(text, encoding="utf-8", newline=line_end)

    # Synthetic records, some intentionally malformed.
    header = "book_id,title,doc_type,language,subject,content,copies\n"
    write_input_file(
        tmp_path / "in/csv/a.csv",
        header + '1," A, ""b""\n图书", Law ,,,,2\n2,t,,,,,many\n',
    )
    write_input_file(
        tmp_path / "in/json/a.json",
        '{"book_id": 3, "title": ""}\n{"book_id": 4, "copies": "x"}\n',
    )
    loaded_df = load_catalogue(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(
        loaded_df.select("book_id", "status", "title", "doc_type", "copies")
    ) == [
        (1, "loaded", ' A, "b"\n图书', "law", 2),
        (2, "quarantined", None, None, None),
        (3, "loaded", None, None, None),
        (4, "quarantined", None, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/catalogue_quarantine"))
    assert "many" in quarantine_df.filter(col("book_id") == 2).first().raw_record


def test_ledger_merge_is_invariant_to_order_batching_and_replays(
    spark, awkward, tmp_path
):
    tables = Library(spark, awkward)
    ledger = open_ledger(spark, str(tmp_path))
    initialise_ledger(ledger, tables.loans)
    for batch_id, remainder in enumerate([2, 0, 1, 2]):
        merge_changes(
            ledger,
            str(batch_id),
            tables.raw("loan_changes").filter(col("change_id") % 3 == remainder),
        )
    assert_matches_sql_definition(loan_ledger_upsert, current_loans(ledger), awkward)


def test_ledger_upsert_resumes_after_crash(spark, awkward, tmp_path):
    with stopping_at("00000002"):
        loan_ledger_upsert(spark, awkward, str(tmp_path))
    assert_matches_sql_definition(
        loan_ledger_upsert, loan_ledger_upsert(spark, awkward, str(tmp_path)), awkward
    )
    rejected_df = spark.read.parquet(str(tmp_path / "loan_changes_set_aside"))
    assert {row.op for row in rejected_df.collect()} == {"Upsert", "merge"}


def test_incremental_refresh_resumes_after_crash_and_merges_new_records(
    spark, library, tmp_path
):
    records = [
        gate_record(1, 7, "2025-01-31 09:00"),
        gate_record(2, 7, "2025-01-31 15:00", logged_at="2025-02-02 08:00"),
    ]
    with stopping_at("00000001"):
        portrait_incremental_refresh(
            spark, library(entry_records=records), str(tmp_path)
        )
    portrait_incremental_refresh(spark, library(entry_records=records), str(tmp_path))
    updated_dir = library(
        entry_records=[records[1], gate_record(3, 7, "2025-02-10 09:00")],
        seat_records=[seat_record(3, 7, "2025-02-10 09:10", "2025-02-10 10:00")] * 2,
    )
    totals_df = portrait_incremental_refresh(spark, updated_dir, str(tmp_path))
    assert rows(totals_df) == [
        (7, 3, 2, at("2025-01-31 09:00"), at("2025-02-10 09:00"), 1, 50.0)
    ]


def test_ledger_merges_both_equal_sized_feeds_from_same_week(spark, library, tmp_path):
    loans = [
        {"loan_id": loan_id, "updated_at": at("2025-05-01")} for loan_id in (3, 4, 5)
    ]
    for day in (3, 4):
        change = {
            "change_id": day,
            "loan_id": day,
            "op": "delete",
            "changed_at": at(f"2025-06-0{day}"),
        }
        ledger_df = loan_ledger_upsert(
            spark, library(loans=loans, loan_changes=[change]), str(tmp_path)
        )
    assert rows(ledger_df.select("loan_id")) == [(5,)]


def test_incremental_refresh_includes_rows_logged_at_or_before_watermark(
    spark, library, tmp_path
):
    records = [gate_record(1, 7, "2025-01-20 09:00")]
    portrait_incremental_refresh(spark, library(entry_records=records), str(tmp_path))
    records += [gate_record(2, 8, "2025-01-20 09:00")]
    with stopping_at("00000001"):
        portrait_incremental_refresh(
            spark, library(entry_records=records), str(tmp_path)
        )
    updated_dir = library(
        entry_records=[*records, gate_record(3, 8, "2025-01-10 09:00")]
    )
    assert_matches_sql_definition(
        portrait_incremental_refresh,
        portrait_incremental_refresh(spark, updated_dir, str(tmp_path)),
        updated_dir,
    )
    (last_commit,) = (tmp_path / "user_totals/_commits").glob("00000001-*")
    assert rows(
        spark.read.parquet(str(tmp_path / "user_totals" / last_commit.name)).select(
            "user_id"
        )
    ) == [(8,)]
