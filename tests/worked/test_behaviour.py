"""Test behaviour jobs on gate, seat and loan records for three patrons around Monday, 6 January 2025."""

from math import log, sqrt

import pytest

from carrel.plans import (
    anomalies,
    capacity,
    forecasting,
    grouping,
    ingest,
    portrait,
    satisfaction,
)
from tests.support import at, gate_record, seat_record, write_library
from tests.worked import parametrize_cases, assert_rows_equal, make_records

SUNDAY, MONDAY = "2025-01-05", "2025-01-06"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_library(
        tmp_path_factory.mktemp("behaviour"),
        patrons=make_records(
            "user_id gender college", (1, "f", "law"), (2, "m", " Law"), (3,)
        ),
        entry_records=[
            *[gate_record(1, 1, f"{SUNDAY} 23:59:59")] * 2,
            gate_record(2, 1, f"{MONDAY} 00:00") | {"gate": " East "},
            gate_record(3, 1, f"{MONDAY} 00:30", "out"),
            gate_record(4, 1, f"{MONDAY} 05:00") | {"gate": " "},
            gate_record(5, 2, f"{MONDAY} 08:59", logged_at="2025-01-09"),
            gate_record(6, None, f"{MONDAY} 09:00"),
            gate_record(7, 9, f"{MONDAY} 10:00", "err"),
        ],
        rooms=make_records("room opens_hour closes_hour", ("hall", 8, 20)),
        seat_records=[
            *[seat_record(1, 1, f"{MONDAY} 09:30", f"{MONDAY} 10:30")] * 2,
            seat_record(2, 1, f"{MONDAY} 10:45", f"{MONDAY} 11:45")
            | {"room": " Annex"},
            seat_record(3, 1, "2025-01-13 23:50", "2025-01-14 00:20") | {"room": None},
            seat_record(4, 2, f"{MONDAY} 09:00", f"{MONDAY} 09:00"),
            seat_record(5, 2, f"{MONDAY} 09:00", f"{MONDAY} 22:00"),
        ],
        books=make_records(
            "book_id doc_type language copies",
            (10, "law", "en", 0),
            (11, "Art", None, 3),
            (12,),
        ),
        loans=make_records(
            "loan_id user_id book_id borrowed_at renewals",
            (1, 1, 10, at("2025-01-31 23:00"), 2),
            (2, 1, 11, at("2025-02-01 00:00"), -1),
            (3, None, 10, at("2025-02-01 00:30")),
            (4, 2, 99, at("2025-02-01 00:10")),
        ),
    )


@parametrize_cases(
    (
        ingest.entry_log_ingest,
        "record_id IN (1, 4, 6, 7)",
        [
            (1, 1, f"{SUNDAY} 23:59:59", SUNDAY, "main", "in", True, 2, "clean"),
            (4, 1, f"{MONDAY} 05:00:00", MONDAY, None, "in", True, 1, "clean"),
            (6, None, f"{MONDAY} 09:00:00", MONDAY, "main", "in", False, 1, "no_user"),
            (
                7,
                9,
                f"{MONDAY} 10:00:00",
                MONDAY,
                "main",
                "err",
                False,
                1,
                "bad_direction",
            ),
        ],
    ),
    (
        ingest.seat_log_ingest,
        "record_id > 1",
        [
            (2, 1, "annex", False, MONDAY, 60, 60, "clean"),
            (3, 1, None, False, "2025-01-13", 30, 30, "clean"),
            (4, 2, "hall", True, MONDAY, None, None, "bad_duration"),
            (5, 2, "hall", True, MONDAY, 780, 720, "clean"),
        ],
    ),
    (
        ingest.record_quality_report,
        "table_name = 'entry_records' AND column_name IN ('gate', 'ts', 'user_id')",
        [
            ("entry_records", "gate", 8, 1, 0, 1, 3, None, None, None),
            (
                "entry_records",
                "ts",
                8,
                1,
                0,
                None,
                7,
                f"{SUNDAY} 23:59:59",
                f"{MONDAY} 10:00:00",
                None,
            ),
            ("entry_records", "user_id", 8, 1, 1, None, 3, None, None, 1),
        ],
    ),
    (
        portrait.entry_time_frequency,
        "user_id = 1",
        [
            *[(1, "hour", hour, 1, 1 / 3, 1, 1) for hour in ("00", "05", "23")],
            (1, "week", "2024-12-30", 1, 1 / 3, 1, 1),
            (1, "week", MONDAY, 2, 2 / 3, 1, 2),
            (1, "weekday", "1", 2, 2 / 3, 1, 2),
            (1, "weekday", "7", 1, 1 / 3, 1, 1),
        ],
    ),
    (
        portrait.entry_location_preference,
        "true",
        [
            (1, "east", 1, 0.5, 1, 1.5),
            (1, "main", 1, 0.5, 2, 0.75),
            (2, "main", 1, 1, 1, 1.5),
        ],
    ),
    (
        portrait.loan_time_distribution,
        "grain IN ('semester', 'weekday')",
        [
            ("semester", "2024-autumn", 1, 1, 0.25),
            ("semester", "2025-spring", 3, 2, 0.75),
            ("weekday", "5", 1, 1, 0.25),
            ("weekday", "6", 3, 2, 0.75),
        ],
    ),
    (
        portrait.book_preferences,
        "true",
        [
            (1, "doc_type", "art", 1, 1, 0.5, 1),
            (1, "doc_type", "law", 1, 1, 0.5, 2),
            (1, "language", "en", 1, 1, 1, 1),
        ],
    ),
    (portrait.borrowing_category_mix, "true", [(1, 2, [0.5, 0.5, 0], 2, log(2))]),
    (
        portrait.seat_usage_portrait,
        "true",
        [
            (1, 3, 150, 50, 60, 60, 1.5, ["annex", "hall"]),
            (2, 1, 780, 780, 780, 780, 1, ["hall"]),
        ],
    ),
    (
        portrait.room_preference,
        "user_id = 1",
        [(1, "annex", 1, 60, 0.5, 0.5, 1, 1), (1, "hall", 1, 60, 0.5, 0.5, 2, 2)],
    ),
    (
        portrait.daily_behaviour_patterns,
        "user_id = 1",
        [
            (1, SUNDAY, f"{SUNDAY} 23:59:59", f"{SUNDAY} 23:59:59", 1, 0, 0, 0, None),
            (
                1,
                MONDAY,
                f"{MONDAY} 00:00:00",
                f"{MONDAY} 05:00:00",
                2,
                30,
                120,
                2,
                "annex",
            ),
            (1, "2025-01-13", None, None, 0, 0, 30, 0, None),
        ],
    ),
    (
        portrait.patron_group_cube,
        "rolled_up IN (5, 7)",
        [
            (5, "*", "law", "*", 2, 2, 2, 1.5, 7.75),
            (5, "*", "unknown", "*", 1, 0, 0, 0, 0),
            (7, "*", "*", "*", 3, 2, 4 / 3, 1, 15.5 / 3),
        ],
    ),
    (
        portrait.portrait_feature_fusion,
        "feature = 'loan_count'",
        [
            (1, "loan_count", "loan", 2, sqrt(1.5), 1, sqrt(0.5)),
            (2, "loan_count", "loan", 1, 0, 0.5, 0),
            (3, "loan_count", "loan", 0, -sqrt(1.5), 0, -sqrt(0.5)),
        ],
    ),
    (
        grouping.group_behaviour_comparison,
        "feature = 'entry_count'",
        [
            ("frequent_visitor", "entry_count", 1, 3, 3, 0.75, 2.25),
            ("light_user", "entry_count", 1, 0, 0, 0, 0),
            ("seat_regular", "entry_count", 1, 1, 1, 0.25, 0.75),
        ],
    ),
    (
        grouping.group_resource_demand,
        "kind = 'gate'",
        [
            ("frequent_visitor", "gate", "east", 1, 1, 1 / 3, 1),
            ("frequent_visitor", "gate", "main", 1, 1, 1 / 3, 0.5),
            ("frequent_visitor", "gate", "unknown", 1, 1, 1 / 3, 1),
            ("seat_regular", "gate", "main", 1, 1, 1, 0.5),
        ],
    ),
    (grouping.study_cycle_detection, "true", [(1, 2, 2, 0, 0), (2, 1, 2, 0, 0)]),
    (
        grouping.study_time_distribution,
        "user_id = 1",
        [
            (1, hour, minutes, minutes / 150, hour == 10)
            for hour, minutes in {0: 20, 9: 30, 10: 45, 11: 45, 23: 10}.items()
        ],
    ),
    (
        grouping.study_type_rules,
        "true",
        [(1, 2, 1 / 3, 2 / 3, "high_frequency"), (2, 1, 1, 0, "early_bird")],
    ),
    (
        forecasting.daily_demand_series,
        "resource = 'east'",
        [
            ("gate", "east", SUNDAY, 0, 0, 7, 1, "2024-autumn"),
            ("gate", "east", MONDAY, 1, 0.5, 1, 2, "2024-autumn"),
        ],
    ),
    (
        forecasting.resource_demand_trends,
        "resource IN ('law', 'east', 'main', 'annex')",
        [
            ("doc_type", "law", 1, None, None, None, None),
            ("gate", "east", 2, 1, 0, 2, "rising"),
            ("gate", "main", 2, 0, 1, 1, "flat"),
            ("room", "annex", 2, -60, 60, 0, "falling"),
        ],
    ),
    (
        capacity.room_utilisation,
        "true",
        [("hall", "2025-01-01", 1, 108, 12, 2, 12 / 108)],
    ),
    (
        capacity.collection_utilisation,
        "true",
        [
            ("art", "unknown", 1, 3, 1, 1, 0, 0, 1, 1 / 3),
            ("law", "en", 1, 1, 2, 1, 0, 0, 2, 2),
            ("unknown", "unknown", 1, 1, 0, 0, 1, 1, 0, 0),
        ],
    ),
    (
        satisfaction.renewal_satisfaction,
        "true",
        [(1, 2, 2, 1, 0.5, True), (2, 1, 0, 0, 0, False)],
    ),
    (
        satisfaction.seat_environment_issues,
        "true",
        [
            (1, 3, 1, 15, 60, "annex", True, True),
            (2, 1, 0, None, 780, "hall", False, False),
        ],
    ),
    (
        satisfaction.satisfaction_scores,
        "true",
        [(1, 1, 0.5, 0.5, 2 / 3), (2, 0, 0, None, 0), (3, *[None] * 4)],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, job, where, expected):
    assert_rows_equal(job(spark, data_dir).filter(where), expected)


def test_five_identical_patrons_meet_dbscan_min_points(spark, library):
    data_dir = library(
        patrons=[{"user_id": user} for user in range(6)],
        entry_records=[gate_record(1, 0, MONDAY)],
    )
    expected = [
        (0, "noise", None, None),
        *[(user, "core", 1, 5) for user in range(1, 6)],
    ]
    assert_rows_equal(grouping.user_groups_dbscan(spark, data_dir), expected)


def test_gate_events_are_flagged_just_past_thresholds(spark, library):
    swipes = {
        "00:00:00": "out",
        "01:00:00": "in",
        "01:01:00": "in",
        "01:02:01": "in",
        "17:02:01": "out",
    }
    gate_log = [
        gate_record(i, 7, f"{MONDAY} {time}", direction)
        for i, (time, direction) in enumerate(swipes.items())
    ]
    abnormal_df = anomalies.abnormal_passages(
        spark, library(entry_records=gate_log)
    ).drop("user_id", "ts")
    assert_rows_equal(
        abnormal_df,
        [(0, "exit_without_entry", None), (3, "repeated_entry", f"{MONDAY} 01:01:00")],
    )


def test_absence_and_gap_thresholds_are_exclusive(spark, library):
    entries = [
        (1, "2025-02-02"),
        (1, "2025-05-03"),
        (2, "2025-02-01"),
        (2, "2025-05-03"),
        (3, "2025-05-02 23:59"),
    ]
    gate_log = [
        gate_record(i, *entry) for i, entry in enumerate([*entries, (4, "2025-06-02")])
    ]
    data_dir = library(
        patrons=[{"user_id": user} for user in range(1, 5)], entry_records=gate_log
    )
    expected = [
        (2, "past_gap", "2025-05-03", 30, 91),
        (3, "absent", "2025-05-02", 31, None),
        (4, "never", *[None] * 3),
    ]
    assert_rows_equal(anomalies.long_absence(spark, data_dir), expected)


def test_backtest_error_metrics_for_two_monday_entries(spark, library):
    data_dir = library(
        entry_records=[gate_record(1, 7, "2025-03-31"), gate_record(2, 7, "2025-04-07")]
    )
    assert_rows_equal(
        forecasting.forecast_backtest(spark, data_dir).drop("gate"),
        [
            ("last_week", 1 / 56, sqrt(1 / 56), 0, 1),
            ("recent_mean", 82 / 28 / 56, sqrt(826 / 784 / 56), 27 / 28, 82 / 28),
            ("weekday_mean", 2.5 / 56, sqrt(1.375 / 56), 0.75, 2.5),
        ],
    )


def test_visit_interval_includes_start_and_excludes_end(spark, library, tmp_path):
    swipes = [
        ("09:00", "in"),
        ("10:00", "out"),
        ("10:00", "in"),
        ("11:00", "out"),
        ("12:00", "in"),
        ("12:00", "out"),
    ]
    seat_intervals = [
        ("08:00", "09:00"),
        ("08:30", "09:20"),
        ("09:10", "09:30"),
        ("09:50", "10:00"),
    ]
    data_dir = library(
        entry_records=[
            gate_record(i, 7, f"{MONDAY} {time}", direction)
            for i, (time, direction) in enumerate(swipes)
        ],
        seat_records=[
            seat_record(i, 7, f"{MONDAY} {start}", f"{MONDAY} {end}")
            for i, (start, end) in enumerate(seat_intervals)
        ],
        loans=make_records(
            "loan_id user_id borrowed_at returned_at",
            (1, 7, at(f"{MONDAY} 10:00"), at(f"{MONDAY} 11:00")),
        ),
    )
    visits_df = portrait.library_visit_fusion(spark, data_dir, str(tmp_path)).drop(
        "user_id", "entered_at", "left_at"
    )
    assert_rows_equal(
        visits_df, [(0, 3, 40, 0, 0, "study"), (2, 0, 0, 1, 0, "lending")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "visit_coverage")),
        [("loans", 1, 0), ("passages", 6, 2), ("sits", 4, 1)],
    )
