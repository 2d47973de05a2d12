"""Hand-calculated results that independently verify the jobs and their SQL definitions."""

import math
from datetime import date

import pytest

from carrel.plans.anomalies import campus_safety_alerts
from carrel.plans.capacity import opening_hours_advice, room_occupancy_hourly
from carrel.plans.homepage import homepage_content_plan
from carrel.plans.network import potential_collaborations
from carrel.plans.portrait import panoramic_portrait
from carrel.plans.privacy import t_closeness_audit
from tests.support import at, gate_record, rows, seat_record


def make_loans(*user_book_pairs: tuple[int, int]) -> list[dict]:
    return [
        {
            "loan_id": loan_id,
            "user_id": user_id,
            "book_id": book_id,
            "borrowed_at": at("2025-01-06"),
        }
        for loan_id, (user_id, book_id) in enumerate(user_book_pairs)
    ]


def test_portrait_covers_active_and_inactive_patrons(spark, library):
    evening = gate_record(1, 1, "2025-01-06 04:59")
    morning = {**gate_record(2, 1, "2025-01-06 05:00", " IN"), "gate": "East"}
    data_dir = library(
        patrons=[{"user_id": 1, "gender": " F "}, {"user_id": 2, "college": ""}],
        entry_records=[
            evening,
            evening,
            morning,
            gate_record(3, 1, "2025-01-07 09:00", "out"),
        ],
        seat_records=[
            seat_record(1, 1, "2025-01-06 23:30", "2025-01-07 00:15"),
            seat_record(2, 1, "2025-01-08", "2025-01-08"),
        ],
        books=[{"book_id": 10, "doc_type": "Law"}],
        loans=make_loans((1, 10), (1, 99), (3, 10)),
    )
    assert rows(panoramic_portrait(spark, data_dir)) == [
        (1, "f", None, None, 2, 1, "morning", "east", 2, "law", None, 1, 45.0, "hall"),
        (2, None, None, None, 0, 0, None, None, 0, None, None, 0, None, None),
    ]


def test_safety_alerts_trigger_just_past_thresholds(spark, library):
    records = [
        gate_record(1, 7, "2025-05-01 04:59:00"),
        gate_record(2, 7, "2025-05-01 05:00:00"),
        gate_record(3, 7, "2025-05-01 21:00:01", "out"),
        gate_record(4, 7, "2025-05-02 09:00:00", "out"),
        gate_record(5, 8, "2025-05-03 05:00:00"),
        gate_record(6, 8, "2025-05-03 21:00:00", "out"),
    ]
    # Dummy key for testing only.
    alerts_df = campus_safety_alerts(
        spark, library(entry_records=records), key="not-a-real-key"
    )
    assert rows(alerts_df.select("reason", "events", "last_day", "severity")) == [
        ("broken_sequence", 1, date(2025, 5, 2), "low"),
        ("long_absence", 1, date(2025, 5, 2), "high"),
        ("night_entry", 1, date(2025, 5, 1), "low"),
        ("overlong_stay", 1, date(2025, 5, 1), "low"),
    ]


def test_hourly_occupancy_and_opening_hours_advice(spark, library):
    intervals = [("16:00", "16:30"), ("16:30", "17:15"), ("16:45", "17:00")]
    data_dir = library(
        rooms=[{"room": "hall", "opens_hour": 15, "closes_hour": 17}],
        seat_records=[
            seat_record(i, i, f"2025-01-06 {start}", f"2025-01-06 {end}")
            for i, (start, end) in enumerate(intervals)
        ],
    )
    assert rows(room_occupancy_hourly(spark, data_dir).drop("room", "users")) == [
        (at("2025-01-06 16:00"), 3, 1.25, 2),
        (at("2025-01-06 17:00"), 1, 0.25, 1),
    ]
    monday_df = opening_hours_advice(spark, data_dir).filter(
        "weekday = 1 AND advice <> 'keep'"
    )
    assert rows(monday_df.select("hour", "relative_load", "advice")) == [
        (15, 0.0, "close"),
        (17, 0.2, "extend"),
    ]


def test_article_popularity_decays_with_one_week_half_life(spark, library):
    events = [
        (1, "view", "2025-05-26"),
        (2, "click", "2025-05-19"),
        (2, "view", "2025-05-12"),
        (3, "view", "2025-06-02"),
    ]
    data_dir = library(
        articles=[
            {"article_id": article_id, "column_name": "news"}
            for article_id in (1, 2, 3)
        ],
        access_log=[
            {
                "record_id": record_id,
                "article_id": article_id,
                "action": action,
                "ts": at(day),
            }
            for record_id, (article_id, action, day) in enumerate(events)
        ],
    )
    plan_df = homepage_content_plan(spark, data_dir).select(
        "article_id", "heat", "article_rank", "advice"
    )
    assert rows(plan_df) == [
        (1, 0.5, 2, "feature"),
        (2, 0.625, 1, "feature"),
        (3, 0.0, 3, "retire"),
    ]


def test_recommends_collaboration_between_scholars_with_common_coauthor(spark, library):
    authorships = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("b", 3), ("b", None)]
    data_dir = library(
        authorships=[
            {"paper_id": paper, "scholar_id": scholar} for paper, scholar in authorships
        ]
    )
    expected_scores = 1, 1.0, pytest.approx(1 / math.log(2))
    assert rows(potential_collaborations(spark, data_dir)) == [
        (1, 1, 3, *expected_scores),
        (3, 1, 1, *expected_scores),
    ]


def test_earth_movers_distances_for_two_equivalence_classes(spark, library):
    data_dir = library(
        patrons=[
            {"user_id": user, "gender": gender} for user, gender in enumerate("ffmm")
        ],
        books=[{"book_id": 10, "doc_type": "law"}],
        loans=make_loans((2, 10), (3, 10), (3, 10)),
    )
    audit_df = t_closeness_audit(spark, data_dir).select(
        "gender", "category_distance", "volume_distance", "t_ok"
    )
    assert rows(audit_df) == [("f", 0.5, 0.375, False), ("m", 0.5, 0.375, False)]
