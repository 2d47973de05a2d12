"""Tests for model-based anomaly alerts on weekly behaviour. The HMAC key is a dummy value."""

import hmac
import math
from datetime import date, timedelta

import numpy as np
import pytest

from carrel.plans.anomalies import model_anomaly_alerts
from carrel.plans.privacy import trail_reidentification_audit
from tests.support import gate_record, query, table

KEY = "not-a-real-key"
COUNTS = ["entries", "night_entries", "imbalance"]
SCORES = ["kmeans_score", "forest_score", "trend_score"]
STAY = ("09:00", "in"), ("12:00", "out")


def pseudonym_of(user_id: int) -> str:
    return hmac.new(KEY.encode(), str(user_id).encode(), "sha256").hexdigest()


def test_injected_night_entries_raise_one_alert_flagged_by_all_models(
    spark, library, tmp_path
):
    mondays = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(10)]
    normal = [
        (user_id, f"{day} {time}", direction)
        for user_id in range(10)
        for day in mondays
        for time, direction in STAY
    ]
    anomalous = [(7, f"2025-02-04 03:{minute}0", "in") for minute in range(6)]
    data_dir = library(
        entry_records=[
            gate_record(record_id, *record)
            for record_id, record in enumerate(normal + anomalous)
        ]
    )
    for _ in range(2):
        model_anomaly_alerts(spark, data_dir, str(tmp_path), key=KEY)
    (alert,) = spark.read.parquet(str(tmp_path / "model_alerts")).collect()
    assert (alert.pseudo_id, alert.week_start) == (pseudonym_of(7), date(2025, 2, 3))
    assert (alert.models, alert.severity) == (
        ["kmeans", "forest", "trend"],
        "high",
    ) and "user_id" not in alert


def test_each_model_flags_top_one_percent_of_scores(spark, large):
    user_weeks = table(model_anomaly_alerts(spark, large, key=KEY))
    expected_counts = query(
        large,
        """SELECT user_id, date_trunc('week', ts)::DATE AS week_start, count(*) FILTER (direction = 'in') AS entries,
            count(*) FILTER (direction = 'in' AND hour(ts) < 5) AS night_entries,
            abs(entries - count(*) FILTER (direction = 'out')) AS imbalance
        FROM passage WHERE ts < '2025-06-02' GROUP BY 1, 2""",
    )
    expected_counts["pseudo_id"] = expected_counts["user_id"].map(pseudonym_of)
    assert (
        len(user_weeks)
        == len(expected_counts)
        == len(user_weeks.merge(expected_counts))
    )
    assert (user_weeks.groupby(COUNTS)[SCORES[:2]].nunique() == 1).all(axis=None)
    residuals = user_weeks["entries"] - user_weeks["expected"]
    assert np.allclose(
        user_weeks["trend_score"], residuals.abs() / np.sqrt(1 + user_weeks["expected"])
    )
    assert (residuals**2).mean() < user_weeks["entries"].var(ddof=0)
    flag_counts = np.zeros(len(user_weeks), int)
    for score_col in SCORES:
        flagged = user_weeks.sort_values(score_col, ascending=False, kind="stable")[
            : math.ceil(len(user_weeks) / 100)
        ]
        assert (flagged[COUNTS].mean() > 2 * user_weeks[COUNTS].mean()).any()
        flag_counts[flagged.index] += 1
    assert list(user_weeks["severity"]) == [
        ("none", "low", "high", "high")[count] for count in flag_counts
    ]


@pytest.mark.parametrize("job", [model_anomaly_alerts, trail_reidentification_audit])
def test_rejects_empty_key(spark, empty, job):
    with pytest.raises(ValueError, match="key"):
        job(spark, empty, key="")
