"""Holdout accuracy and data leakage tests for demand forecasts and behaviour predictions."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, count

from carrel.plans.anomalies import forecast_residual_anomalies
from carrel.plans.dates import (
    BORROWING_CUTOFF,
    FORECAST_CUTOFF,
    PREDICTION_CUTOFF,
    SEMESTER_CUTOFF,
)
from carrel.plans.forecasting import (
    additive_seat_forecast,
    arima_entry_forecast,
    college_study_forecast,
    forecast_model_accuracy,
    semester_demand_forecast,
)
from carrel.plans.prediction import (
    borrow_category_prediction,
    lstm_behaviour_forecast,
    lstm_category_forecast,
)
from tests.awkward_library import make_edge_case_tables
from tests.support import (
    assert_same_columns,
    at,
    gate_record,
    query,
    rows,
    table,
    drop_records_from,
)

PERIOD_TOTALS_SQL = """
    SELECT user_id, measure, coalesce(sum(amount) FILTER (day BETWEEN '2025-04-07' AND '2025-05-04'), 0) AS previous,
        coalesce(sum(amount) FILTER (day BETWEEN '2025-05-05' AND '2025-06-01'), 0) AS actual
    FROM patrons CROSS JOIN unnest(['entries', 'loans', 'seat_minutes']) AS measures(measure) LEFT JOIN (
        SELECT user_id, 'entries' AS measure, ts::DATE AS day, 1e0 AS amount FROM entry
        UNION ALL SELECT user_id, 'loans', borrowed_at::DATE, 1 FROM loans
        UNION ALL SELECT user_id, 'seat_minutes', sit_at::DATE, micros / 60e6 FROM sit
    ) USING (user_id, measure) GROUP BY ALL"""


def mean_absolute_error(actual, predicted) -> float:
    return np.abs(actual - predicted).mean()


def assert_valid_intervals(forecast) -> None:
    assert (forecast["lower_bound"] >= 0).all()
    assert (
        forecast["forecast"]
        .between(forecast["lower_bound"], forecast["upper_bound"])
        .all()
    )
    assert (
        forecast["actual"]
        .between(forecast["lower_bound"], forecast["upper_bound"])
        .mean()
        >= 0.8
    )


@pytest.mark.parametrize(
    ("job", "cut"),
    [
        (arima_entry_forecast, FORECAST_CUTOFF),
        (additive_seat_forecast, FORECAST_CUTOFF),
        (college_study_forecast, FORECAST_CUTOFF),
        (lstm_behaviour_forecast, PREDICTION_CUTOFF),
        (borrow_category_prediction, BORROWING_CUTOFF),
        (lstm_category_forecast, BORROWING_CUTOFF),
        (semester_demand_forecast, SEMESTER_CUTOFF),
    ],
)
def test_records_after_cutoff_do_not_leak_into_predictions(
    spark, awkward, library, job, cut
):
    full, truncated = (
        table(job(spark, data_dir))
        for data_dir in (
            awkward,
            library(**drop_records_from(make_edge_case_tables(), cut)),
        )
    )
    predictions = full.drop(columns=full.filter(like="actual").columns)
    assert len(predictions) and np.isfinite(predictions.select_dtypes("number")).all(
        axis=None
    )
    assert_same_columns(truncated, predictions)


def test_arima_beats_training_mean_baseline(spark, large):
    forecast = table(arima_entry_forecast(spark, large))
    training_means = query(
        large,
        "SELECT gate, count(*) / 350 AS mean FROM entry WHERE ts < '2025-05-19' GROUP BY gate",
    )
    forecast = forecast.merge(training_means)
    assert len(forecast) == 14 * training_means["gate"].count()
    assert mean_absolute_error(
        forecast["actual"], forecast["forecast"]
    ) < mean_absolute_error(forecast["actual"], forecast["mean"])
    assert_valid_intervals(forecast)


def test_additive_forecast_beats_last_day_baseline(spark, large):
    baseline = query(
        large,
        "SELECT room, sum(if(sit_at::DATE = '2025-05-18', micros, 0)) / 60e6 AS last FROM sit GROUP BY room",
    )
    forecast = table(additive_seat_forecast(spark, large)).merge(baseline)
    assert mean_absolute_error(
        forecast["actual"], forecast["forecast"]
    ) < mean_absolute_error(forecast["actual"], forecast["last"])
    assert forecast.groupby("room")["weekly"].sum().to_numpy() == pytest.approx(
        0, abs=1e-6
    )
    assert np.allclose(
        forecast["forecast"], (forecast["trend"] + forecast["weekly"]).clip(lower=0)
    )
    assert_valid_intervals(forecast)


def test_college_forecast_actuals_include_all_patron_seat_sessions(spark, large):
    forecast = table(college_study_forecast(spark, large))
    seat_sessions = query(
        large, "FROM sit SEMI JOIN patrons USING (user_id) WHERE sit_at >= '2025-05-19'"
    )
    assert forecast["actual"].sum() == pytest.approx(
        seat_sessions["micros"].sum() / 60e6
    )
    assert_valid_intervals(forecast)


def test_model_accuracy_is_relative_to_seasonal_naive_baseline(spark, large):
    report = (
        table(forecast_model_accuracy(spark, large))
        .set_index(["kind", "method", "resource"])
        .sort_index()
    )
    entries = query(
        large, "SELECT coalesce(gate, 'unknown') AS gate, ts::DATE AS day FROM entry"
    )
    daily_counts = entries.value_counts().unstack(fill_value=0).to_numpy()[:, -21:]
    baseline_mae = np.abs(daily_counts[:, 7:] - np.tile(daily_counts[:, :7], 2)).mean(
        axis=1
    )
    assert report["mae"]["gate", "last_week"].to_numpy() == pytest.approx(baseline_mae)
    assert (
        report["relative_mae"].groupby("method").mean()[["additive", "arima"]] < 1
    ).all()


def test_residual_anomalies_are_rare_and_include_peak_day(spark, large):
    scored_days = table(forecast_residual_anomalies(spark, large))
    assert (scored_days["anomaly"] != "none").mean() <= 0.05
    for _, gate_days in scored_days.groupby("gate"):
        residuals = gate_days["actual"] - gate_days["expected"]
        assert (residuals**2).mean() < gate_days["actual"].var(ddof=0)
        assert np.allclose(
            gate_days["upper_bound"] - gate_days["expected"], 3 * residuals.std(ddof=0)
        )
    busiest_gate_days = scored_days[
        scored_days["gate"] == scored_days.groupby("gate")["actual"].sum().idxmax()
    ]
    assert busiest_gate_days["anomaly"][busiest_gate_days["actual"].idxmax()] == "high"


def test_flags_only_injected_spike_and_closure_as_anomalies(spark, library):
    days = [date(2025, 1, 6) + timedelta(days=offset) for offset in range(70)]
    daily_counts = {day: 8 if day.weekday() >= 5 else 20 for day in days} | {
        days[22]: 45,
        days[44]: 0,
    }
    timestamps = [f"{day} 09:00" for day in days for _ in range(daily_counts[day])]
    records = [gate_record(record_id, 7, ts) for record_id, ts in enumerate(timestamps)]
    dirty_records = [
        *records[:1] * 50,
        gate_record(-1, None, timestamps[0]),
        {**gate_record(-2, 7, "2020-01-01 09:00"), "gate": " "},
    ]
    flagged_df = forecast_residual_anomalies(
        spark, library(entry_records=records + dirty_records)
    ).filter("anomaly <> 'none'")
    assert dict(flagged_df.select("day", "anomaly").collect()) == {
        days[22]: "high",
        days[44]: "low",
    }


def test_lstm_beats_mean_baseline(spark, large):
    forecast = table(lstm_behaviour_forecast(spark, large))
    totals = query(large, PERIOD_TOTALS_SQL)
    for measure in ("entries", "loans"):
        actual = forecast[f"actual_{measure}"]
        predicted = forecast[f"predicted_{measure}"]
        assert list(actual.groupby(forecast["user_id"]).sum()) == list(
            totals[totals["measure"] == measure]["actual"]
        )
        assert (predicted >= 0).all() and mean_absolute_error(
            actual, predicted
        ) < mean_absolute_error(actual, actual.mean())


def test_category_prediction_accuracy_is_comparable_to_previous_favourite_baseline(
    spark, large, tmp_path
):
    forecast = table(borrow_category_prediction(spark, large, str(tmp_path)))
    favourites_sql = """
        SELECT user_id, first(doc_type ORDER BY earlier DESC, doc_type) AS previous_doc_type,
            first(doc_type ORDER BY later DESC, doc_type) FILTER (later > 0) AS actual_doc_type
        FROM (
            SELECT user_id, doc_type, count(*) FILTER (borrowed_at < '2025-03-03') AS earlier,
                count(*) - earlier AS later
            FROM book_loan WHERE user_id IS NOT NULL AND doc_type IS NOT NULL GROUP BY user_id, doc_type
        ) GROUP BY user_id HAVING sum(earlier) > 0"""
    assert_same_columns(forecast, query(large, favourites_sql))
    labelled = forecast.dropna()
    accuracy = (labelled["predicted_doc_type"] == labelled["actual_doc_type"]).mean()
    assert (
        accuracy
        >= 0.9 * (labelled["previous_doc_type"] == labelled["actual_doc_type"]).mean()
    )
    assert spark.read.parquet(
        str(tmp_path / "category_scores")
    ).first().accuracy == pytest.approx(accuracy)


def test_category_lstm_beats_mean_and_most_frequent_category_baselines(
    spark, large, tmp_path
):
    forecast = table(lstm_category_forecast(spark, large, str(tmp_path)))
    loan_counts_sql = """
        WITH own AS (
            SELECT *, borrowed_at < '2025-03-03' AS is_past
            FROM book_loan WHERE user_id IS NOT NULL AND doc_type IS NOT NULL
        )
        SELECT user_id, doc_type, count(*) FILTER (is_past) AS past_loans, count(*) FILTER (NOT is_past) AS actual_loans
        FROM (SELECT DISTINCT user_id FROM own WHERE is_past)
        CROSS JOIN (SELECT DISTINCT doc_type FROM own WHERE is_past)
        LEFT JOIN own USING (user_id, doc_type) GROUP BY ALL"""
    assert_same_columns(forecast, query(large, loan_counts_sql))
    actual = forecast["actual_loans"]
    by_category = forecast.groupby("doc_type")["actual_loans"]
    assert ((actual - forecast["predicted_loans"]) ** 2).mean() < (
        (actual - by_category.transform("mean")) ** 2
    ).mean()
    assert actual[forecast["rank"] == 1].sum() > by_category.sum().max()
    assert (
        forecast["rank"]
        == forecast.groupby("user_id")["predicted_loans"].rank("first", ascending=False)
    ).all()
    assert (
        spark.read.parquet(str(tmp_path / "category_loan_errors")).count()
        == by_category.ngroups
    )


def test_semester_forecast_predicts_lower_demand_during_vacation(spark, library):
    def make_period(
        period_id: int, phase: str, first_day: date, last_day: date
    ) -> dict:
        return {
            "period_id": period_id,
            "phase": phase,
            "first_day": first_day,
            "last_day": last_day,
        }

    calendar = [
        make_period(1, " Vacation", date(2024, 8, 1), date(2024, 8, 31)),
        make_period(2, "vacation", date(2025, 1, 1), date(2025, 1, 31)),
        make_period(3, "exams", date(2025, 1, 31), date(2025, 1, 31)),
    ]
    days = [SEMESTER_CUTOFF - timedelta(days=offset) for offset in range(1, 180)]
    timestamps = [
        f"{day} 09:00" for day in days for _ in range(4 if day.month == 8 else 40)
    ]
    records = [gate_record(record_id, 7, ts) for record_id, ts in enumerate(timestamps)]
    forecast_df = semester_demand_forecast(
        spark, library(entry_records=records, academic_calendar=calendar)
    )
    assert rows(forecast_df.groupBy("phase").agg(count("*"), avg("forecast"))) == [
        ("term", 60, pytest.approx(40, rel=0.02)),
        ("vacation", 31, pytest.approx(4, rel=0.05)),
    ]


def test_semester_forecast_beats_last_week_baseline_by_25_percent(
    spark, large, tmp_path
):
    forecast = table(semester_demand_forecast(spark, large, str(tmp_path)))
    errors = table(
        spark.read.parquet(str(tmp_path / "semester_forecast_errors"))
    ).set_index("kind")
    for kind, group in forecast.groupby("kind"):
        mae, baseline_mae = np.average(
            errors.loc[kind, ["mae", "baseline_mae"]], 0, errors["predictions"][kind]
        )
        assert (
            mean_absolute_error(group["actual"], group["forecast"])
            == pytest.approx(mae)
            and mae < 0.75 * baseline_mae
        )
        assert_valid_intervals(group)
