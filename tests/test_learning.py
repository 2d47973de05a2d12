"""Tests for the learning algorithms on synthetic data with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, when

from carrel.learning import training
from carrel.learning.isolation_forest import with_isolation_score
from carrel.learning.kmeans import with_clusters
from carrel.learning.networks import CLASSES, RATES, Lstm, Perceptron
from carrel.learning.series import forecast_additive, forecast_arima
from carrel.learning.training import load_model, train
from tests.support import rows

START = date(2024, 1, 1)


def make_series(spark, values):
    days = [START + timedelta(days=day) for day in range(len(values))]
    return spark.createDataFrame(
        pd.DataFrame({"key": "a", "day": days, "value": np.array(values, float)})
    )


@pytest.mark.parametrize(
    "network",
    [Perceptron(6, 4, 3, RATES), Perceptron(6, 4, 3, CLASSES), Lstm(2, 4, 3, RATES)],
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    features = rng.normal(size=(5, 6))
    targets = rng.dirichlet(np.ones(3), 5)

    def loss(params: np.ndarray) -> float:
        predicted = network.predict(params, features)
        return (predicted - targets * np.log(predicted)).sum(axis=1).mean()

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, features, targets) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_training_learns_xor_and_resumes_deterministically_from_checkpoint(
    spark, tmp_path
):
    a = col("id") % 2
    b = floor(col("id") / 2) % 2
    target = array((a == b).cast("int"), (a != b).cast("int"))
    examples_df = spark.range(400).select(
        "id", array(a, b).alias("features"), target.alias("target")
    )
    network = Perceptron(2, 8, 2, CLASSES)
    baseline_model = train(network, examples_df, str(tmp_path / "straight"), epochs=3)
    assert examples_df.where(
        F.abs(baseline_model.predict("features")[1] - col("target")[1]) > 0.1
    ).isEmpty()

    train(network, examples_df, str(tmp_path / "stopped"), epochs=1)
    (first_checkpoint,) = (tmp_path / "stopped").glob("*/epoch-*.json")
    saved_at = first_checkpoint.stat().st_mtime_ns
    train(network, examples_df.repartition(3), str(tmp_path / "stopped"), epochs=3)
    assert first_checkpoint.stat().st_mtime_ns == saved_at
    assert np.array_equal(
        load_model(spark, str(first_checkpoint.parent)).weights, baseline_model.weights
    )


def test_epoch_reads_batched_rows_and_precomputed_count_gives_same_weights(
    spark, tmp_path, monkeypatch
):
    original_epoch = training._averaged_epoch
    rows_read = []

    def epoch_spy(model, batches_df):
        rows_read.append(batches_df.count())
        return original_epoch(model, batches_df)

    monkeypatch.setattr(training, "_averaged_epoch", epoch_spy)
    examples_df = spark.range(20_000).selectExpr(
        "id", "array(id % 2) AS features", "array(nullif(id % 3, 0)) AS target"
    )
    network = Perceptron(1, 2, 1, RATES)
    baseline_model = train(network, examples_df, str(tmp_path / "counted"), epochs=1)
    assert rows_read[0] <= 4
    model_with_count = train(
        network, examples_df, str(tmp_path / "told"), epochs=1, count=20_000
    )
    assert np.array_equal(baseline_model.weights, model_with_count.weights)
    assert len({run_dir.name for run_dir in tmp_path.glob("*/*")}) == 1


def test_arima_recovers_known_process(spark):
    shocks = np.random.default_rng(1).normal(size=4000)
    values = [0.0]
    for previous_shock, shock in zip(shocks, shocks[1:], strict=False):
        values.append(0.6 * values[-1] + shock + 0.3 * previous_shock)
    series_df = make_series(spark, [100 + value for value in values] + [0, 0])
    cutoff = START + timedelta(days=len(values))
    first, second = (
        forecast_arima(
            series_df, ["key"], cutoff, differences=(), ar_lags=(1,), ma_lags=(1,)
        )
        .orderBy("day")
        .collect()
    )
    expected_next = 0.6 * values[-1] + 0.3 * shocks[-1]
    assert (first.forecast, second.forecast) == pytest.approx(
        (100 + expected_next, 100 + 0.6 * expected_next), abs=0.1
    )
    assert (first.error, second.error) == pytest.approx((1, np.hypot(1, 0.9)), rel=0.05)


@pytest.mark.parametrize("known", [[4], [4, 4, 4], [4] * 200])
def test_short_and_constant_series_are_carried_forward(spark, known):
    series_df = make_series(spark, [*known, 0, 0])
    cutoff = START + timedelta(days=len(known))
    assert rows(
        forecast_arima(series_df, ["key"], cutoff).select("forecast", "error")
    ) == [(4, 0), (4, 0)]
    assert [
        row.trend + row.weekly
        for row in forecast_additive(series_df, ["key"], cutoff).collect()
    ] == pytest.approx([*known, 4, 4])


def test_additive_model_separates_trend_and_weekly_seasonality(spark):
    trend = 50 + 0.5 * np.arange(210)
    weekly = np.tile([6, 4, 2, 0, -1, -5, -6], 30)
    fitted = (
        forecast_additive(
            make_series(spark, trend + weekly), ["key"], START + timedelta(days=196)
        )
        .orderBy("day")
        .toPandas()
    )
    assert fitted["trend"].to_numpy() == pytest.approx(trend, abs=1.5)
    assert fitted["weekly"].to_numpy() == pytest.approx(weekly, abs=0.1)


def test_kmeans_separates_rare_points_from_many_duplicates(spark):
    points_df = spark.range(2000).withColumn(
        "point", array(when(col("id") < 4, 0.01 ** col("id")).otherwise(0.0))
    )
    assert sorted(
        size
        for _, size in with_clusters(points_df, "id", 5, 0)
        .groupBy("cluster")
        .count()
        .collect()
    ) == [1, 1, 1, 1, 1996]


def test_isolation_forest_detects_outliers_regardless_of_row_order(spark):
    points = np.vstack(
        [[[9, 9], [-8, 7]], np.random.default_rng(2).normal(size=(500, 2))]
    )
    points_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )
    scores, repartitioned_scores = (
        dict(rows(with_isolation_score(df, "id", 50, 128, 0).drop("point")))
        for df in (points_df, points_df.repartition(5))
    )
    assert scores == repartitioned_scores
    assert set(sorted(scores, key=scores.get)[-2:]) == {0, 1}


def test_arima_preserves_weekly_seasonality_of_short_series(spark):
    weekly_pattern = [9, 9, 9, 9, 9, 2, 1]
    forecasts = (
        forecast_arima(
            make_series(spark, weekly_pattern * 3), ["key"], START + timedelta(days=14)
        )
        .orderBy("day")
        .collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(weekly_pattern)


def test_lstm_matches_reference_recurrence_and_fuses_gate_activations(monkeypatch):
    network = Lstm(1, 1, 1, RATES)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=14)
    series = rng.normal(size=6)
    hidden_state = cell_state = 0.0
    for observed in series:
        preactivations = np.array([hidden_state, observed, 1]) @ weights[:12].reshape(
            3, 4
        )
        forget_gate, input_gate, output_gate = 1 / (
            1 + np.exp(-preactivations[:3] - [2, 0, 0])
        )
        cell_state = forget_gate * cell_state + input_gate * np.tanh(preactivations[3])
        hidden_state = output_gate * np.tanh(cell_state)
    tanh, input_sizes = np.tanh, []
    monkeypatch.setattr(
        np,
        "tanh",
        lambda values, **kwargs: input_sizes.append(values.size)
        or tanh(values, **kwargs),
    )
    assert network.predict(weights, series[None]).item() == pytest.approx(
        np.exp(hidden_state * weights[12] + weights[13])
    )
    assert input_sizes == [4, 1] * len(series)
