"""Model-based outlier detection for patrons and daily gate entries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, sqrt, stddev_pop, when

from carrel.functions.numbers import SCORE_DECIMALS, squared_distance
from carrel.learning.isolation_forest import with_isolation_score
from carrel.learning.kmeans import lookup_by_cluster, with_clusters
from carrel.learning.series import forecast_additive
from carrel.operators.ordered import with_rank
from carrel.plans.forecasting.demand import (
    RESOURCE_KEYS,
    build_daily_series,
    get_gate_usage,
)
from carrel.plans.grouping.clusters import standardise_activity
from carrel.plans.portrait.totals import ACTIVITY_COLUMNS, patron_totals
from carrel.session import materialize
from carrel.sources import Library

# Tolerance for threshold comparisons, so that floating-point error is not flagged as an anomaly.
EPSILON = 1e-9
FOREST_FEATURES = ("entry_count", "night_entries", "loan_count", "seat_hours")


def kmeans_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    deviations: float = 3.0,
    seed: int = 0
) -> DataFrame:
    """Flag patrons whose centroid distance is more than `deviations` standard deviations above the cluster mean."""
    clustered = with_clusters(
        standardise_activity(Library(spark, data_dir)), "user_id", clusters, seed
    )
    vectors = [
        [col(name)[axis] for axis in range(len(ACTIVITY_COLUMNS))]
        for name in ("point", "centre")
    ]
    patrons = clustered.withColumn("distance", sqrt(squared_distance(*vectors)))
    thresholds = patrons.groupBy("cluster").agg(
        avg("distance") + deviations * stddev_pop("distance")
    )
    is_outlier = col("distance") > col("threshold") + EPSILON
    return patrons.withColumn("threshold", lookup_by_cluster(thresholds)).select(
        "user_id",
        *ACTIVITY_COLUMNS,
        "cluster",
        "distance",
        "threshold",
        is_outlier.alias("is_outlier")
    )


def isolation_forest_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.01,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 0
) -> DataFrame:
    """Score every patron with an isolation forest and flag the top `share` by anomaly score, rounding the count up."""
    patrons = materialize(
        patron_totals(Library(spark, data_dir)).select("user_id", *FOREST_FEATURES)
    )
    points = patrons.withColumn("point", array(*FOREST_FEATURES))
    scored = with_isolation_score(points, "user_id", trees, sample_size, seed).drop(
        "point"
    )
    outlier_count = math.ceil(round(share * patrons.count(), SCORE_DECIMALS))
    ranked = with_rank(scored, [], [-col("score"), col("user_id")])
    return ranked.withColumn("is_outlier", col("rank") <= outlier_count).drop("rank")


def forecast_residual_anomalies(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Label daily gate entries 'high' or 'low' when they fall outside the additive model's prediction interval."""
    fitted = forecast_additive(
        build_daily_series(get_gate_usage(Library(spark, data_dir))), RESOURCE_KEYS
    )
    actual = col("value")
    expected = col("trend") + col("weekly")
    margin = deviations * col("error")
    lower = expected - margin
    upper = expected + margin
    return fitted.select(
        col("resource").alias("gate"),
        "day",
        actual.cast("long").alias("actual"),
        expected.alias("expected"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        when(actual > upper + EPSILON, "high")
        .when(actual < lower - EPSILON, "low")
        .otherwise("none")
        .alias("anomaly"),
    )
