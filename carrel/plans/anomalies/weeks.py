"""Model-based anomaly alerts for each user's weekly gate activity."""

import math
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from carrel.functions.numbers import SCORE_DECIMALS, comparable, squared_distance
from carrel.functions.pseudonyms import DEMO_KEY, pseudonymize
from carrel.functions.times import is_before, week_start
from carrel.learning.isolation_forest import with_isolation_score
from carrel.learning.kmeans import with_clusters
from carrel.operators.joins import join_totals
from carrel.operators.ordered import with_rank
from carrel.operators.scaling import z_scores
from carrel.plans.dates import AS_OF
from carrel.plans.portrait.totals import NIGHT_HOURS
from carrel.session import materialize, run_concurrently
from carrel.sources import Library, Output

USER_WEEK_KEYS = ["pseudo_id", "week_start"]
COUNT_COLUMNS = ("entries", "night_entries", "imbalance")
MODELS = ("kmeans", "forest", "trend")
# Clusters smaller than this fraction of the largest are treated as anomalous and excluded as reference centroids.
MIN_NORMAL_CLUSTER_SHARE = 0.1
# Ridge penalty that keeps a user's slope (per year) near zero until their history spans a few months.
SLOPE_PENALTY = 0.1


def model_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str,
    as_of: date = AS_OF,
    share: float = 0.01,
    clusters: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Score each user-week before `as_of` with k-means, an isolation forest and a per-user trend model.

    Each model flags the top `share` of user-weeks, rounding the count up. Flagged rows and the models that flagged them
    overwrite the `as_of` partition of `model_alerts`. User IDs are pseudonymised; re-identification requires `key`.
    """
    user_weeks = materialize(
        _weekly_counts(
            pseudonymize("user_id", key), Library(spark, data_dir).passages, as_of
        )
    )
    trend_score = F.abs(col("entries") - col("expected")) / sqrt(1 + col("expected"))
    scored = _with_outlier_scores(
        _with_expected_entries(user_weeks), user_weeks, clusters, seed
    ).withColumn("trend_score", trend_score)
    scored = materialize(
        scored.select(
            *USER_WEEK_KEYS,
            *COUNT_COLUMNS,
            "expected",
            *(f"{model}_score" for model in MODELS),
        )
    )

    outlier_count = math.ceil(round(share * user_weeks.count(), SCORE_DECIMALS))
    flags = run_concurrently(
        spark,
        *(partial(_flag_top_scores, scored, model, outlier_count) for model in MODELS),
    )
    severity = (
        when(size("models") > 1, "high")
        .when(size("models") == 1, "low")
        .otherwise("none")
    )
    labelled = scored.withColumn("models", array_compact(array(*flags))).withColumn(
        "severity", severity
    )
    Output(spark, out_dir).replace(
        f"model_alerts/as_of={as_of}", labelled.filter(size("models") > 0)
    )
    return labelled.drop("models")


def demo_model_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `model_anomaly_alerts` with the public demo key. Never use this on real data."""
    return model_anomaly_alerts(spark, data_dir, key=DEMO_KEY)


def _weekly_counts(pseudo_id: Column, passages: DataFrame, as_of: date) -> DataFrame:
    entries = count_if("is_entry")
    return (
        passages.filter(is_before("ts", as_of))
        .groupBy("user_id", week_start("ts").alias("week_start"))
        .agg(
            entries.alias("entries"),
            count_if(col("is_entry") & hour("ts").isin(*NIGHT_HOURS)).alias(
                "night_entries"
            ),
            F.abs(2 * entries - count("*")).alias("imbalance"),
        )
        .select(pseudo_id, "week_start", *COUNT_COLUMNS)
    )


def _with_expected_entries(user_weeks: DataFrame) -> DataFrame:
    """Add `expected` entries: the user's linear trend multiplied by a weekly seasonal factor shared by all users.

    Each user has one row per week, so window partition size is bounded by the number of weeks.
    """
    user_window = Window.partitionBy("pseudo_id")
    normalised = user_weeks.withColumn(
        "relative", try_divide("entries", avg("entries").over(user_window))
    )
    seasonal_factors = normalised.groupBy("week_start").agg(
        coalesce(avg("relative"), lit(1.0)).alias("season")
    )
    season = col("season")
    entries = col("entries")
    year = unix_date("week_start") / 365
    level, mean_year = (
        try_divide(F.sum(x).over(user_window), F.sum(season).over(user_window))
        for x in (entries, season * year)
    )
    centred = join_totals(user_weeks, seasonal_factors, "week_start").withColumns(
        {"level": level, "time": year - mean_year}
    )
    level, time = col("level"), col("time")
    slope = F.sum(time * entries).over(user_window) / (
        F.sum(season * time * time).over(user_window) + SLOPE_PENALTY
    )
    return centred.withColumn(
        "expected", comparable(greatest(season * (level + slope * time), lit(0.0)))
    )


def _with_outlier_scores(
    df: DataFrame, user_weeks: DataFrame, clusters: int, seed: int
) -> DataFrame:
    """Add `kmeans_score` and `forest_score`, using log-transformed counts standardised over all `user_weeks`."""
    features = z_scores(
        user_weeks, {name: log1p(name) for name in COUNT_COLUMNS}
    ).values()
    points = df.withColumns({"id": struct(*USER_WEEK_KEYS), "point": array(*features)})
    clustered = with_clusters(points, "id", clusters, seed)
    cluster_sizes = clustered.groupBy("centre").count().collect()
    normal_centroids = [
        row.centre
        for row in cluster_sizes
        if row["count"]
        >= MIN_NORMAL_CLUSTER_SHARE * max(other["count"] for other in cluster_sizes)
    ]
    point = [col("point")[axis] for axis in range(len(COUNT_COLUMNS))]
    distances = array(
        *(
            sqrt(squared_distance(point, map(lit, centroid)))
            for centroid in normal_centroids
        )
    )
    clustered = clustered.withColumn(
        "kmeans_score", comparable(array_min(distances.cast("array<double>")))
    )
    scored = with_isolation_score(
        clustered, "id", trees=100, sample_size=256, seed=seed
    )
    return scored.withColumnRenamed("score", "forest_score")


def _flag_top_scores(scored: DataFrame, model: str, flagged: int) -> Column:
    """Return a column with the `model` name for its `flagged` highest-scoring rows, and null otherwise."""
    sort_keys = [-col(f"{model}_score"), *map(col, USER_WEEK_KEYS)]
    cutoff_row = (
        with_rank(scored, [], sort_keys)
        .filter(col("rank") == flagged)
        .select(*sort_keys)
        .first()
    )
    return when(
        (
            struct(*sort_keys) <= struct(*map(lit, cutoff_row))
            if cutoff_row
            else lit(False)
        ),
        model,
    )
