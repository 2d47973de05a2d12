"""Classify users as early birds, night owls or high-frequency learners, using rules or clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log1p, posexplode, when

from carrel.functions.labels import argmax_name
from carrel.functions.numbers import comparable
from carrel.learning.kmeans import with_clusters
from carrel.operators.quantiles import compute_quantiles
from carrel.operators.scaling import z_scores
from carrel.plans.portrait.totals import count_entries_during, entry_totals, seat_totals
from carrel.session import materialize
from carrel.sources import Library, Output


def study_type_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency_quantile: float = 0.8,
    habit_share: float = 0.4
) -> DataFrame:
    """Assign each user a study type using explainable rules: first by active days, then by entry hours."""
    totals = entry_totals(Library(spark, data_dir).entries)
    users = materialize(
        totals.select("user_id", "active_days", "early_share", "night_share")
    )
    frequency_threshold = compute_quantiles(users, ["active_days"], frequency_quantile)[
        "active_days"
    ]
    study_type = (
        when(col("active_days") >= frequency_threshold, "high_frequency")
        .when(col("early_share") >= habit_share, "early_bird")
        .when(col("night_share") >= habit_share, "night_owl")
        .otherwise("regular")
    )
    return users.withColumn("study_type", study_type)


def study_type_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 0
) -> DataFrame:
    """Cluster users by study pattern, and write `study_types` and `study_type_hours` (hourly entries per type).

    Each cluster is labelled by its centroid's highest study-type z-score, or 'regular' if none is above average.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    hourly_entries = array(*[count_entries_during([hour]) for hour in range(24)]).alias(
        "hourly_entries"
    )
    totals = entry_totals(library.entries, hourly_entries).join(
        seat_totals(library.sits), "user_id", "left"
    )
    output_columns = [
        "user_id",
        "early_share",
        "night_share",
        "active_days",
        "seat_hours",
    ]
    users = materialize(
        totals.select(*output_columns, "hourly_entries").fillna(0, "seat_hours")
    )
    type_features = {
        "early_bird": col("early_share"),
        "night_owl": col("night_share"),
        "high_frequency": log1p("active_days"),
    }
    feature_vector = array(
        *z_scores(users, {**type_features, "seat_time": log1p("seat_hours")}).values()
    )
    centroid_scores = {
        name: comparable(col("centre")[i]) for i, name in enumerate(type_features)
    }
    labelled = with_clusters(
        users.withColumn("point", feature_vector), "user_id", clusters, seed
    ).withColumn("study_type", argmax_name({"regular": lit(0.0), **centroid_scores}))
    entries_by_hour = labelled.select(
        "study_type", posexplode("hourly_entries").alias("hour", "entries")
    )
    aggregations = count("*").alias("users"), F.sum("entries").alias("entries")
    output.replace(
        "study_type_hours",
        entries_by_hour.groupBy("study_type", "hour").agg(*aggregations),
    )
    return output.replace(
        "study_types", labelled.select(*output_columns, "cluster", "study_type")
    )
