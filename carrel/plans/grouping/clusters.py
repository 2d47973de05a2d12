"""Cluster patrons by their entry, loan and seat activity."""

from functools import partial

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    log1p,
)

from carrel.functions.labels import argmax_name
from carrel.functions.numbers import comparable
from carrel.learning.kmeans import (
    count_distinct_points,
    fit_kmeans,
    prepare_points,
    with_clusters,
)
from carrel.operators.categories import MAX_CATEGORIES, categories_of
from carrel.operators.dbscan import dbscan
from carrel.operators.joins import join_totals
from carrel.operators.scaling import z_scores
from carrel.plans.grouping.comparison import GROUP_NAMES, LIGHT_USER
from carrel.plans.portrait.borrowing import category_shares
from carrel.plans.portrait.totals import ACTIVITY_COLUMNS, patron_activity
from carrel.session import materialize, run_concurrently
from carrel.sources import Library, Output

SELECTION_SCHEMA = "k int, cluster int, centre array<double>, members bigint, silhouette double, chosen boolean"


def standardise_activity(library: Library) -> DataFrame:
    """Return each patron's activity totals and a `point` feature vector of their log-transformed z-scores."""
    totals = patron_activity(library)
    scaled_features = z_scores(totals, {name: log1p(name) for name in ACTIVITY_COLUMNS})
    return totals.withColumn("point", array(*scaled_features.values()))


def user_groups_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 5,
    seed: int = 0,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Cluster patrons by activity and borrowed categories, and write `patron_groups` and `group_profiles`.

    Each cluster is labelled by its centroid's highest activity z-score, or 'light_user' if none is above average.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    categories = categories_of(library.books, "doc_type", max_categories)
    user_shares = category_shares(
        library.loans.join(library.books, "book_id", "left"), categories
    ).select("user_id", "shares")
    shares = coalesce("shares", array_repeat(lit(0.0), len(categories)))
    points = (
        standardise_activity(library)
        .join(user_shares, "user_id", "left")
        .withColumn("point", concat("point", shares))
    )
    centroid_scores = {
        GROUP_NAMES[column]: comparable(col("centre")[i])
        for i, column in enumerate(ACTIVITY_COLUMNS)
    }
    group_name = argmax_name({LIGHT_USER: lit(0.0), **centroid_scores})
    clustered = with_clusters(points, "user_id", clusters, seed)
    groups = output.replace(
        "patron_groups",
        clustered.select(
            "user_id", *ACTIVITY_COLUMNS, "cluster", group_name.alias("group_name")
        ),
    )
    means = [avg(column).alias(f"mean_{column}") for column in ACTIVITY_COLUMNS]
    output.replace(
        "group_profiles",
        groups.groupBy("cluster", "group_name").agg(
            count("*").alias("patrons"), *means
        ),
    )
    return groups


def cluster_count_selection(
    spark: SparkSession, data_dir: str, *, max_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return k-means patron clusters for each k >= 2, flagging the k with the highest mean silhouette as `chosen`."""
    points = prepare_points(
        standardise_activity(Library(spark, data_dir)).select("user_id", "point"),
        "user_id",
    )

    def fit_and_evaluate(k: int) -> tuple[float, list]:
        model = fit_kmeans(points, k, seed)
        evaluator = ClusteringEvaluator(featuresCol="vector", predictionCol="cluster")
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=True)
        return evaluator.evaluate(model.transform(points)), list(clusters)

    k_values = range(2, count_distinct_points(points, max_clusters) + 1)
    results = dict(
        zip(
            k_values,
            run_concurrently(spark, *[partial(fit_and_evaluate, k) for k in k_values]),
            strict=True,
        )
    )
    best_k = max(k_values, key=lambda k: results[k][0], default=None)
    rows = [
        (k, cluster, centroid.tolist(), size, silhouette, k == best_k)
        for k, (silhouette, clusters) in results.items()
        for cluster, (centroid, size) in enumerate(clusters)
    ]
    return spark.createDataFrame(rows, SELECTION_SCHEMA)


def user_groups_dbscan(
    spark: SparkSession, data_dir: str, *, eps: float = 0.3, min_points: int = 5
) -> DataFrame:
    """Cluster patrons by activity with DBSCAN. Patrons outside dense regions are 'noise' and have no cluster."""
    points = standardise_activity(Library(spark, data_dir)).select(
        col("user_id").alias("id"), "point"
    )
    assignments = materialize(dbscan(points, len(ACTIVITY_COLUMNS), eps, min_points))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    with_sizes = join_totals(assignments, cluster_sizes, "cluster_id", "left")
    return with_sizes.select(
        col("id").alias("user_id"), "role", "cluster_id", "cluster_size"
    )
