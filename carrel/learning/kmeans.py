"""Reproducible k-means clustering with MLlib."""

import json

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit
from pyspark.sql.types import ArrayType

from carrel.session import materialize_ordered

MAX_ATTEMPTS = 8
MAX_ITERATIONS = 100
# The fit has converged when no centroid moves further than this, in standardised feature units.
TOLERANCE = 0.01


def prepare_points(points: DataFrame, key: str) -> DataFrame:
    """Add an MLlib `vector` column from the `point` array and materialise the rows in a deterministic order."""
    return materialize_ordered(
        points.withColumn("vector", array_to_vector("point")), key
    )


def count_distinct_points(points: DataFrame, limit: int) -> int:
    """Count the distinct values in the `point` column, up to `limit`."""
    return points.select("point").distinct().limit(limit).count()


def fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit `k` non-empty clusters to the output of `prepare_points`, which must have at least `k` distinct points.

    MLlib's random initialisation can miss rare points and leave a cluster empty. If so, retry with more init steps.
    """
    estimator = KMeans(
        k=k,
        featuresCol="vector",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    for attempt in range(MAX_ATTEMPTS):
        model = (
            estimator.setSeed(seed + attempt).setInitSteps(2 + 4 * attempt).fit(points)
        )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts with k={k}"
    )


def with_clusters(points: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add each row's zero-based `cluster` ID and its `centre`, the exact mean of the cluster's points.

    Produces fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    points = prepare_points(points, key)
    k = count_distinct_points(points, k)
    clustered = (
        fit_kmeans(points, k, seed).transform(points)
        if k > 1
        else points.withColumn("cluster", lit(0))
    )
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("vector")))
    )
    return clustered.drop("vector").withColumn("centre", lookup_by_cluster(centroids))


def lookup_by_cluster(lookup_df: DataFrame) -> Column:
    """Look up the value for each row's `cluster` in `lookup_df`, which has one (cluster, value) row per cluster."""
    values = [value for _, value in sorted(lookup_df.collect())]
    return get(
        from_json(lit(json.dumps(values)), ArrayType(lookup_df.schema[1].dataType)),
        "cluster",
    )
