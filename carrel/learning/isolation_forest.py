"""Isolation forest (Liu, Ting and Zhou 2008): points isolated by few random splits are anomalous.

Each tree is fitted in its own task on a small subsample, as in the paper. Trees have at most 2 * sample_size
nodes regardless of the dataset size, and the forest is broadcast to score every point.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pandas_udf, sequence, xxhash64

from carrel.operators.ranking import top_k

# Trees use a heap layout: node i has children 2i + 1 and 2i + 2. Leaves store a path length instead of a feature.
TREE_SCHEMA = "tree int, feature array<int>, cut array<double>, path array<double>"
LEAF = -1


def with_isolation_score(
    points: DataFrame, key: str, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Add an anomaly `score` in (0, 1] for each row's `point`. Higher scores are more anomalous."""
    num_rows = points.count()
    sample_size = min(sample_size, num_rows)
    if sample_size < 2:
        return points.withColumn("score", lit(0.5))
    max_depth = math.ceil(math.log2(sample_size))

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        nodes = build_tree(
            np.stack(sample["point"]), max_depth, np.random.default_rng([seed, tree_id])
        )
        return pd.DataFrame([(tree_id, *nodes)])

    samples = _sample_per_tree(points, key, num_rows, trees, sample_size, seed)
    tree_rows = sorted(
        samples.groupBy("tree").applyInPandas(fit_tree, TREE_SCHEMA).collect()
    )
    forest = points.sparkSession.sparkContext.broadcast(
        [[np.array(field) for field in row[1:]] for row in tree_rows]
    )

    @pandas_udf("double")
    def mean_path_length(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        return pd.Series(
            sum(path_lengths(matrix, *tree) for tree in forest.value)
            / len(forest.value)
        )

    return points.withColumn(
        "score",
        F.pow(lit(2), -mean_path_length("point") / expected_path_length(sample_size)),
    )


def _sample_per_tree(
    points: DataFrame, key: str, num_rows: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` points per tree by hashing `key`, so samples do not depend on row order or task retries."""

    def uniform_hash(*salt):
        return xxhash64(key, lit(seed), *salt) / 2.0**64 + 0.5

    pool_size = min(num_rows, 2 * trees * sample_size)
    pool = points.where(uniform_hash() <= pool_size / num_rows)
    exploded = pool.select(
        key, "point", explode(sequence(lit(1), lit(trees))).alias("tree")
    )
    candidates = exploded.where(uniform_hash("tree") <= 2 * sample_size / pool_size)
    return top_k(candidates, ["tree"], [uniform_hash("tree"), key], sample_size).select(
        "tree", "point"
    )


def expected_path_length(size: int) -> float:
    """Return the expected depth at which random splits isolate one of `size` points."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree up to `max_depth` by splitting `sample` on random non-constant features at random thresholds."""
    num_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full(num_nodes, LEAF, dtype=np.int32)
    threshold = np.zeros(num_nodes)
    path_length = np.zeros(num_nodes)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, node_points = stack.pop()
        candidate_features = (
            np.flatnonzero(np.ptp(node_points, axis=0)) if len(node_points) else []
        )
        if depth == max_depth or not len(candidate_features):
            path_length[node] = depth + expected_path_length(len(node_points))
            continue
        feature[node] = rng.choice(candidate_features)
        values = node_points[:, feature[node]]
        threshold[node] = rng.uniform(values.min(), values.max())
        stack.append((2 * node + 1, depth + 1, node_points[values <= threshold[node]]))
        stack.append((2 * node + 2, depth + 1, node_points[values > threshold[node]]))
    return feature, threshold, path_length


def path_lengths(
    points: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    path_length: np.ndarray,
) -> np.ndarray:
    """Return the path length of each point in a single tree."""
    row_indices = np.arange(len(points))
    node = np.zeros(len(points), dtype=int)
    while (is_internal := feature[node] != LEAF).any():
        node = np.where(
            is_internal,
            2 * node + 1 + (points[row_indices, feature[node]] > threshold[node]),
            node,
        )
    return path_length[node]
