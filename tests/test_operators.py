"""Tests comparing the skew-safe operators with brute-force implementations.

Size thresholds are set low so that small inputs exercise every code path.
"""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carrel.operators import components
from carrel.operators.components import connected_components
from carrel.operators.dbscan import dbscan
from carrel.operators.mondrian import mondrian
from carrel.operators.near_duplicates import find_similar_groups
from carrel.operators.ordered import with_previous, with_rank, with_running_total
from carrel.operators.pairs import member_pairs
from carrel.operators.quantiles import compute_medians, compute_quantiles
from carrel.operators.ranking import top_k_unseen
from tests.support import rows, reference_components


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, a quarter on a null key, and many ties in `time`."""
    group = when(col("id") % 2 == 0, "hot").when(
        col("id") % 4 == 1, (col("id") % 400).cast("string")
    )
    return spark.range(6000).select(
        "id", group.alias("group"), (xxhash64("id") % 3).alias("time")
    )


def test_with_previous_matches_window_lag(skewed):
    lag_col = lag(struct("time", "id")).over(
        Window.partitionBy("group").orderBy("time", "id")
    )
    assert rows(with_previous(skewed, ["group"], ["time", "id"])) == rows(
        skewed.withColumn("previous", lag_col)
    )


@pytest.mark.parametrize("keys", [["group"], []])
def test_running_totals_and_ranks_match_window_functions(skewed, keys):
    window = Window.partitionBy(*keys)
    totals_df = skewed.select(
        "*",
        F.sum("time").over(window.orderBy("time", "id")),
        F.sum("time").over(window),
    )
    assert rows(with_running_total(skewed, keys, ["time", "id"], col("time"))) == rows(
        totals_df
    )
    ranks_df = skewed.select("*", row_number().over(window.orderBy(desc("time"), "id")))
    assert rows(with_rank(skewed, keys, [-col("time"), col("id")])) == rows(ranks_df)


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    df = spark.range(1_500_000).select(
        "id", (col("id") >= 0).alias("group"), xxhash64("id").alias("time")
    )
    counts_df = (
        with_previous(df, ["group"], ["time", "id"])
        .groupBy(spark_partition_id())
        .agg(F.count("previous"))
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 1_499_999
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_medians_and_quantiles_are_exact(skewed):
    values_df = skewed.filter(col("group").isNotNull()).select(
        "group", (xxhash64("id") % 50).alias("value")
    )
    grouped = defaultdict(list)
    for group, value in values_df.collect():
        grouped[group].append(value)
    assert rows(compute_medians(values_df, ["group"], "value")) == sorted(
        (g, median(v), len(v)) for g, v in grouped.items()
    )
    assert compute_quantiles(skewed, ["id"], 0.8) == {"id": 4799}


def test_top_k_unseen_skips_any_number_of_seen_items(spark):
    ranked_df = spark.range(1, 5001).select(
        lit("a").alias("list"), (-col("id")).alias("item"), col("id").alias("place")
    )
    seen = [(1, -rank) for rank in range(1, 5000) if rank != 7] + [(2, -2)]
    requests_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "a"), (3, "b")], "user_id long, list string"
    )
    seen = spark.createDataFrame(seen, "user_id long, item long")
    result_df = top_k_unseen(
        requests_df, ranked_df.checkpoint(), seen, ["list"], 3
    ).select("user_id", "place")
    assert rows(result_df) == [
        (1, 7),
        (1, 5000),
        (2, 1),
        (2, 3),
        (2, 4),
        (3, 1),
        (3, 2),
        (3, 3),
    ]


def test_tiled_member_pairs_emits_each_pair_once(spark):
    groups = {"large": range(23), "two": range(2), "one": range(1)}
    members = [
        (name, member, len(ids)) for name, ids in groups.items() for member in ids
    ]
    pairs_df = member_pairs(
        spark.createDataFrame(members, "g string, m long, n long"),
        "g",
        "m",
        "n",
        tile=4,
    )
    expected = [
        (name, *pair) for name, ids in groups.items() for pair in combinations(ids, 2)
    ]
    assert rows(pairs_df.select("g", "a", "b")) == sorted(expected)


def test_connected_components_handles_long_chain_hub_and_isolated_edges(spark):
    chain = Random(0).sample(range(3000), 3000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(9000, leaf) for leaf in range(5000, 7000)],
        (-5, -5),
        (-1, -2),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8)
    )
    assert dict(rows(result_df)) == reference_components(edges)


def test_chain_across_many_partitions_converges_in_few_iterations(spark, monkeypatch):
    session = spark.newSession()
    choose_parents = components._choose_parents
    calls = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(components, "FEW_EDGES", 20)
    monkeypatch.setattr(
        components,
        "_choose_parents",
        lambda edges, seed: calls.append(seed) or choose_parents(edges, seed),
    )
    chain = Random(0).sample(range(3000), 3000)
    edges = [pair for pair in zip(chain, chain[1:], strict=False) if pair[0] % 1000]
    result_df = connected_components(session.createDataFrame(edges, "a long, b long"))
    assert dict(rows(result_df)) == reference_components(edges) and 2 < len(calls) < 16


WEIGHTS = {
    "all tied": lambda rng: 1.0,
    "tied after rounding": lambda rng: rng.choice([0.5, 1.0])
    + rng.randrange(3) * 1e-11,
    "steep": lambda rng: rng.paretovariate(1.0),
}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_groups_match_brute_force_jaccard(spark, threshold):
    rng = Random(2)
    base_sets = [
        set(rng.sample(range(80), rng.choice([1, 4, 5, 10, 20]))) for _ in range(25)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(80), rng.randrange(3))) or {0}
        for _ in range(300)
    ]
    matches = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if len(a & b) / len(a | b) >= threshold
    ]
    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "id long, elements array<long>"
    )
    assert dict(rows(find_similar_groups(sets_df, threshold))) == reference_components(
        matches
    )


@pytest.mark.parametrize(("dimensions", "few_points"), [(2, 1), (3, 32)])
def test_dbscan_matches_brute_force(spark, dimensions, few_points):
    rng = np.random.default_rng(3)
    eps = 0.3
    min_points = 5
    blobs = rng.uniform(-1.5, 1.5, (30, 1, dimensions)) + rng.normal(
        0, 0.05, (30, 20, dimensions)
    )
    outer_points = blobs[:, 0] + rng.normal(0, 0.22, (3, 30, dimensions))
    points = np.vstack(
        [
            *blobs,
            *outer_points,
            rng.uniform(-2.5, 2.5, (80, dimensions)),
            np.full((300, dimensions), 4.0),
        ]
    )
    within_eps = np.linalg.norm(points[:, None] - points, axis=2) <= eps
    is_core = within_eps.sum(axis=1) >= min_points
    clusters = reference_components(
        np.argwhere(within_eps & is_core & is_core[:, None]).tolist()
    )
    expected = []
    for index, neighbours in enumerate(within_eps):
        cluster = min(
            (clusters[core_id] for core_id in np.flatnonzero(neighbours & is_core)),
            default=None,
        )
        expected.append(
            (
                index,
                "core" if is_core[index] else "noise" if cluster is None else "border",
                cluster,
            )
        )
    points_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert rows(dbscan(points_df, dimensions, eps, min_points, few_points)) == expected


def test_distributed_mondrian_matches_single_task_result(spark):
    rng = Random(4)
    counts = Counter((rng.randrange(12), rng.choice("abcé图")) for _ in range(200))
    cells_df = spark.createDataFrame(
        [(*cell, count) for cell, count in counts.items()],
        "x int, y string, count long",
    )
    distributed_rows, single_task_rows = (
        rows(mondrian(cells_df, ["x", "y"], 5, cells_per_task).select("x", "y", "box"))
        for cells_per_task in (12, 1000)
    )
    assert distributed_rows == single_task_rows
    assert len(single_task_rows) == len(counts)
