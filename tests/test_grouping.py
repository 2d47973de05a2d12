"""Tests for clustering and outlier detection. Cluster IDs are arbitrary, so the tests check invariants."""

import math

import numpy as np
import pytest

from carrel.plans.anomalies import isolation_forest_outliers, kmeans_outliers
from carrel.plans.grouping import (
    cluster_count_selection,
    study_type_clusters,
    user_groups_kmeans,
)
from tests.support import assert_same_columns, query, z_scores, table

ACTIVITY_COLUMNS = ["entry_count", "loan_count", "seat_hours"]


@pytest.fixture(params=["awkward", "large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def totals(data_dir):
    return query(
        data_dir,
        "SELECT user_id, entry_count, loan_count, seat_hours FROM patron_total",
    )


def converged_centres(
    points: np.ndarray, assignments: np.ndarray, k: int
) -> np.ndarray:
    """Return the centroids, asserting that no cluster is empty and at least 95% of points belong to the nearest one."""
    assert set(assignments) == set(range(k))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == assignments
    ).mean() >= 0.95
    return centroids


def label_centres(centroids: np.ndarray, labels: list[str], default: str) -> np.ndarray:
    return np.array(
        [
            labels[centroid[:3].argmax()] if centroid[:3].max() > 0 else default
            for centroid in centroids
        ]
    )


def test_patron_groups_converge_and_are_labelled_by_centroid(
    spark, data_dir, totals, tmp_path
):
    groups = table(user_groups_kmeans(spark, data_dir, str(tmp_path)))
    assert_same_columns(groups, totals)
    loans = query(
        data_dir, "SELECT user_id, doc_type, count(*) AS n FROM book_loan GROUP BY ALL"
    ).dropna()
    loan_counts = (
        loans.pivot(index="user_id", columns="doc_type", values="n")
        .reindex(totals["user_id"])
        .fillna(0)
    )
    loan_shares = (
        loan_counts.to_numpy() / totals[["loan_count"]].clip(lower=1).to_numpy()
    )
    centroids = converged_centres(
        np.hstack([z_scores(np.log1p(totals[ACTIVITY_COLUMNS])), loan_shares]),
        groups["cluster"],
        5,
    )
    labels = label_centres(
        centroids, ["frequent_visitor", "borrower", "seat_regular"], "light_user"
    )
    assert (groups["group_name"] == labels[groups["cluster"]]).all()
    assert table(spark.read.parquet(str(tmp_path / "group_profiles")))[
        "patrons"
    ].sum() == len(totals)


def test_patron_groups_are_deterministic(spark, awkward):
    assert_same_columns(*(table(user_groups_kmeans(spark, awkward)) for _ in range(2)))


def test_study_type_clusters_converge_and_are_labelled_by_centroid(
    spark, data_dir, tmp_path
):
    users = table(study_type_clusters(spark, data_dir, str(tmp_path)))
    raw_features = query(
        data_dir,
        """SELECT user_id, avg((hour(ts) BETWEEN 5 AND 8)::INT) AS early_share,
            avg((hour(ts) NOT BETWEEN 5 AND 19)::INT) AS night_share, count(DISTINCT ts::DATE) AS active_days,
            (SELECT coalesce(sum(micros), 0) / 3600e6 FROM sit WHERE user_id = entry.user_id) AS seat_hours
        FROM entry GROUP BY user_id""",
    )
    assert_same_columns(users, raw_features)
    features = raw_features[["early_share", "night_share"]].join(
        np.log1p(raw_features[["active_days", "seat_hours"]])
    )
    centroids = converged_centres(z_scores(features), users["cluster"], 4)
    labels = label_centres(
        centroids, ["early_bird", "night_owl", "high_frequency"], "regular"
    )
    assert (users["study_type"] == labels[users["cluster"]]).all()
    hourly_counts = table(spark.read.parquet(str(tmp_path / "study_type_hours")))
    assert hourly_counts["entries"].sum() == len(query(data_dir, "FROM entry"))


def test_cluster_count_selection_reports_correct_silhouette_scores(
    spark, data_dir, totals
):
    points = z_scores(np.log1p(totals[ACTIVITY_COLUMNS]))
    fits = table(cluster_count_selection(spark, data_dir))
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    point_indices = np.arange(len(points))
    assert list(fits["k"].unique()) == list(range(2, 9))
    assert set(fits.loc[fits["chosen"], "k"]) == {
        fits["k"][fits["silhouette"].idxmax()]
    }
    for k, fit in fits.groupby("k"):
        centroids = np.stack(fit["centre"])
        assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        sizes = np.bincount(assignments)
        assert list(fit["members"]) == list(sizes)
        assert (
            np.linalg.norm(
                converged_centres(points, assignments, k) - centroids, axis=1
            ).max()
            <= 0.1
        )
        distance_sums = squared_distances @ np.eye(k)[assignments]
        intra_dist = distance_sums[point_indices, assignments] / np.maximum(
            sizes[assignments] - 1, 1
        )
        inter_dist = np.where(
            np.eye(k)[assignments], np.inf, distance_sums / sizes
        ).min(axis=1)
        silhouettes = np.where(
            sizes[assignments] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )
        assert fit["silhouette"].to_numpy() == pytest.approx(silhouettes.mean())


def test_kmeans_outliers_exceed_three_sigma_distance_threshold(spark, data_dir, totals):
    patrons = table(kmeans_outliers(spark, data_dir))
    points = z_scores(np.log1p(totals[ACTIVITY_COLUMNS]))
    assert_same_columns(patrons, totals)
    centroids = converged_centres(points, patrons["cluster"], 5)
    assert patrons["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids[patrons["cluster"]], axis=1)
    )
    threshold = patrons.groupby("cluster")["distance"].transform(
        lambda group: group.mean() + 3 * group.std(ddof=0)
    )
    assert patrons["threshold"].to_numpy() == pytest.approx(threshold.to_numpy())
    assert (patrons["is_outlier"] == (patrons["distance"] > threshold + 1e-9)).all()


def test_isolation_forest_flags_top_one_percent(spark, data_dir, totals):
    patrons = table(isolation_forest_outliers(spark, data_dir))
    assert_same_columns(patrons, totals)
    ranked = patrons.sort_values(
        ["score", "user_id"], ascending=[False, True], ignore_index=True
    )
    assert (ranked["is_outlier"] == (ranked.index < math.ceil(len(ranked) / 100))).all()
    assert ranked["score"].between(0, 1, inclusive="right").all()
    assert ranked["score"].median() < 0.5
    assert ranked["entry_count"].idxmax() < 0.05 * len(ranked)
    assert ranked.groupby("is_outlier")["entry_count"].mean().is_monotonic_increasing
