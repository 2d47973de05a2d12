"""Tests for privacy job output and its pseudonymisation and anonymisation guarantees."""

from itertools import combinations

import pytest

from carrel.plans.anomalies import campus_safety_alerts
from carrel.plans.privacy import (
    anonymised_release,
    multidimensional_anonymisation,
    pseudonymised_records,
)
from carrel.plans.privacy.audits import PrivacyViolation
from carrel.plans.privacy.generalisation import PrivacyCriteria, verify_release
from tests.support import (
    assert_matches_sql_definition,
    assert_same_columns,
    query,
    rows,
    table,
)

# Dummy key for testing only.
KEY = "not-a-real-key"


@pytest.mark.parametrize(
    "job", [campus_safety_alerts, anonymised_release, pseudonymised_records]
)
@pytest.mark.parametrize("key", [None, ""])
def test_missing_key_fails_before_writing(spark, awkward, tmp_path, job, key):
    with pytest.raises(ValueError, match="key is required"):
        job(spark, awkward, str(tmp_path), key=key)
    assert not list(tmp_path.iterdir())


def test_pseudonymised_tables_drop_identifiers_and_depend_on_key(
    spark, awkward, tmp_path
):
    result = table(pseudonymised_records(spark, awkward, str(tmp_path), key=KEY))
    other_key_result = table(pseudonymised_records(spark, awkward, key=KEY.upper()))
    assert not set(result["pseudo_id"]) & set(other_key_result["pseudo_id"])
    for table_dir in tmp_path.iterdir():
        source_df = spark.read.parquet(f"{awkward}/{table_dir.name}.parquet").drop(
            "user_id", "card_no", "full_name"
        )
        output_df = spark.read.parquet(str(table_dir)).drop("pseudo_id")
        assert (
            output_df.columns == source_df.columns
            and source_df.exceptAll(output_df).isEmpty()
        )


def test_rerun_does_not_duplicate_alerts(spark, awkward, tmp_path):
    counts = [
        campus_safety_alerts(spark, awkward, str(tmp_path), key=KEY).count()
        for _ in range(2)
    ]
    assert counts == [spark.read.parquet(str(tmp_path / "safety_alerts")).count()] * 2


def test_every_patron_is_released_or_suppressed(spark, large, tmp_path):
    assert_matches_sql_definition(
        anonymised_release,
        anonymised_release(spark, large, str(tmp_path), key=KEY),
        large,
    )
    release_df, scheme_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("release", "release_scheme")
    )
    assert release_df.columns == [
        "pseudo_id",
        "gender",
        "college",
        "identity",
        "birth_year",
        "top_doc_type",
    ]
    assert release_df.count() + scheme_df.first().suppressed == len(
        query(large, "FROM patrons")
    )


def test_release_violating_privacy_criteria_is_rejected(spark):
    schema = "gender string, college string, identity string, birth_year string, top_doc_type string"
    release_df = spark.createDataFrame([("f", "*", "*", "*", "law")] * 5, schema)
    population_df = release_df.groupBy("top_doc_type").count()
    verify_release(release_df, population_df, PrivacyCriteria(k=5, l=1, t=0.2))
    with pytest.raises(PrivacyViolation):
        verify_release(release_df, population_df, PrivacyCriteria(k=5, l=2, t=0.2))


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_equivalence_classes_are_tight_disjoint_and_unsplittable(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    dimensions = ["birth", "enrol", "college"]
    assignments = table(multidimensional_anonymisation(spark, data_dir, str(tmp_path)))
    quasi_identifiers_sql = """coalesce(birth_year, 0) AS birth, coalesce(enrol_year, 0) AS enrol,
        coalesce(college, 'unknown') AS college"""
    patrons = query(data_dir, f"SELECT user_id, {quasi_identifiers_sql} FROM patron")
    assert_same_columns(assignments, patrons[["user_id"]])
    bound_cols = [
        f"{dimension}_{bound}" for dimension in dimensions for bound in ("low", "high")
    ]
    equivalence_classes = assignments.merge(patrons).groupby(bound_cols)
    for bounds, members in equivalence_classes:
        assert len(members) >= 5 and (members["class_size"] == len(members)).all()
        for axis, dimension in enumerate(dimensions):
            sorted_values = sorted(members[dimension])
            assert bounds[2 * axis : 2 * axis + 2] == (
                sorted_values[0],
                sorted_values[-1],
            )
            assert len(sorted_values) < 10 or sorted_values[4] == sorted_values[-5]
    for a, b in combinations(equivalence_classes.groups, 2):
        assert any(
            a[low_idx + 1] < b[low_idx] or b[low_idx + 1] < a[low_idx]
            for low_idx in (0, 2, 4)
        )
    assert spark.read.parquet(str(tmp_path / "box_release")).columns == bound_cols


def test_anonymisation_returns_no_rows_for_fewer_than_k_patrons(spark, library):
    assert (
        rows(
            multidimensional_anonymisation(
                spark, library(patrons=[{"user_id": n} for n in range(4)])
            )
        )
        == []
    )
