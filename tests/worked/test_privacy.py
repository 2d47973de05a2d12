"""Test privacy jobs on two equivalence classes of exactly five patrons born in the same decade, using a dummy HMAC key."""

import hmac

import pytest

from carrel.plans import privacy
from tests.support import at, gate_record, write_library
from tests.worked import parametrize_cases, assert_rows_equal, make_records

KEY = "not-a-real-key"
FIRST_USER_PSEUDONYM = hmac.new(KEY.encode(), b"0", "sha256").hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_library(
        tmp_path_factory.mktemp("privacy"),
        patrons=make_records(
            "user_id gender birth_year",
            *[(user, "fm"[user // 5], 2000 + user) for user in range(10)],
        ),
        books=make_records("book_id doc_type", (10, "law")),
        loans=make_records(
            "user_id book_id borrowed_at",
            *[(user, 10, at("2025-01-06")) for user in (0, 1, 5, 6, None)],
        ),
    )


@parametrize_cases(
    (
        privacy.k_anonymity_l_diversity_audit,
        "true",
        [
            (
                gender,
                "unknown",
                "unknown",
                5,
                True,
                2,
                True,
                0.4**-0.4 * 0.6**-0.6,
                False,
            )
            for gender in "fm"
        ],
    ),
    (
        privacy.anonymisation_loss_report,
        "college_level = 0 AND identity_level = 1 AND birth_level < 2",
        [
            (0, 0, 1, 0, 1, 0, 10, None, 100),
            (0, 0, 1, 1, 2, 2, 0, 5, 50),
            (1, 0, 1, 0, 2, 0, 10, None, 100),
            (1, 0, 1, 1, 3, 1, 0, 10, 100),
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, job, where, expected):
    assert_rows_equal(job(spark, data_dir).filter(where), expected)


def test_release_only_generalises_birth_year_to_decade(spark, data_dir):
    release_df = privacy.anonymised_release(spark, data_dir, key=KEY).drop(
        "college", "identity"
    )
    assert_rows_equal(
        release_df,
        [
            (gender, "2000", *category_count)
            for gender in "fm"
            for category_count in (("law", 2), ("none", 3))
        ],
    )


def test_pseudonym_is_consistent_across_tables(spark, data_dir):
    user_df = privacy.pseudonymised_records(spark, data_dir, key=KEY).filter(
        f"pseudo_id = '{FIRST_USER_PSEUDONYM}'"
    )
    assert_rows_equal(
        user_df.drop("pseudo_id"),
        [("loans", 1, *["2025-01-06 00:00:00"] * 2), ("patrons", 1, None, None)],
    )


def test_two_non_unique_observations_together_reidentify_user(spark, library, tmp_path):
    entries = [(user, "2025-01-06 09:59") for user in range(5)] + [
        (user, "2025-01-06 10:00") for user in (0, 5, 6, 7, 8)
    ]
    gate_log = [
        gate_record(i, *event)
        for i, event in enumerate([*entries, (0, "2025-01-06 09:00", "out")])
    ]
    risks_df = privacy.trail_reidentification_audit(
        spark, library(entry_records=gate_log), str(tmp_path), key=KEY
    )
    assert_rows_equal(
        risks_df.filter(f"pseudo_id = '{FIRST_USER_PSEUDONYM}'").drop("pseudo_id"),
        [(1, 2, 0, 0, 5, 0.2), (2, 1, 1, 1, 1, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "trail_summary")), [(1, 9, 0), (2, 1, 1)]
    )
