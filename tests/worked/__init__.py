"""Hand-calculated results that independently verify the jobs and their SQL definitions.

Each module defines a small synthetic library dataset covering ties, nulls and boundary values for the jobs it tests.
"""

from datetime import date

import pytest
from pyspark.sql import DataFrame


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build a dict per row, keyed by the space-separated `columns`. Rows may omit trailing values."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def parametrize_cases(*cases: tuple):
    """Parametrize a test with (job, filter condition, expected rows) tuples."""
    return pytest.mark.parametrize(
        ("job", "where", "expected"), cases, ids=[job.__name__ for job, *_ in cases]
    )


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the sorted rows of `df` equal `expected`, comparing dates and timestamps as strings and floats approximately."""

    def to_comparable(value):
        return (
            pytest.approx(value)
            if isinstance(value, float)
            else str(value) if isinstance(value, date) else value
        )

    assert [
        tuple(map(to_comparable, row)) for row in df.orderBy(*df.columns).collect()
    ] == expected
