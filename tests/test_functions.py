"""Tests comparing column expressions with pure-Python equivalents and known values."""

import hmac
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from carrel.functions.labels import label, label_or_unknown
from carrel.functions.pseudonyms import pseudonymize
from carrel.functions.times import (
    HOUR,
    from_micros,
    to_micros,
    semester,
    slot_index,
    timestamp_ntz_literal,
)
from carrel.plans.dates import next_semester_start, semester_start


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_normalizes_labels(spark):
    raw_df = spark.createDataFrame([(" Main ",), ("  ",), (None,)], "gate string")
    normalized = [
        tuple(row)
        for row in raw_df.select(label("gate"), label_or_unknown("gate")).collect()
    ]
    assert normalized == [("main", "main"), (None, "unknown"), (None, "unknown")]


@pytest.mark.parametrize(
    "moment",
    [
        "2025-03-09 02:30:00.000001",
        "2024-11-03 01:30",
        "1969-12-31 23:59:59.5",
        "9999-12-31",
    ],
)
def test_microsecond_conversion_ignores_daylight_saving(spark, moment):
    moment = datetime.fromisoformat(moment)
    expected = (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    micros_col = to_micros(timestamp_ntz_literal(moment))
    assert evaluate(
        spark, micros_col, slot_index(micros_col, HOUR), from_micros(micros_col)
    ) == (expected, expected // HOUR, moment)


@pytest.mark.parametrize(
    ("day", "name", "start", "following"),
    [
        (date(2025, 1, 31), "2024-autumn", date(2024, 8, 1), date(2025, 2, 1)),
        (date(2025, 2, 1), "2025-spring", date(2025, 2, 1), date(2025, 8, 1)),
        (date(2025, 8, 1), "2025-autumn", date(2025, 8, 1), date(2026, 2, 1)),
    ],
)
def test_semester_names_and_boundaries(spark, day, name, start, following):
    assert evaluate(spark, semester(lit(day))) == (name,)
    assert (semester_start(day), next_semester_start(day)) == (start, following)


# Dummy keys, for testing only.
@pytest.mark.parametrize("key", ["k", "schlüssel", "x" * 64, "y" * 65])
def test_pseudonym_is_hmac_sha256(spark, key):
    users_df = spark.createDataFrame(
        [(20_000_000_000,), (-1,), (None,)], "user_id long"
    )
    expected = [
        hmac.new(key.encode(), message, "sha256").hexdigest()
        for message in (b"20000000000", b"-1")
    ]
    assert [
        row.pseudo_id for row in users_df.select(pseudonymize("user_id", key)).collect()
    ] == [*expected, None]
