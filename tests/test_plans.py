"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from carrel.functions.pseudonyms import pseudonymize
from carrel.plans.anomalies import abnormal_passages, long_absence
from carrel.plans.ingest import entry_log_ingest, seat_log_ingest
from carrel.plans.ingest.quality import profile_table
from carrel.plans.portrait import entry_time_frequency
from carrel.plans.recommendation import course_recommendations
from carrel.sources import Library
from tests.support import assert_same_table


def final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_scan_prunes_unused_columns(spark, small, capsys):
    plan = final_plan(entry_time_frequency(spark, small), capsys)
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))
    assert columns == "record_id,user_id,ts,direction"


def test_as_of_date_filter_is_pushed_down(spark, small, capsys):
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThan\(ts,",
        final_plan(long_absence(spark, small), capsys),
    )


def test_abnormal_passages_scans_gate_log_once(spark, small, capsys):
    assert final_plan(abnormal_passages(spark, small), capsys).count("FileScan") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, small, capsys):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(course_recommendations(spark, small), capsys),
    )


def test_explain_output_redacts_padded_key(spark, capsys):
    # Dummy key for testing only.
    plan = final_plan(
        spark.range(3).select(pseudonymize("id", "not-a-real-key")), capsys
    )
    assert "redacted" in plan and "3636" not in plan and "5C5C" not in plan


@pytest.mark.parametrize(
    "records", ["passages", "entries", "gate_entries", "sits", "visits"]
)
def test_deduplication_does_not_sort(spark, small, capsys, records):
    assert "Sort" not in final_plan(getattr(Library(spark, small), records), capsys)


def test_profiling_scans_each_column_once_without_expand(spark, small, capsys):
    log_df = Library(spark, small).raw("entry_records")
    plan = final_plan(profile_table(log_df, {}), capsys)
    assert (
        "Expand" not in plan
        and re.findall(r"FileScan parquet \[(\w+)#\d+L?\]", plan) == log_df.columns
    )


@pytest.mark.parametrize(
    ("ingest", "records"),
    [(entry_log_ingest, "gate_entries"), (seat_log_ingest, "sits")],
)
def test_ingested_logs_return_same_records_without_shuffle(
    spark, awkward, tmp_path, capsys, ingest, records
):
    ingest(spark, awkward, str(tmp_path))
    ingested_df, raw_df = (
        getattr(Library(spark, data_dir), records)
        for data_dir in (str(tmp_path), awkward)
    )
    assert_same_table(ingested_df.toArrow(), raw_df.toArrow())
    assert "Exchange" not in final_plan(ingested_df, capsys)
