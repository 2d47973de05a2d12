"""Tests that jobs run on the small, edge-case and empty datasets and match their SQL definition where one exists."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from carrel.cli import JOBS
from carrel.definitions import get_sql_definition
from carrel.functions.pseudonyms import DEMO_KEY
from tests.support import assert_same_table, run_sql

# The catalogue load ingests a batch of source files rather than reading the library tables.
TABLE_JOB_NAMES = [name for name in JOBS if name != "load_catalogue"]
SQL_DEFINED_JOB_NAMES = [
    name for name in TABLE_JOB_NAMES if get_sql_definition(JOBS[name])
]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests' jobs. They run concurrently, as tiny jobs leave most cores idle."""

    def run_job(name, data_dir):
        options = (
            {"key": DEMO_KEY}
            if "key" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        return JOBS[name](spark, data_dir, **options).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(run_job, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOB_NAMES)
def test_job_matches_sql_definition(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), get_sql_definition(JOBS[name]))
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOB_NAMES if name not in SQL_DEFINED_JOB_NAMES]
)
def test_job_without_sql_definition_returns_no_rows_on_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", TABLE_JOB_NAMES)
def test_job_output_has_expected_schema(results, name, data):
    schema = from_arrow_schema(
        results[name, data].result().schema, prefer_timestamp_ntz=True
    )
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[name]
    )
