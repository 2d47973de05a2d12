"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from carrel.session import build_session
from tests.awkward_library import make_edge_case_tables
from tests.support import write_library


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail any query that plans an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Tests run thousands of tiny stages, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("carrel tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to a provided dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return the path to a synthetic dataset with ties, nulls, duplicates, boundary values and hot keys."""
    return write_library(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_library(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def library(spark, tmp_path_factory):
    """Return a factory that writes tables (lists of dicts) to a new directory and returns its path.

    Omitted tables are empty.
    """
    return lambda **tables: write_library(tmp_path_factory.mktemp("library"), **tables)
