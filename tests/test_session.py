"""Tests for executor shuffle file cleanup after materialising a DataFrame."""

import time
from pathlib import Path

from carrel.session import materialize
from tests.support import rows


def test_materialize_preserves_rows_and_removes_shuffle_files(spark):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    counts_df = (
        spark.range(1000)
        .repartition(4)
        .selectExpr("id % 2 AS parity")
        .groupBy("parity")
        .count()
    )
    materialized_df = materialize(counts_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert rows(materialized_df) == rows(counts_df) == [(0, 500), (1, 500)]
