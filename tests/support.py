"""Helpers for building small library datasets and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from carrel.definitions import CLEANED_RECORDS_SQL_PATH, get_sql_definition
from carrel.sources.folders import Folder
from carrel.sources.schemas import TABLE_SCHEMAS, declared_schema

at = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(marker_prefix: str):
    """Inject and expect a crash after data is written but before a marker starting with `marker_prefix` is created."""
    original_mark = Folder.mark

    def mark_or_crash(folder: Folder, name: str) -> None:
        if name.startswith(marker_prefix):
            raise SimulatedCrash("stopped on purpose")
        original_mark(folder, name)

    with patch.object(Folder, "mark", mark_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def write_library(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to Parquet with its declared schema. Omitted columns are null and omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(declared_schema(name))
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def drop_records_from(
    tables: dict[str, list[dict]], cutoff: date
) -> dict[str, list[dict]]:
    """Return `tables` without the entry, seat and loan records whose timestamp is null or on or after `cutoff`."""
    cutoff_ts = datetime.combine(cutoff, datetime.min.time())
    ts_cols = {"entry_records": "ts", "seat_records": "sit_at", "loans": "borrowed_at"}
    return tables | {
        name: [r for r in tables[name] if (r[ts_col] or cutoff_ts) < cutoff_ts]
        for name, ts_col in ts_cols.items()
    }


def gate_record(
    record_id: int,
    user_id: int | None,
    ts: str,
    direction: str = "in",
    logged_at: str | None = None,
) -> dict:
    """Build a gate record for gate 'main'. `logged_at` defaults to `ts`."""
    timestamps = {"ts": at(ts), "logged_at": at(logged_at or ts)}
    return {
        "record_id": record_id,
        "user_id": user_id,
        "gate": "main",
        "direction": direction,
        **timestamps,
    }


def seat_record(
    record_id: int,
    user_id: int,
    sit_at: str,
    leave_at: str,
    logged_at: str | None = None,
) -> dict:
    """Build a seat record for room 'hall'. `logged_at` defaults to `leave_at`."""
    timestamps = {
        "sit_at": at(sit_at),
        "leave_at": at(leave_at),
        "logged_at": at(logged_at or leave_at),
    }
    return {
        "record_id": record_id,
        "user_id": user_id,
        "room": "hall",
        "seat_id": 1,
        **timestamps,
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run `statement` in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def query(data_dir: str, statement: str) -> pd.DataFrame:
    """Run `statement` in DuckDB with the cleaned records in scope and return a pandas DataFrame sorted like `table`."""
    return _sort_frame(
        run_sql(
            data_dir, f"{CLEANED_RECORDS_SQL_PATH.read_text()} FROM ({statement})"
        ).to_pandas()
    )


def table(df: DataFrame) -> pd.DataFrame:
    """Convert `df` to pandas and sort it by its first two columns."""
    return _sort_frame(df.toArrow().to_pandas())


def rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql_definition(
    job: Callable, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that `result_df` matches the output of the SQL definition of `job` on `data_dir`."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, get_sql_definition(job)))


def assert_same_columns(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that `actual` matches `expected` on every column of `expected`."""
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, check_dtype=False, rtol=1e-9
    )


def z_scores(values: pd.DataFrame) -> np.ndarray:
    """Return population z-scores, using 0 for constant columns."""
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()


def reference_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack.extend(adjacency[node])
    return component_by_node


def _sort_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)


def _sorted_rows(arrow_table: pa.Table) -> list[list]:
    records = [list(row.values()) for row in arrow_table.to_pylist()]
    return sorted(
        records,
        key=lambda row: [
            str(value) for value in row if not isinstance(value, float | list)
        ],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
