"""Helpers for categorical labels, which may be null, blank, or inconsistent in case and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    lower,
    mode,
    stack,
    trim,
    when,
)

UNKNOWN = "unknown"


def label(col_name: str) -> Column:
    """Trim and lowercase a column, converting blanks to null and preserving the column name."""
    return when(trim(col_name) != "", lower(trim(col_name))).alias(col_name)


def label_or_unknown(col_name: str) -> Column:
    """Apply `label` and fill nulls with `UNKNOWN`, for reports that treat missing values as their own group."""
    return coalesce(label(col_name), lit(UNKNOWN)).alias(col_name)


def most_frequent(column: Column | str) -> Column:
    """Aggregate: return the most frequent non-null label, or the smallest on a tie. Uses one counter per label."""
    return mode(column, deterministic=True)


def argmax_name(columns: dict[str, Column]) -> Column:
    """Return the key of the largest value in `columns`, or the first such key on a tie."""
    max_value = greatest(*columns.values())
    return coalesce(
        *[when(value == max_value, name) for name, value in columns.items()]
    )


def unpivot(columns: dict[str, Column], name_col: str, value_col: str) -> Column:
    """Generate one row per entry in `columns`, with the key in `name_col` and the value in `value_col`."""
    stack_args = [arg for key, column in columns.items() for arg in (lit(key), column)]
    return stack(lit(len(columns)), *stack_args).alias(name_col, value_col)
