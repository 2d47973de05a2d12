"""Numeric helpers for ratios, score rounding and vector arithmetic."""

import operator
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

SCORE_DECIMALS = 9


def comparable(score: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round `score` for ranking so that floating-point summation order does not break ties.

    Spark's built-in `round` converts every value through a decimal string, which would dominate large sorts.
    """
    score = col(score) if isinstance(score, str) else score
    return rint(score * 10.0**decimals) / 10.0**decimals


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of `columns`."""
    return reduce(operator.add, columns)


def share_of_group(value_col: str, *keys: str) -> Column:
    """Divide `value_col` by its group total. Use on aggregates with few rows per group, never on raw records."""
    return try_divide(col(value_col), F.sum(value_col).over(Window.partitionBy(*keys)))


def sum_if(condition: Column, value: Column) -> Column:
    """Aggregate: sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def entropy(share_col: str) -> Column:
    """Aggregate: compute the Shannon entropy, in nats, of positive proportions that sum to 1."""
    return F.sum(col(share_col) * log(1 / col(share_col)))


def squared_distance(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Return the squared Euclidean distance between two points, each given as one column per dimension."""
    return sum_columns((a - b) * (a - b) for a, b in zip(left, right, strict=True))


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow `arrays` to the rows of a NumPy matrix, with NaN for nulls. Runs on executors."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def clipped_ratio(numerator: Column, denominator: Column, limit: float = 2.0) -> Column:
    """Return a correction factor: the ratio clipped to [1/limit, limit], or 1 where it is undefined."""
    ratio = coalesce(try_divide(numerator, denominator), lit(1.0))
    return least(greatest(ratio, lit(1 / limit)), lit(limit))
