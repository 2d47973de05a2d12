"""Exact quantiles from running counts, so that no task ever holds all values of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from carrel.operators.ordered import with_running_total


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the interpolated `median` and the count (`observations`) of the non-null values in each group."""
    running_counts = _running_counts(df, keys, value_col)
    midpoint = col("total") / 2
    spans_midpoint = (col("running") - col("count") <= midpoint) & (
        col("running") >= midpoint
    )
    return (
        running_counts.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max("total").alias("observations"))
    )


def compute_quantiles(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float | None]:
    """Return each column's smallest value with a cumulative share of at least `quantile`, or None if it has no values."""
    running_counts = _running_counts(
        df.unpivot([], list(columns), "name", "value"), ["name"], "value"
    )
    quantiles = (
        running_counts.filter(col("running") / col("total") >= quantile)
        .groupBy("name")
        .agg(F.min("value"))
    )
    return dict.fromkeys(columns) | dict(quantiles.collect())


def _running_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return with_running_total(counts, keys, [value_col], col("count"))
