"""Join hints for two cases that Spark plans poorly by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_totals(
    df: DataFrame, totals: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to an aggregate with one row per key.

    Spark would run this join in the aggregate's stage, where it cannot split a hot key. Rebalancing puts the
    aggregate in a separate stage, so it is broadcast if small at runtime and joined with skew handling otherwise.
    """
    return df.join(
        totals.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def without_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the output of a large `explode`, whose growth Spark's size estimates ignore."""
    return exploded.hint("merge")
