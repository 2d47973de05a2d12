"""Lift: an entity's preference for a category relative to the overall population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carrel.operators.joins import join_totals
from carrel.session import materialize


def with_share_and_lift(
    counts: DataFrame, entity_keys: Sequence[str], category_col: str, value_col: str
) -> DataFrame:
    """Add each row's `share` of its entity's total and its `lift` over the category's overall share.

    `counts` must have one row per entity and category.
    """
    counts = materialize(counts)
    entity_totals = counts.groupBy(*entity_keys).agg(F.sum(value_col).alias("_owner"))
    category_totals = counts.groupBy(category_col).agg(
        F.sum(value_col).alias("_option")
    )
    share = col(value_col) / col("_owner")
    overall_share = col("_option") / counts.agg(F.sum(value_col)).scalar()
    return join_totals(
        join_totals(counts, category_totals, category_col), entity_totals, entity_keys
    ).select(
        *counts.columns, share.alias("share"), (share / overall_share).alias("lift")
    )
