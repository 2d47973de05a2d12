"""Window calculations that stay parallel when group sizes are heavily skewed.

A standard window sorts each group in one task. Here a small sample provides range boundaries that split large groups
into blocks of similar size; a group with no sampled row remains a single block. The window runs per block, and values
carried over from preceding blocks come from a summary with one row per block. For any input, the sample has at most
MAX_BLOCKS rows and the summary twice that, so both are broadcast and the rows are shuffled only once.

The input is read three times. The `order_by` columns sort ascending and must be non-null and uniquely identify a row
within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carrel.session import materialize, get_shuffle_partitions

BLOCKS_PER_TASK = 8
MAX_BLOCKS = 2**16 - 1


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `order_by` and `values` columns (null for a group's first row)."""
    blocked = _with_blocks(df, keys, order_by)
    row = struct(*order_by, *values)
    summary = _aggregate_blocks(blocked, keys, F.max(row))
    carryover = summary.withColumn(
        "_carry", lag("_summary").over(_cross_block_window(keys))
    )
    previous = coalesce(lag(row).over(_within_block_window(keys, order_by)), "_carry")
    return _join_summary(blocked, carryover, keys).select(
        *df.columns, previous.alias("previous")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `running`, the cumulative sum of `value` including the current row, and `total`, its sum over the group."""
    return with_running_totals(
        df, keys, order_by, {"running": value}
    ).withColumnRenamed("running_total", "total")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: dict[str, Column],
) -> DataFrame:
    """For each entry in `values`, add its inclusive cumulative sum as `<name>` and its group total as `<name>_total`.

    The input is materialised so that ordering by floating-point sums is consistent across the three reads.
    """
    blocked = _with_blocks(materialize(df), keys, order_by)
    cross_block = _cross_block_window(keys)
    within_block = _within_block_window(keys, order_by)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing

    def sum_blocks(frame_end: int) -> Column:
        window = cross_block.rowsBetween(first, frame_end)
        return struct(
            *(F.sum(f"_summary.{name}").over(window).alias(name) for name in values)
        )

    summary = _aggregate_blocks(
        blocked,
        keys,
        struct(*(F.sum(value).alias(name) for name, value in values.items())),
    )
    carryover = summary.withColumns(
        {"_before": sum_blocks(-1), "_total": sum_blocks(last)}
    )
    sums = {}
    for name, value in values.items():
        sums[name] = F.sum(value).over(within_block.rowsBetween(first, 0)) + coalesce(
            f"_before.{name}", lit(0)
        )
        sums[f"{name}_total"] = coalesce(
            f"_total.{name}", F.sum(value).over(within_block.rowsBetween(first, last))
        )
    return _join_summary(blocked, carryover, keys).select(
        *df.columns, *(x.alias(name) for name, x in sums.items())
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group, in ascending `order_by` order. Negate an expression to sort descending."""
    sort_cols = {f"_order{i}": column for i, column in enumerate(order_by)}
    ranked = with_running_total(
        df.withColumns(sort_cols), keys, list(sort_cols), lit(1)
    )
    return ranked.select(*df.columns, col("running").alias(rank_col))


def _with_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_block`, which increases with `order_by` within a group, and `_split`, true if the group has boundaries."""
    num_bits = min(
        BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
    ).bit_length()
    # Any boundaries are valid for any group, so collisions are harmless and the hash alone can be the join key.
    group_hash = xxhash64(*keys, lit(0))
    # Hashing all columns keeps the three reads of a narrow input identical, so they reuse its last shuffle.
    row_hash = xxhash64(*df.columns)
    sample = df.groupBy(pmod(row_hash, lit(2**num_bits - 1))).agg(
        coalesce(min_by(group_hash, row_hash), lit(0)).alias("_group"),
        *[min_by(name, row_hash).alias(name) for name in order_by],
    )
    boundaries = sort_array(collect_list(struct(*order_by))).alias("_cuts")
    if keys:
        blocked = df.withColumn("_group", group_hash).join(
            broadcast(sample.groupBy("_group").agg(boundaries)), "_group", "left"
        )
    else:
        blocked = df.withColumn("_cuts", sample.agg(boundaries).scalar())
    blocked = blocked.withColumns(
        {"_split": col("_cuts").isNotNull(), "_block": lit(0)}
    )
    for bit in reversed(range(num_bits)):
        candidate_block = col("_block") + 2**bit
        reaches_boundary = get("_cuts", candidate_block - 1) <= struct(*order_by)
        blocked = blocked.withColumn(
            "_block", when(reaches_boundary, candidate_block).otherwise(col("_block"))
        )
    return blocked.drop("_group", "_cuts")


def _aggregate_blocks(
    blocked: DataFrame, keys: Sequence[str], aggregate: Column
) -> DataFrame:
    return (
        blocked.filter("_split")
        .groupBy(*keys, "_block")
        .agg(aggregate.alias("_summary"))
    )


def _join_summary(
    blocked: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Struct equality is null-safe, so a null key is treated like any other group.
    join_key = struct(*keys, "_block")
    keyed_summary = summary.withColumn("_address", join_key).drop(*keys, "_block")
    return blocked.withColumn("_address", join_key).join(
        broadcast(keyed_summary), "_address", "left"
    )


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_block")


def _within_block_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(*order_by)
