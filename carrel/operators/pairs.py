"""Within-group pair generation, for cases where the pairs themselves are the required output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carrel.operators.joins import without_broadcast

TILE_SIZE = 256


def member_pairs(
    members: DataFrame,
    group_col: str,
    member_col: str,
    size_col: str,
    passive: Column | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return one row (a, b) with a < b for each pair of members in a group, along with the group's other columns.

    `members` must be deduplicated and hold the group size in `size_col`. Pairs of two `passive` members are skipped
    at no cost. Large groups are hashed into buckets of about `tile` members, and each pair of buckets gets its own
    join key, which spreads the work across many tasks.
    """
    members = members.withColumn("_passive", lit(False) if passive is None else passive)
    num_buckets = ceil(col(size_col) / tile)
    bucket = pmod(xxhash64(member_col), num_buckets)
    other_bucket = explode(sequence(lit(0), num_buckets - 1))
    left = (
        members.filter(~col("_passive"))
        .drop("_passive")
        .select("*", bucket.alias("_row"), other_bucket.alias("_column"))
    )
    right = members.select(
        group_col,
        col(member_col).alias("_other"),
        "_passive",
        other_bucket.alias("_row"),
        bucket.alias("_column"),
    )
    return (
        without_broadcast(left)
        .join(right, [group_col, "_row", "_column"])
        .filter(col("_passive") | (col(member_col) < col("_other")))
        .withColumns(
            {"a": least(member_col, "_other"), "b": greatest(member_col, "_other")}
        )
        .drop(member_col, "_other", "_passive", "_row", "_column")
    )
