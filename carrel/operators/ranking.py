"""Top-k ranking operators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from carrel.session import get_shuffle_partitions

POSITIONS_PER_ROW = 4096


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so even a huge group shuffles only `k` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` largest `scores` in each row, breaking ties by lowest index. Runs within one task."""
    k = min(k, scores.shape[1])
    kth_largest = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_largest
    tied = scores == kth_largest
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def top_k_unseen(
    requests: DataFrame,
    rankings: DataFrame,
    seen: DataFrame,
    keys: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """For each row of `requests` (user, *keys), return the top `k` items of that ranking that the user has not seen.

    `seen` has exactly two columns: user and item. `rankings` has (*keys, item, place), with `place` consecutive from
    1. If a user has seen n items of a ranking, the result lies in its first k + n positions. Only those are looked
    up, so the cost scales with the number of requests and seen items rather than with users times items.
    """
    user_col, item_col = seen.columns
    request_keys = [user_col, *keys]
    seen_counts = (
        seen.join(rankings.select(item_col, *keys), item_col)
        .groupBy(*request_keys)
        .count()
    )
    depth = coalesce("count", lit(0)) + k
    # Explode in two steps to keep the arrays small, even for users who have seen many items.
    chunk_start = explode(sequence(lit(1), depth, lit(POSITIONS_PER_ROW)))
    position = explode(
        sequence("_first", least(col("_first") + POSITIONS_PER_ROW - 1, depth))
    )
    lookups = (
        requests.join(seen_counts, request_keys, "left")
        .withColumn("_first", chunk_start)
        .withColumn("place", position)
    )
    # The top positions of a single global ranking are hot keys, so replicate them and salt the join by user.
    num_salts = (
        lit(1)
        if keys
        else ceil(
            get_shuffle_partitions(rankings.sparkSession)
            * k
            / greatest("place", lit(k))
        )
    )
    salted_rankings = rankings.withColumn(
        "_copy", explode(sequence(lit(0), num_salts - 1))
    )
    lookups = lookups.drop("count", "_first").withColumn(
        "_copy", pmod(xxhash64(user_col), num_salts)
    )
    # As the preserved side of an outer join, the exploded lookups cannot be broadcast, but a small ranking still can.
    candidates = lookups.join(salted_rankings, [*keys, "place", "_copy"], "left").drop(
        "_copy"
    )
    return top_k(
        candidates.join(seen, [user_col, item_col], "left_anti"),
        request_keys,
        ["place"],
        k,
        rank_col,
    ).dropna(subset=item_col)
