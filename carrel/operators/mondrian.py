"""Strict Mondrian partitioning (LeFevre, DeWitt and Ramakrishnan 2006).

The input is pre-aggregated to one count per distinct value combination (a cell), so its size is bounded by the
attribute domains rather than the number of people. Large boxes are split in parallel, level by level, using their
marginal counts. A box with few cells is partitioned locally in a single task.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    least,
    lit,
    when,
)

from carrel.operators.ranking import top_k
from carrel.session import materialize, materialize_with_stats

CELLS_PER_TASK = 1000


def mondrian(
    cells: DataFrame,
    dimensions: Sequence[str],
    k: int,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Assign a `box` to `cells` (*dimensions, count), splitting boxes while both sides keep a count of at least `k`.

    Each box is split on the splittable dimension with the most distinct values, as close to the median as possible.
    """
    cells = materialize(cells.withColumn("box", lit("")))
    local_cells = cells.limit(0)
    unsplittable = cells.limit(0)
    while not cells.isEmpty():
        large_boxes = materialize(
            cells.groupBy("box")
            .count()
            .where(col("count") > cells_per_task)
            .select("box")
        )
        local_cells = local_cells.unionByName(
            cells.join(large_boxes, "box", "left_anti")
        )
        if large_boxes.isEmpty():
            break
        to_split = cells.join(large_boxes, "box")
        splits = materialize(_find_best_splits(to_split, dimensions, k))
        unsplittable = unsplittable.unionByName(
            to_split.join(splits, "box", "left_anti")
        )
        is_above = coalesce(*[col(name) > col(f"cut_{name}") for name in dimensions])
        children = to_split.join(splits, "box").withColumn(
            "box", concat("box", when(is_above, "1").otherwise("0"))
        )
        cells = materialize_with_stats(children.select(*cells.columns))

    def split_box(box: pd.DataFrame) -> pd.DataFrame:
        codes = np.column_stack(
            [np.unique(box[name], return_inverse=True)[1] for name in dimensions]
        )
        return box.assign(
            box=box["box"] + _partition_locally(codes, box["count"].to_numpy(), k)
        )

    return (
        local_cells.groupBy("box")
        .applyInPandas(split_box, local_cells.schema.toNullable())
        .unionByName(unsplittable)
    )


def _find_best_splits(cells: DataFrame, dimensions: Sequence[str], k: int) -> DataFrame:
    """Return the best split for each splittable box.

    The only non-null `cut_<dimension>` column holds the maximum value of the lower half.
    """

    def get_candidates(dimension: str) -> DataFrame:
        box_window = Window.partitionBy("box")
        lower_count = F.sum("count").over(box_window.orderBy(dimension))
        return (
            cells.groupBy("box", dimension)
            .agg(F.sum("count").alias("count"))
            .select(
                "box",
                col(dimension).alias(f"cut_{dimension}"),
                count("*").over(box_window).alias("values"),
                least(lower_count, F.sum("count").over(box_window) - lower_count).alias(
                    "smaller_half"
                ),
            )
        )

    splits = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(get_candidates, dimensions),
    )
    order_by = [
        desc("values"),
        desc("smaller_half"),
        *[asc_nulls_last(f"cut_{name}") for name in dimensions],
    ]
    return top_k(splits.where(col("smaller_half") >= k), ["box"], order_by, 1)


def _partition_locally(codes: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return each cell's remaining split path as a bit string, using the same rule as `_find_best_splits`."""
    paths = np.full(len(codes), "", dtype=object)
    pending_boxes = [np.arange(len(codes))]
    while pending_boxes:
        cell_indices, splits = pending_boxes.pop(), []
        for coordinates in codes[cell_indices].T:
            values, value_indices = np.unique(coordinates, return_inverse=True)
            lower_counts = np.bincount(value_indices, counts[cell_indices]).cumsum()
            smaller_half = np.minimum(lower_counts, lower_counts[-1] - lower_counts)
            if smaller_half.max() >= k:
                splits.append(
                    (
                        len(values),
                        smaller_half.max(),
                        value_indices > smaller_half.argmax(),
                    )
                )
        if splits:
            is_above = max(splits, key=lambda split: split[:2])[2]
            paths[cell_indices] += np.where(is_above, "1", "0")
            pending_boxes += [cell_indices[~is_above], cell_indices[is_above]]
    return paths
