"""Exact grid-based DBSCAN (Gan and Tao 2015), for points of up to about four dimensions.

Cells are sized so that all points in a cell are neighbours. A cell with enough points is therefore core without any
distance computation, and only points in sparse cells are compared with nearby cells. Two core cells are merged if
any pair of their points is within `eps`. Dense regions, the usual cause of quadratic work, are the cheapest.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from carrel.functions.numbers import squared_distance, sum_columns
from carrel.operators.components import connected_components
from carrel.operators.joins import join_totals, without_broadcast
from carrel.session import materialize, materialize_with_stats

# Two boxes are compared point by point once either holds at most this many points.
BRUTE_FORCE_MAX_POINTS = 32


def dbscan(
    points: DataFrame,
    dimensions: int,
    eps: float,
    min_points: int,
    brute_force_limit: int = BRUTE_FORCE_MAX_POINTS,
) -> DataFrame:
    """Assign each row of `points` (id, point) a `role` ('core', 'border' or 'noise') and a `cluster_id`.

    The cluster id is the minimum id of the cluster's core points. A border point gets the minimum cluster id within
    `eps` and noise gets null, so the result does not depend on row order.
    """
    grid = _Grid(dimensions, eps)
    sites = points.groupBy("point").agg(
        count("*").alias("weight"), F.min("id").alias("site")
    )
    sites = materialize(sites.withColumn("cell", grid.cell(level=0)))
    core = materialize(_find_core_sites(sites, grid, min_points))
    core = materialize(core.join(_cluster_cells(core, grid, brute_force_limit), "cell"))
    border = (
        grid.neighbours(sites.join(core, "site", "left_anti"), core)
        .groupBy("point")
        .agg(F.min("other.cluster_id").alias("cluster_id"))
    )
    roles = core.select("point", "cluster_id", lit("core").alias("role")).unionByName(
        border.withColumn("role", lit("border"))
    )
    return (
        points.join(roles, "point", "left")
        .select("id", "role", "cluster_id")
        .fillna("noise", "role")
    )


class _Grid:
    """Hierarchical grid whose cell diagonal is just under `eps` at level 0 and halves with each level."""

    def __init__(self, dimensions: int, eps: float):
        self.axes = range(dimensions)
        self.eps = eps
        self.side = eps / math.sqrt(dimensions) * (1 - 1e-9)
        max_offset = math.ceil(eps / self.side)
        self.offsets = [
            list(offset)
            for offset in product(range(-max_offset, max_offset + 1), repeat=dimensions)
            if sum(max(abs(step) - 1, 0) ** 2 for step in offset) * self.side**2
            <= eps**2
        ]

    def cell(self, level: int) -> Column:
        return array(
            *[floor(col("point")[axis] / self.side * 2**level) for axis in self.axes]
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `cell` that could contain a neighbour of a point in the row's own cell."""
        offsets = from_json(lit(str(self.offsets)), "array<array<long>>")
        neighbour_cell = array(
            *[col("cell")[axis] + col("_offset")[axis] for axis in self.axes]
        )
        exploded = df.withColumn("_offset", explode(offsets))
        return without_broadcast(
            exploded.withColumn("cell", neighbour_cell).drop("_offset")
        )

    def are_close(self, left: str, right: str) -> Column:
        coordinates = [
            [col(point)[axis] for axis in self.axes] for point in (left, right)
        ]
        return squared_distance(*coordinates) <= self.eps**2

    def may_touch(self, left: str, right: str) -> Column:
        """Check whether the bounding boxes in two struct columns are within `eps` of each other."""
        a, b = col(left), col(right)
        gaps = [
            greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], lit(0.0))
            for axis in self.axes
        ]
        return sum_columns(gap * gap for gap in gaps) <= self.eps**2

    def neighbours(self, queries: DataFrame, sites: DataFrame) -> DataFrame:
        """Join `queries` to all `sites` within `eps`, returned as the struct `other`. Assumes few queries per cell."""
        candidates = self.around(queries).join(
            sites.select("cell", struct("*").alias("other")), "cell"
        )
        return candidates.filter(self.are_close("point", "other.point"))

    def boxes(self, sites: DataFrame, level: int) -> DataFrame:
        """Return each non-empty cell at `level` with its `parent` cell and a `box` struct summarising its points."""
        summary = sites.groupBy(
            self.cell(level).alias("cell"), self.cell(level - 1).alias("parent"), "node"
        ).agg(
            count("*").alias("sites"),
            min_by("point", "site").alias("sample"),
            array(*[F.min(col("point")[axis]) for axis in self.axes]).alias("low"),
            array(*[F.max(col("point")[axis]) for axis in self.axes]).alias("high"),
        )
        return summary.select(
            "cell",
            "parent",
            struct("cell", "node", "sites", "sample", "low", "high").alias("box"),
        )


def _find_core_sites(sites: DataFrame, grid: _Grid, min_points: int) -> DataFrame:
    dense_cells = (
        sites.groupBy("cell")
        .agg(F.sum("weight").alias("points"))
        .filter(col("points") >= min_points)
    )
    non_core = (
        grid.neighbours(join_totals(sites, dense_cells, "cell", "left_anti"), sites)
        .groupBy("site")
        .agg(F.sum("other.weight").alias("points"))
        .filter(col("points") < min_points)
    )
    return sites.join(non_core, "site", "left_anti")


def _cluster_cells(core: DataFrame, grid: _Grid, brute_force_limit: int) -> DataFrame:
    """Assign a `cluster_id` to every cell with core points. Comparing one sample point per cell finds most edges."""
    nodes = materialize(core.groupBy("cell").agg(F.min("site").alias("node")))
    core = core.join(nodes, "cell")
    boxes = grid.boxes(core, level=0)
    pairs = grid.around(boxes.select("cell", col("box").alias("left"))).join(
        boxes.select("cell", col("box").alias("right")), "cell"
    )
    is_ordered = col("left.node") <= col("right.node")
    pairs = materialize(
        pairs.filter(is_ordered & grid.may_touch("left", "right")).drop("cell")
    )
    groups = materialize(
        connected_components(
            _pairs_to_edges(pairs.filter(grid.are_close("left.sample", "right.sample")))
        )
    )
    unresolved_pairs = materialize(
        pairs.join(groups.toDF("a", "left_group"), col("left.node") == col("a"))
        .join(groups.toDF("b", "right_group"), col("right.node") == col("b"))
        .filter(col("left_group") != col("right_group"))
        .select("left", "right")
    )
    if not unresolved_pairs.isEmpty():
        groups = connected_components(
            _verify_edges(
                unresolved_pairs,
                core,
                grid,
                brute_force_limit,
                known=groups.toDF("a", "b"),
            )
        )
    return nodes.join(groups, "node").select(
        "cell", col("component").alias("cluster_id")
    )


def _verify_edges(
    pairs: DataFrame,
    core: DataFrame,
    grid: _Grid,
    brute_force_limit: int,
    known: DataFrame,
) -> DataFrame:
    """Add an edge to `known` for each pair of boxes with points within `eps` of each other.

    Boxes are subdivided until one of the two is small enough for a brute-force comparison.
    """
    is_small = least("left.sites", "right.sites") <= brute_force_limit
    level = 0
    while not pairs.isEmpty():
        points = core.select(grid.cell(level), "point")
        point_matches = (
            pairs.filter(is_small)
            .join(
                points.toDF("left_cell", "left_point"),
                col("left.cell") == col("left_cell"),
            )
            .join(
                points.toDF("right_cell", "right_point"),
                col("right.cell") == col("right_cell"),
            )
            .filter(grid.are_close("left_point", "right_point"))
        )
        sample_matches = pairs.filter(grid.are_close("left.sample", "right.sample"))
        known = materialize(
            known.union(_pairs_to_edges(point_matches)).union(
                _pairs_to_edges(sample_matches)
            )
        )
        is_known = (col("left.node") == col("a")) & (col("right.node") == col("b"))
        large_pairs = pairs.filter(~is_small).join(known, is_known, "left_anti")
        level += 1
        child_boxes = grid.boxes(core, level).drop("cell")
        pairs = materialize_with_stats(
            large_pairs.select(
                col("left.cell").alias("left_parent"),
                col("right.cell").alias("right_parent"),
            )
            .join(child_boxes.toDF("left_parent", "left"), "left_parent")
            .join(child_boxes.toDF("right_parent", "right"), "right_parent")
            .filter(grid.may_touch("left", "right"))
            .select("left", "right")
        )
    return known


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("left.node").alias("a"), col("right.node").alias("b")
    ).distinct()
