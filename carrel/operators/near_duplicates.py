"""Exact grouping of near-duplicate sets by prefix filtering (Xiao, Wang, Lin and Yu 2008).

With elements sorted by ascending frequency, two sets can reach the similarity threshold only if their prefixes
overlap. Grouping needs only a spanning set of matches, which keeps the cost linear for large groups of duplicates:
identical sets are merged first, and sets that share an element are compared with a single pivot set. Only sets that
are still in different groups after these steps are compared pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    least,
    max_by,
    row_number,
    sha2,
    size,
    struct,
)

from carrel.functions.numbers import comparable
from carrel.operators.components import connected_components
from carrel.operators.joins import join_totals
from carrel.operators.pairs import member_pairs
from carrel.session import materialize


def find_similar_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Transitively group non-empty `sets` (id, sorted elements) with a Jaccard similarity of at least `threshold`.

    Returns every id as `node`, with the minimum id of its group as `component`.
    """
    sets = sets.toDF("id", "elements")
    fingerprints = materialize(
        sets.select(
            "id", sha2(col("elements").cast("string"), 256).alias("fingerprint")
        )
    )
    canonical = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("b"))
    exact_edges = materialize(
        join_totals(fingerprints, canonical, "fingerprint").select(
            col("id").alias("a"), "b"
        )
    )
    deduped = sets.join(
        exact_edges.filter(col("a") == col("b")).toDF("id", "b"), "id", "left_semi"
    )

    prefixes = materialize(_shared_prefix_elements(deduped, threshold))
    # Pivot on the set with the lowest share of rarer elements: as the likeliest original, it matches the most sets.
    pivot_id = max_by("id", struct(col("left") / col("size"), "id"))
    pivots = prefixes.groupBy("element").agg(pivot_id.alias("b"))
    pivot_pairs = join_totals(prefixes, pivots, "element").select(
        col("id").alias("a"), "b"
    )
    groups = materialize(
        connected_components(
            exact_edges.union(_verify_candidates(pivot_pairs, deduped, threshold))
        )
    )
    new_edges = materialize(
        _verify_candidates(
            _cross_group_candidates(prefixes, groups, threshold), deduped, threshold
        )
    )
    return (
        groups
        if new_edges.isEmpty()
        else connected_components(groups.toDF("a", "b").union(new_edges))
    )


def _shared_prefix_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix elements that also occur in other sets.

    `size` is the size of the set, and `left` is the number of elements from this one to the end.
    """
    elements = sets.select(
        "id", size("elements").alias("size"), explode("elements").alias("element")
    )
    shared_elements = elements.groupBy("element").count().filter(col("count") > 1)
    # Ranking by descending frequency allows elements unique to one set to be filtered out before the sort.
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), desc("element"))
    ranked = join_totals(elements, shared_elements, "element").withColumn(
        "left", row_number().over(frequency_window)
    )
    return ranked.filter(col("left") >= comparable(col("size") * threshold)).drop(
        "count"
    )


def _cross_group_candidates(
    prefixes: DataFrame, groups: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs from different groups that share a prefix element and have enough remaining elements to match.

    This positional filter is first applied to each group's best-case bounds, so groups that cannot match are pruned
    before being expanded into pairs.
    """

    def can_match(x_col: str, y_col: str) -> Column:
        x, y = col(x_col), col(y_col)
        return least(x["left"], y["left"]) >= comparable(
            (x["size"] + y["size"]) * threshold / (1 + threshold)
        )

    grouped = prefixes.join(groups.toDF("id", "group"), "id")
    best_case = struct(
        "group", F.max("left").alias("left"), F.min("size").alias("size")
    )
    bounds = (
        grouped.groupBy("element", "group").agg(best_case.alias("best")).drop("group")
    )
    shared_bounds = join_totals(
        bounds, bounds.groupBy("element").count().filter(col("count") > 1), "element"
    )
    group_pairs = member_pairs(
        shared_bounds, "element", "best", "count", passive=~can_match("best", "best")
    )
    members = grouped.select("element", "group", struct("id", "size", "left"))
    return (
        group_pairs.filter(can_match("a", "b"))
        .select(
            "element", col("a.group").alias("x_group"), col("b.group").alias("y_group")
        )
        .join(members.toDF("element", "x_group", "x"), ["element", "x_group"])
        .join(members.toDF("element", "y_group", "y"), ["element", "y_group"])
        .filter(can_match("x", "y"))
        .select(col("x.id").alias("a"), col("y.id").alias("b"))
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    intersection_size = size(array_intersect("x", "y"))
    return (
        pairs.filter(col("a") != col("b"))
        .distinct()
        .join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .filter(
            intersection_size / (size("x") + size("y") - intersection_size) >= threshold
        )
        .select("a", "b")
    )
