"""Per-scholar graph metrics: centrality, clustering coefficients and propagated field features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    shiftright,
    sqrt,
    try_divide,
)

from carrel.functions.numbers import share_of_group
from carrel.operators.joins import join_totals, without_broadcast
from carrel.plans.network.graph import PAIR_COLUMNS, Collaborations
from carrel.session import materialize, materialize_with_stats
from carrel.sources import Library

ITERATIONS_PER_CHECKPOINT = 4


def scholar_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each scholar's degree, strength and PageRank, with edges weighted by shared papers."""
    library = Library(spark, data_dir)
    graph = Collaborations(library.authorships)
    scholars = materialize(
        library.scholars.select("scholar_id")
        .join(graph.degrees, "scholar_id", "full")
        .fillna(0)
    )
    num_nodes, num_isolated = scholars.agg(
        greatest(count("*"), lit(1)), count_if(col("degree") == 0)
    ).first()
    # Every node gets the base rank on top of its neighbours' contributions. Isolated (dangling) nodes have only this
    # rank and redistribute it uniformly, so it can be updated with a scalar recurrence.
    base_rank = 1 / num_nodes
    non_isolated = graph.degrees.filter(col("degree") > 0).drop("degree")
    ranks = non_isolated.withColumn("pagerank", lit(base_rank))
    for iteration in range(1, iterations + 1):
        base_rank = (1 - damping + damping * num_isolated * base_rank) / num_nodes
        contributions = ranks.select(
            "scholar_id", (col("pagerank") / col("strength")).alias("value")
        )
        aggregated = graph.gather(contributions, "papers").join(
            non_isolated, "scholar_id"
        )
        ranks = aggregated.select(
            *non_isolated.columns,
            (base_rank + damping * col("value")).alias("pagerank")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize_with_stats(ranks)
    return scholars.join(ranks.drop("strength"), "scholar_id", "left").fillna(
        base_rank, "pagerank"
    )


def scholar_feature_propagation(
    spark: SparkSession, data_dir: str, *, hops: int = 2
) -> DataFrame:
    """Return each author's share of papers per field, before and after `hops` rounds of feature propagation.

    Each hop sums over the author and their neighbours, normalised by sqrt(degree + 1) at both endpoints.
    """
    graph = Collaborations(Library(spark, data_dir).authorships)

    def normalise(values: DataFrame) -> DataFrame:
        value = col("value") / sqrt(col("degree") + 1)
        return values.join(graph.degrees, "scholar_id").select(
            "scholar_id", "field", value.alias("value")
        )

    own_shares = values = graph.fields.select(
        "scholar_id", "field", share_of_group("papers", "scholar_id").alias("value")
    )
    for _ in range(hops):
        values = normalise(graph.gather(normalise(values), "links", own_weight=1))
    keys = ["scholar_id", "field"]
    return (
        own_shares.toDF(*keys, "own_share")
        .join(values.toDF(*keys, "propagated"), keys, "right")
        .fillna(0, "own_share")
    )


def scholar_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's triangle count and local clustering coefficient."""
    graph = Collaborations(Library(spark, data_dir).authorships)
    edges = graph.neighbours.filter(col("links") > 0).select(*PAIR_COLUMNS)
    partial_counts = _listed_triangles(edges, graph.degrees.drop("strength")).union(
        _clique_triangles(edges, graph)
    )
    triangles = partial_counts.groupBy("scholar_id").agg(
        F.sum("triangles").alias("triangles")
    )
    clustering = coalesce(try_divide("triangles", _pair_count("degree")), lit(0.0))
    node_stats = graph.degrees.join(triangles, "scholar_id", "left").fillna(0)
    return node_stats.select(
        "scholar_id", "degree", "triangles", clustering.alias("clustering")
    )


def _pair_count(count_col: str) -> Column:
    return shiftright(col(count_col) * (col(count_col) - 1), 1)


def _listed_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one row per vertex of each triangle formed by explicit edges.

    Orienting each edge towards its higher-degree endpoint finds every triangle once. It also bounds the out-degree by
    sqrt(2 * edge count), so adjacency lists stay short even for hubs.
    """
    with_degrees = edges.join(degrees, "scholar_id").join(
        degrees.toDF("partner_id", "partner_degree"), "partner_id"
    )
    oriented_edges = with_degrees.filter(
        array("degree", "scholar_id") < array("partner_degree", "partner_id")
    )
    adjacency = materialize(
        oriented_edges.groupBy("scholar_id").agg(
            collect_list("partner_id").alias("above")
        )
    )
    triangles = (
        without_broadcast(adjacency.withColumn("partner_id", explode("above")))
        .join(adjacency.toDF("partner_id", "above_partner"), "partner_id")
        .select(
            *PAIR_COLUMNS,
            explode(array_intersect("above", "above_partner")).alias("third")
        )
    )
    return triangles.select(
        explode(array(*triangles.columns)).alias("scholar_id"),
        lit(1).alias("triangles"),
    )


def _clique_triangles(edges: DataFrame, graph: Collaborations) -> DataFrame:
    """Count triangles with two or three vertices in the same clique, without enumerating them."""
    edges_to_cliques = edges.join(
        graph.crowds.toDF("partner_id", "crowd"), "partner_id"
    )
    edge_counts = edges_to_cliques.groupBy("scholar_id", "crowd").count()
    intra_clique_counts = graph.crowd_mates.select("scholar_id", _pair_count("mates"))
    non_member_counts = edge_counts.select("scholar_id", _pair_count("count"))
    member_counts = join_totals(
        edges_to_cliques, edge_counts, ["scholar_id", "crowd"]
    ).select("partner_id", col("count") - 1)
    return intra_clique_counts.union(non_member_counts).union(member_counts)
