"""Connected components and community detection on the co-authorship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carrel.operators.components import connected_components
from carrel.operators.joins import join_totals
from carrel.operators.ranking import top_k
from carrel.plans.network.graph import Collaborations
from carrel.session import materialize, materialize_with_stats
from carrel.sources import Library


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scholar's connected component, identified by its minimum scholar id, and flag the largest one."""
    library = Library(spark, data_dir)
    authors = Collaborations(library.authorships).authors
    # Linking each author to one anchor per paper yields the same components as generating all pairs.
    anchors = authors.groupBy("paper_id").agg(F.min("scholar_id").alias("anchor"))
    anchor_edges = join_totals(authors, anchors, "paper_id").select(
        "scholar_id", "anchor"
    )
    edges = anchor_edges.union(
        library.scholars.select("scholar_id", "scholar_id")
    ).toDF("a", "b")
    members = materialize(
        connected_components(edges).toDF("scholar_id", "component_id")
    )
    sizes = members.groupBy("component_id").agg(count("*").alias("component_size"))
    largest_id = sizes.agg(
        min_by("component_id", struct(-col("component_size"), "component_id"))
    ).scalar()
    return join_totals(members, sizes, "component_id").select(
        "scholar_id",
        "component_id",
        "component_size",
        (col("component_id") == largest_id).alias("in_largest"),
    )


def research_communities(
    spark: SparkSession, data_dir: str, *, iterations: int = 6
) -> DataFrame:
    """Detect author communities by greedy modularity optimisation.

    `inside_share` is the fraction of an author's total edge weight that falls within their community.
    """
    graph = Collaborations(Library(spark, data_dir).authorships)
    total_strength = graph.degrees.agg(F.sum("strength")).first()[0] or 1
    members = materialize_with_stats(_initialise_communities(graph))
    for iteration in range(iterations):
        members = materialize_with_stats(
            _apply_best_moves(graph, members, total_strength, iteration)
        )

    community_stats = members.groupBy("community").agg(
        F.min("scholar_id").alias("community_id"), count("*").alias("community_size")
    )
    return (
        join_totals(members, community_stats, "community")
        .join(_community_link_weights(graph, members), ["scholar_id", "community"])
        .join(graph.degrees.drop("strength"), "scholar_id")
        .withColumn("inside_share", try_divide("tie", "strength"))
        .select(
            "scholar_id", "degree", "community_id", "community_size", "inside_share"
        )
    )


def _initialise_communities(graph: Collaborations) -> DataFrame:
    """Return initial assignments (scholar_id, community, strength).

    Each author is labelled with the id of the highest-strength author on any of their papers.
    """
    strengths = graph.degrees.drop("degree")
    authors = graph.authors
    top_author = F.max(struct("strength", "scholar_id")).alias("busiest")
    by_paper = authors.join(strengths, "scholar_id").groupBy("paper_id").agg(top_author)
    by_author = join_totals(authors, by_paper, "paper_id").groupBy("scholar_id")
    return by_author.agg(F.max("busiest")["scholar_id"].alias("community")).join(
        strengths, "scholar_id"
    )


def _community_link_weights(graph: Collaborations, members: DataFrame) -> DataFrame:
    indicators = members.select("scholar_id", "community", lit(1).alias("value"))
    return graph.gather(indicators, "papers").withColumnRenamed("value", "tie")


def _apply_best_moves(
    graph: Collaborations, members: DataFrame, total_strength: int, iteration: int
) -> DataFrame:
    """Move half of the authors to the adjacent community with the highest modularity gain (Blondel et al. 2008).

    The halves alternate to prevent neighbours from oscillating, and are split by hash so that runs are deterministic.
    """
    is_active = (xxhash64("scholar_id", lit(iteration // 2)) < 0) == (
        iteration % 2 == 0
    )
    community_weights = members.groupBy("community").agg(
        F.sum("strength").alias("weight")
    )
    is_current = col("community") == col("current")
    weight_excluding_self = col("weight") - when(is_current, col("strength")).otherwise(
        0
    )
    gain = col("tie") - col("strength") * (weight_excluding_self / total_strength)
    link_weights = _community_link_weights(graph, members).filter(is_active)
    current = members.withColumnRenamed("community", "current")
    candidates = join_totals(link_weights, community_weights, "community").join(
        current, "scholar_id"
    )
    best_moves = top_k(
        candidates, ["scholar_id"], [gain.desc(), is_current.desc(), "community"], 1
    )
    return (
        best_moves.select(*members.columns)
        .union(members.filter(~is_active))
        .hint("rebalance")
    )
