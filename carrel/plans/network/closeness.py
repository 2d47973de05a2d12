"""Recommend collaborators among scholars who share co-authors but have not published together.

Closeness is the Adamic-Adar index (Adamic and Adar 2003): each common neighbour contributes 1 / log(degree), so
high-degree neighbours count less. The index is an inner product, so top-k search need not enumerate all paths.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, log, struct

from carrel.functions.numbers import comparable
from carrel.operators.joins import join_totals
from carrel.operators.matching import top_matches, unit_length, with_products
from carrel.operators.ranking import top_k
from carrel.plans.network.graph import PAIR_COLUMNS, Collaborations
from carrel.session import materialize, materialize_with_stats
from carrel.sources import Library

DEPARTMENT_PAIR_COLUMNS = ["dept", "partner_dept"]


def potential_collaborations(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each scholar's top `k` potential co-authors among their two-hop neighbours, by Adamic-Adar score."""
    graph = Collaborations(Library(spark, data_dir).authorships)
    degrees = graph.degrees.drop("strength")
    shared_count = col("shared_coauthors")
    jaccard = shared_count / (col("degree") + col("partner_degree") - shared_count)
    return (
        with_shared_coauthors(top_k_non_neighbours(graph, k), graph)
        .join(degrees, "scholar_id")
        .join(degrees.toDF("partner_id", "partner_degree"), "partner_id")
        .select(
            "scholar_id",
            "rank",
            "partner_id",
            shared_count,
            jaccard.alias("jaccard"),
            "adamic_adar",
        )
    )


def interdisciplinary_partners(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each scholar's top `k` partners in other departments, favouring nearby nodes in dissimilar fields.

    The score is `closeness * (1 - overlap)`, where `overlap` is the cosine similarity of the departments' fields.
    """
    library = Library(spark, data_dir)
    graph = Collaborations(library.authorships)
    depts = library.scholars.select("scholar_id", "dept").dropna()
    query_vectors, item_vectors = closeness_vectors(graph)
    partners = item_vectors.join(depts.toDF("scholar_id", "partner_dept"), "scholar_id")
    feature_depts = partners.select("feature", "partner_dept").distinct()
    cross_dept = join_totals(
        query_vectors.join(depts, "scholar_id"), feature_depts, "feature"
    )
    cross_dept = materialize(cross_dept.filter(col("dept") != col("partner_dept")))
    overlaps = materialize_with_stats(
        _with_field_similarity(
            cross_dept.select(*DEPARTMENT_PAIR_COLUMNS).distinct(),
            library.authorships,
            depts,
        )
    )
    # Run one query per (scholar, partner department), with the overlap penalty applied to the query weights.
    query_key = struct("scholar_id", "partner_dept")
    feature = struct("feature", "partner_dept")
    queries = cross_dept.join(overlaps, DEPARTMENT_PAIR_COLUMNS).select(
        query_key, feature, col("weight") * (1 - col("overlap"))
    )
    matches = top_matches(
        queries,
        partners.select("scholar_id", feature, "weight"),
        k,
        allowed=lambda pairs: graph.strangers(
            pairs, col("query.scholar_id"), col("item")
        ),
    ).select(
        "query.scholar_id",
        col("item").alias("partner_id"),
        "query.partner_dept",
        "score",
    )
    top_partners = top_k(
        matches, ["scholar_id"], [comparable("score").desc(), "partner_id"], k
    )
    return (
        with_products(
            top_partners, PAIR_COLUMNS, query_vectors, item_vectors, "closeness"
        )
        .join(depts, "scholar_id")
        .join(overlaps, DEPARTMENT_PAIR_COLUMNS)
        .select(
            "scholar_id",
            "rank",
            "partner_id",
            "dept",
            "partner_dept",
            "closeness",
            "overlap",
            "score",
        )
    )


def top_k_non_neighbours(graph: Collaborations, k: int) -> DataFrame:
    """Return each scholar's top `k` non-neighbours as (scholar_id, rank, partner_id, adamic_adar)."""
    query_vectors, item_vectors = closeness_vectors(graph)
    matches = top_matches(query_vectors, item_vectors, k, allowed=graph.only_strangers)
    return matches.drop("shared").toDF(
        "scholar_id", "rank", "partner_id", "adamic_adar"
    )


def with_shared_coauthors(non_edges: DataFrame, graph: Collaborations) -> DataFrame:
    """Add a `shared_coauthors` count to pairs of non-adjacent scholars."""
    return with_products(
        non_edges,
        PAIR_COLUMNS,
        *_common_neighbour_vectors(graph, lit(1)),
        "shared_coauthors"
    )


def closeness_vectors(graph: Collaborations) -> tuple[DataFrame, DataFrame]:
    """Return query and item vectors (scholar_id, feature, weight) for Adamic-Adar scoring.

    For non-adjacent scholars, their inner product equals the score.
    """
    return _common_neighbour_vectors(graph, 1 / log("degree"))


def _common_neighbour_vectors(
    graph: Collaborations, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Return query and item vectors whose inner product sums `weight` over a non-adjacent pair's common neighbours.

    A common neighbour either has explicit edges to both scholars, or is in one scholar's clique (`crowd`) and has an
    explicit edge to the other.
    """
    weights = (
        graph.degrees.filter(col("degree") > 1)
        .select("scholar_id", weight)
        .toDF("partner_id", "weight")
    )
    edges = graph.neighbours.filter(col("links") > 0).join(weights, "partner_id")
    edges_to_cliques = edges.join(
        graph.crowds.toDF("partner_id", "crowd"), "partner_id"
    )
    clique_weights = edges_to_cliques.groupBy("scholar_id", "crowd").agg(
        F.sum("weight").alias("weight")
    )
    members = graph.crowds.withColumn("weight", lit(1))

    def build_vectors(
        edge_features: DataFrame, *clique_features: DataFrame
    ) -> DataFrame:
        rows = edge_features.select(
            "scholar_id",
            lit(None).cast("string").alias("crowd"),
            "partner_id",
            "weight",
        )
        for side, features in enumerate(clique_features):
            rows = rows.union(
                features.select("scholar_id", "crowd", lit(side), "weight")
            )
        return rows.select(
            "scholar_id", struct("crowd", "partner_id").alias("feature"), "weight"
        )

    return build_vectors(edges, clique_weights, members), build_vectors(
        edges.withColumn("weight", lit(1)), members, clique_weights
    )


def _with_field_similarity(
    department_pairs: DataFrame, authorships: DataFrame, depts: DataFrame
) -> DataFrame:
    """Add `overlap`, the cosine similarity of the two departments' paper counts per field."""
    papers = authorships.filter(col("field").isNotNull()).join(depts, "scholar_id")
    counts = papers.groupBy("dept", "field").agg(
        count_distinct("paper_id").alias("papers")
    )
    vectors = unit_length(materialize(counts))
    similarities = with_products(
        department_pairs, DEPARTMENT_PAIR_COLUMNS, vectors, vectors, "overlap"
    )
    return similarities.withColumn("overlap", least("overlap", lit(1.0)))
