"""Research partner recommendations based on field similarity, alone or combined with graph features."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from carrel.functions.numbers import comparable
from carrel.learning.metrics import hit_rate
from carrel.operators.joins import join_totals, without_broadcast
from carrel.operators.matching import (
    LEVEL_DECIMALS,
    top_matches,
    unit_length,
    with_products,
)
from carrel.operators.ordered import with_rank
from carrel.operators.ranking import top_k
from carrel.plans.dates import LAST_TRAINING_YEAR
from carrel.plans.network.closeness import closeness_vectors, with_shared_coauthors
from carrel.plans.network.graph import PAIR_COLUMNS, Collaborations
from carrel.plans.network.link_model import split_by_year, build_training_pairs
from carrel.session import materialize_ordered, materialize, run_concurrently
from carrel.sources import Library, Output

# Components of the recommendation score. Each is an inner product of sparse vectors.
CHANNELS = ("closeness", "circle_fields", "own_fields")
# Lower bound on the fitted weights, so that training cannot disable a channel.
MIN_WEIGHT = 0.1


def field_similar_scholars(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each scholar's top `k` colleagues at the same institution, by cosine similarity of their fields."""
    library = Library(spark, data_dir)
    graph = Collaborations(library.authorships)
    papers = graph.authors.select("scholar_id", "paper_id", lit(1))
    matches = with_products(
        _nearest_colleagues(graph, library.scholars, k),
        PAIR_COLUMNS,
        papers,
        papers,
        "shared_papers",
    )
    return matches.withColumn("already_coauthors", col("shared_papers") > 0).drop(
        "shared_papers"
    )


def research_partner_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_year: int = LAST_TRAINING_YEAR,
    k: int = 5
) -> DataFrame:
    """Write `research_partners`: `k` new partners for every scholar with a paper up to `last_year`.

    Scores come from a one-layer graph network with a trained linear decoder. It combines the Adamic-Adar score with,
    for scholars at the same institution, the cosine similarity of their fields before and after propagation. The score
    is a single inner product, which allows exact top-k search over all non-neighbours. High-degree scholars fill any
    remaining slots with a score of 0.

    Also writes the graph to `collaborations` and `crowds`, the decoder weights to `partner_weights`, and the hit rate
    against later co-authorships to `research_partner_hits`.
    """
    library = Library(spark, data_dir)
    out = Output(spark, out_dir)
    train_graph, test_graph = split_by_year(library.authorships, last_year)
    weights, vectors = run_concurrently(
        spark,
        lambda: _fit_channel_weights(train_graph, library.scholars, last_year),
        lambda: _build_channel_vectors(train_graph, library.scholars),
    )
    eligible = materialize(
        train_graph.degrees.join(library.scholars, "scholar_id", "left_semi")
    )
    scored = materialize(_top_k_candidates(train_graph, vectors, weights, eligible, k))
    fully_matched = scored.groupBy("scholar_id").count().filter(col("count") >= k)
    fallbacks = _top_degree_non_neighbours(
        train_graph,
        eligible.join(fully_matched, "scholar_id", "left_anti"),
        eligible,
        k,
    )
    candidates = scored.unionByName(
        fallbacks.join(scored, PAIR_COLUMNS, "left_anti"), allowMissingColumns=True
    ).fillna(0)
    top_partners = top_k(
        candidates, ["scholar_id"], [desc("score"), "place", "partner_id"], k
    )
    top_partners = materialize(
        top_partners.select("scholar_id", "rank", "partner_id", "score")
    )

    partners = out.replace(
        "research_partners", with_shared_coauthors(top_partners, train_graph)
    )
    out.replace(
        "collaborations",
        train_graph.neighbours.filter("scholar_id < partner_id AND links > 0").select(
            *PAIR_COLUMNS
        ),
    )
    out.replace("crowds", train_graph.crowds)
    out.replace(
        "partner_weights",
        spark.range(1).select(*(lit(x).alias(name) for name, x in weights.items())),
    )
    hits = top_partners.join(
        test_graph.strangers(top_partners, *map(col, PAIR_COLUMNS)),
        PAIR_COLUMNS,
        "left_anti",
    )
    out.replace("research_partner_hits", hit_rate(partners, hits, PAIR_COLUMNS))
    return partners


def _nearest_colleagues(
    graph: Collaborations, scholars: DataFrame, k: int
) -> DataFrame:
    """Return each scholar's `k` nearest colleagues by field similarity.

    Scholars with identical profiles differ only by id, so queries are deduplicated by profile. Only the first k + 1
    scholars per profile are candidates, which still leaves k after removing a self-match.
    """
    affiliated_fields = graph.fields.join(
        scholars.filter(col("inst").isNotNull()), "scholar_id"
    )
    counts = affiliated_fields.select(
        "scholar_id", struct("inst", "field").alias("feature"), "papers"
    )
    vectors = materialize(unit_length(counts))
    profile = sort_array(
        collect_list(struct("feature", comparable("papers", LEVEL_DECIMALS)))
    )
    profiles = vectors.groupBy("scholar_id").agg(profile.alias("profile"))
    candidates = materialize(top_k(profiles, ["profile"], ["scholar_id"], k + 1))
    queries = candidates.filter(col("rank") == 1).drop("rank")
    matches = top_matches(
        vectors.join(queries, "scholar_id", "left_semi"),
        vectors.join(candidates, "scholar_id", "left_semi"),
        k + 1,
    )
    scholar_queries = profiles.join(queries.toDF("query", "profile"), "profile")
    non_self_matches = join_totals(scholar_queries, matches, "query").filter(
        col("item") != col("scholar_id")
    )
    return top_k(non_self_matches, ["scholar_id"], ["rank"], k).select(
        "scholar_id",
        "rank",
        col("item").alias("partner_id"),
        least("score", lit(1.0)).alias("similarity"),
        col("shared").cast("int").alias("shared_fields"),
    )


def _build_channel_vectors(
    graph: Collaborations, scholars: DataFrame
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Build the query and item vectors (scholar_id, feature, weight) for each channel in CHANNELS."""

    def build_field_vectors(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
        affiliated_fields = fields.toDF("scholar_id", "field", "weight").join(
            scholars.dropna(subset="inst"), "scholar_id"
        )
        vectors = affiliated_fields.select(
            "scholar_id", struct("inst", "field").alias("feature"), "weight"
        )
        return (materialize(unit_length(materialize(vectors))),) * 2

    propagated = graph.gather(
        graph.fields.withColumnRenamed("papers", "value"), "links", own_weight=1
    )
    return dict(
        zip(
            CHANNELS,
            (
                closeness_vectors(graph),
                build_field_vectors(propagated),
                build_field_vectors(graph.fields),
            ),
            strict=True,
        )
    )


def _fit_channel_weights(
    graph: Collaborations, scholars: DataFrame, last_year: int
) -> dict[str, float]:
    """Fit channel weights by logistic regression on new co-authorships; use equal weights if a class is missing."""
    feature_graph, pairs = build_training_pairs(graph, scholars, last_year)
    if pairs.select("label").distinct().count() < 2:
        return dict.fromkeys(CHANNELS, 1.0)
    for channel, vector_pair in _build_channel_vectors(feature_graph, scholars).items():
        pairs = with_products(pairs, PAIR_COLUMNS, *vector_pair, channel)
    features = array_to_vector(array(*map(comparable, CHANNELS))).alias("features")
    examples = materialize_ordered(
        pairs.select(xxhash64(*PAIR_COLUMNS).alias("pair"), "label", features), "pair"
    )
    lower_bounds = Matrices.dense(1, len(CHANNELS), [MIN_WEIGHT] * len(CHANNELS))
    model = LogisticRegression(
        regParam=0.01, maxIter=30, lowerBoundsOnCoefficients=lower_bounds
    ).fit(examples)
    return dict(
        zip(CHANNELS, model.coefficients.toArray().round(2).tolist(), strict=True)
    )


def _top_k_candidates(
    graph: Collaborations,
    vectors: dict[str, tuple],
    weights: dict[str, float],
    eligible: DataFrame,
    k: int,
) -> DataFrame:
    """Return each `eligible` scholar's top `k` eligible non-neighbours with at least one feature in common."""

    def combine_channels(side: int, channel_weights: dict[str, float]) -> DataFrame:
        feature = to_json("feature")
        weight = col("weight")
        weighted_vectors = [
            vector_pair[side].select(
                "scholar_id",
                xxhash64(lit(name), feature),
                weight * channel_weights[name],
            )
            for name, vector_pair in vectors.items()
        ]
        return reduce(DataFrame.union, weighted_vectors).join(
            eligible, "scholar_id", "left_semi"
        )

    query_vectors = combine_channels(0, weights)
    item_vectors = combine_channels(1, dict.fromkeys(CHANNELS, 1.0))
    matches = top_matches(query_vectors, item_vectors, k, allowed=graph.only_strangers)
    return matches.select("query", "item", comparable("score")).toDF(
        *PAIR_COLUMNS, "score"
    )


def _top_degree_non_neighbours(
    graph: Collaborations, scholars: DataFrame, eligible: DataFrame, k: int
) -> DataFrame:
    """Return at least `k` non-neighbours per scholar, where available, with their global rank (`place`).

    Each clique occupies a contiguous range of ranks, so its members can skip it with a single offset.
    """
    sort_keys = [
        coalesce(concat(lit("+"), "crowd"), lit("")),
        -col("degree"),
        col("scholar_id"),
    ]
    ranked = materialize(
        with_rank(
            eligible.join(graph.crowds, "scholar_id", "left"), [], sort_keys, "place"
        )
    )
    clique_ranges = ranked.groupBy("crowd").agg(
        F.min("place").alias("start"), count("*").alias("members")
    )
    num_candidates = coalesce("count", lit(0)) + k + 1
    probes = (
        join_totals(
            ranked.join(scholars, "scholar_id", "left_semi"),
            clique_ranges,
            "crowd",
            "left",
        )
        .join(graph.neighbours.groupBy("scholar_id").count(), "scholar_id", "left")
        .withColumn("turn", explode(sequence(lit(1), num_candidates)))
    )
    position = col("turn") + when(
        col("turn") >= col("start"), col("members")
    ).otherwise(0)
    partners = ranked.select("place", col("scholar_id").alias("partner_id"))
    candidates = without_broadcast(
        probes.select("scholar_id", position.alias("place"))
    ).join(partners, "place")
    return graph.strangers(candidates, *map(col, PAIR_COLUMNS))
