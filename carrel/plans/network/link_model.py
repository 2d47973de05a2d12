"""A graph neural network for link prediction on the co-authorship graph.

Message passing is decoupled from training, as in SGC (Wu et al. 2019) and SIGN (Frasca et al. 2020): joins propagate
node features over the normalised graph once per hop, and a neural decoder learns to score each pair from its per-hop
features. Training therefore needs no access to the graph and runs data-parallel.

Vectors are much larger than edges. To reduce shuffle volume, edges and pairs are partitioned into blocks by
institution, where most of a scholar's co-authors are, and each block receives one copy of every vector it needs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from carrel.functions.numbers import as_matrix
from carrel.learning.metrics import area_under_roc
from carrel.learning.networks import CLASSES, Perceptron
from carrel.learning.training import Model, train
from carrel.operators.homes import with_block
from carrel.operators.joins import join_totals
from carrel.operators.ordered import with_previous
from carrel.plans.dates import LAST_TRAINING_YEAR
from carrel.plans.network.graph import PAIR_COLUMNS, Collaborations
from carrel.session import materialize, run_concurrently, num_partitions_for
from carrel.sources import Library, Output

HOPS = 2
# Node features are random projections of a scholar's fields, affiliation and id, so their dimension is independent of
# the number of fields, institutions and scholars.
CHANNELS = ("field", "affiliation", "identity")
CHANNEL_WIDTH = 64
# One cosine similarity per channel and hop, plus the two node degrees.
PAIR_FEATURES = (HOPS + 1) * len(CHANNELS) + 2
# Edges formed in this many final training years provide the labels; features come from the graph before them.
LABEL_YEARS = 2
# Number of single-layer vectors that one task can sort in memory.
VECTORS_PER_TASK = 100_000
PAIRS_PER_TASK = VECTORS_PER_TASK // (2 * (HOPS + 1))


def gnn_link_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train `link_model` on papers up to `last_year`, evaluate it on later ones, and write the AUC to `link_report`.

    `link_tests` holds the scored test pairs, restricted to scholars with an edge in the training graph. Positives
    (label 1) are new edges. Negatives (label 0) are pairs that are consecutive in id order and never co-authored.
    """
    library = Library(spark, data_dir)
    out = Output(spark, out_dir)
    train_graph, test_graph = split_by_year(library.authorships, last_year)
    negative_candidates = with_previous(
        _non_isolated_nodes(train_graph), [], ["scholar_id"]
    ).select("previous.scholar_id", "scholar_id")
    model, nodes, pairs = run_concurrently(
        spark,
        lambda: train_link_model(
            train_graph, library.scholars, last_year, out.path("link_model")
        ),
        lambda: encode_nodes(train_graph, library.scholars),
        lambda: _labelled(train_graph, test_graph, negative_candidates),
    )
    scored = with_link_probability(pairs, nodes, model).select(
        *PAIR_COLUMNS, "label", "probability"
    )
    predictions = out.replace(
        "link_tests", scored.toDF("scholar_a", "scholar_b", "label", "probability")
    )
    out.replace("link_report", area_under_roc(predictions, "label", "probability"))
    return predictions


def split_by_year(
    authorships: DataFrame, last_year: int
) -> tuple[Collaborations, Collaborations]:
    """Return one graph up to and including `last_year` and one after it. Rows with a null year are dropped."""
    is_past = col("pub_year") <= last_year
    return Collaborations(authorships.filter(is_past)), Collaborations(
        authorships.filter(~is_past)
    )


def build_training_pairs(
    graph: Collaborations, scholars: DataFrame, last_year: int
) -> tuple[Collaborations, DataFrame]:
    """Return the graph before the last LABEL_YEARS years, and pairs labelled by whether an edge formed in those years.

    Positives are all new edges between previously non-isolated scholars. Negatives are sampled by ordering scholars by
    hash and pairing each with their predecessor: globally, within their institution and within their department.
    """
    feature_graph, label_graph = split_by_year(
        graph.authorships, last_year - LABEL_YEARS
    )
    nodes = _non_isolated_nodes(feature_graph)
    pool_keys = array(lit(0), xxhash64("inst"), xxhash64("inst", "dept", lit(1)))
    pool_members = nodes.join(scholars, "scholar_id", "left").select(
        "scholar_id", explode(pool_keys).alias("pool")
    )
    hashed = materialize(
        pool_members.withColumn("draw", xxhash64("pool", "scholar_id"))
    )
    negative_candidates = with_previous(
        hashed, ["pool"], ["draw", "scholar_id"]
    ).select("previous.scholar_id", "scholar_id")
    return feature_graph, _labelled(feature_graph, label_graph, negative_candidates)


def train_link_model(
    graph: Collaborations,
    scholars: DataFrame,
    last_year: int,
    path: str,
    epochs: int = 4,
) -> Model:
    """Train the decoder to distinguish edges formed in the last LABEL_YEARS years from negative samples."""
    feature_graph, pairs = build_training_pairs(graph, scholars, last_year)
    examples = _with_pair_features(pairs, encode_nodes(feature_graph, scholars))
    target = array(1 - col("label"), "label")
    return train(
        Perceptron(PAIR_FEATURES, 16, 2, CLASSES),
        examples.withColumn("target", target),
        path,
        epochs,
    )


def encode_nodes(graph: Collaborations, scholars: DataFrame) -> DataFrame:
    """Return each author's `degree` and `encoding`: their input features concatenated with each hop's output.

    `home` is a hash of their institution.
    """
    row_count = graph.neighbours.count() + graph.degrees.count()
    num_partitions = num_partitions_for(
        scholars.sparkSession, row_count, VECTORS_PER_TASK
    )
    by_author = graph.degrees.join(scholars, "scholar_id", "left").groupBy(
        "scholar_id", "degree"
    )
    authors = materialize(by_author.agg(F.min(xxhash64("inst")).alias("home")))
    blocks = materialize(
        with_block(
            authors,
            "scholar_id",
            (col("degree") + 1) / max(row_count, 1),
            num_partitions,
        )
    )
    self_loops = authors.join(graph.crowds, "scholar_id", "left_anti").select(
        "scholar_id", "scholar_id"
    )
    edge_receivers = materialize(
        _group_receivers(
            graph.neighbours.filter("links > 0")
            .select(*PAIR_COLUMNS)
            .union(self_loops),
            blocks,
        )
    )
    layers = [materialize(_node_features(graph, scholars, num_partitions))]
    for _ in range(HOPS):
        layers.append(
            materialize(
                _propagate_layer(
                    graph,
                    layers[-1],
                    edge_receivers,
                    _group_receivers(graph.crowds, blocks),
                    num_partitions,
                )
            )
        )
    hop_columns = [f"hop_{hop}" for hop in range(HOPS + 1)]
    named_layers = [
        layer.toDF("scholar_id", column)
        for layer, column in zip(layers, hop_columns, strict=True)
    ]
    nodes = reduce(
        lambda acc, layer: acc.join(layer, "scholar_id"), named_layers, authors
    )
    return nodes.select(
        "scholar_id", "degree", concat(*hop_columns).alias("encoding"), "home"
    )


def with_link_probability(
    pairs: DataFrame, nodes: DataFrame, model: Model
) -> DataFrame:
    """Add the predicted collaboration `probability` to `pairs`, using `nodes` from `encode_nodes`."""
    return (
        _with_pair_features(pairs, nodes)
        .withColumn("probability", model.predict("features")[1])
        .drop("features")
    )


def _non_isolated_nodes(graph: Collaborations) -> DataFrame:
    return graph.degrees.filter(col("degree") > 0).select("scholar_id")


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.toDF(*PAIR_COLUMNS)
        .dropna()
        .select(least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS))
        .toDF(*PAIR_COLUMNS)
        .distinct()
    )


def _labelled(
    feature_graph: Collaborations,
    label_graph: Collaborations,
    negative_candidates: DataFrame,
) -> DataFrame:
    """Return positive (label 1) and negative (label 0) pairs.

    Positives are new edges in `label_graph` between non-isolated nodes of `feature_graph`. Negatives are the
    `negative_candidates` that are not an edge in either graph.
    """
    positives = feature_graph.new_links(
        Collaborations(
            label_graph.authorships.join(
                _non_isolated_nodes(feature_graph), "scholar_id"
            )
        )
    )
    non_edges = feature_graph.strangers(
        _canonicalise_pairs(negative_candidates), *map(col, PAIR_COLUMNS)
    )
    pairs = positives.withColumn("label", lit(1)).union(
        non_edges.withColumn("label", lit(0))
    )
    return materialize(pairs.groupBy(*PAIR_COLUMNS).agg(F.max("label").alias("label")))


def _with_pair_features(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    def compute_features(block: pa.Table, endpoints: pa.Table) -> pa.Table:
        indices = [
            pc.index_in(block[column], endpoints["scholar_id"].combine_chunks())
            for column in PAIR_COLUMNS
        ]
        is_encoded = indices[1].is_valid()
        block, indices = block.filter(is_encoded), [
            idx.filter(is_encoded).to_numpy() for idx in indices
        ]
        encodings = as_matrix(endpoints["encoding"].combine_chunks()).reshape(
            len(endpoints), -1, CHANNEL_WIDTH
        )
        a, b = (encodings[idx] for idx in indices)
        norm_products = np.linalg.norm(a, axis=2) * np.linalg.norm(b, axis=2)
        cosines = (a * b).sum(axis=2, dtype=float) / np.maximum(norm_products, 1e-12)
        new_columns = pa.array(list(cosines), pa.list_(pa.float64())), *(
            endpoints["degree"].take(idx) for idx in indices
        )
        return pa.table(
            [*block.columns, *new_columns],
            [*block.column_names, "cosines", "degree", "partner_degree"],
        )

    num_pairs = pairs.count()
    num_partitions = num_partitions_for(pairs.sparkSession, num_pairs, PAIRS_PER_TASK)
    pair_counts = (
        pairs.groupBy("scholar_id")
        .count()
        .join(nodes.select("scholar_id", "home"), "scholar_id")
    )
    salted_key = struct(
        "scholar_id", pmod(xxhash64("partner_id"), ceil(col("count") / PAIRS_PER_TASK))
    )
    enriched_pairs = materialize(join_totals(pairs, pair_counts, "scholar_id"))
    block_pairs = materialize(
        with_block(
            enriched_pairs, salted_key, lit(1 / max(num_pairs, 1)), num_partitions
        ).select(*pairs.columns, "block")
    )
    required_nodes = block_pairs.select(
        col("block").alias("needed_by"),
        explode(array(*PAIR_COLUMNS)).alias("scholar_id"),
    ).distinct()
    endpoints = (
        required_nodes.join(nodes.drop("home"), "scholar_id")
        .repartition(num_partitions, "needed_by")
        .groupBy("needed_by")
    )
    schema = f"{block_pairs.schema.toNullable().toDDL()}, cosines array<double>, degree long, partner_degree long"
    pair_features = (
        block_pairs.repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(endpoints)
        .applyInArrow(compute_features, schema)
    )
    log_degrees = log1p(least("degree", "partner_degree")), log1p(
        greatest("degree", "partner_degree")
    )
    return pair_features.select(
        *pairs.columns, concat("cosines", array(*log_degrees)).alias("features")
    )


def _group_receivers(edges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Group `edges` (scholar_id, sender) by sender and block, collecting the `receivers` and their degrees."""
    receivers = collect_list(struct("scholar_id", "degree")).alias("receivers")
    return (
        edges.join(blocks, "scholar_id")
        .groupBy(edges.columns[1], "block")
        .agg(receivers)
    )


def _propagate_layer(
    graph: Collaborations,
    layer: DataFrame,
    edge_receivers: DataFrame,
    clique_receivers: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Sum the vectors of each author and their neighbours, normalised by sqrt(degree + 1) at both endpoints.

    Every member of a clique receives the clique's sum as one message, which includes their own vector.
    `edge_receivers` and `clique_receivers` are the `_group_receivers` outputs for authors and cliques respectively.
    """
    norm_factor = F.pow(col("degree") + 1, -0.5)
    senders = layer.join(
        graph.degrees.select("scholar_id", norm_factor.alias("weight")), "scholar_id"
    )
    clique_sums = (
        graph.crowds.join(senders, "scholar_id")
        .groupBy("crowd")
        .agg(_weighted_sum(), lit(1.0).alias("weight"))
    )
    edge_messages = edge_receivers.join(
        senders.withColumnRenamed("scholar_id", "partner_id"), "partner_id"
    ).drop("partner_id")
    messages = edge_messages.unionByName(
        join_totals(clique_receivers, clique_sums, "crowd").drop("crowd")
    ).repartitionById(num_partitions, "block")
    exploded = messages.select("block", "vector", "weight", inline("receivers"))
    aggregated = exploded.groupBy(
        "block", "scholar_id", norm_factor.alias("damping")
    ).agg(_weighted_sum())
    normalised = transform(
        "vector", lambda value: (value * col("damping")).cast("float")
    )
    return aggregated.select("scholar_id", normalised.alias("vector"))


def _node_features(
    graph: Collaborations, scholars: DataFrame, num_partitions: int
) -> DataFrame:
    """Build each author's `vector`: per channel, a weighted sum of +/-1 projections derived from token hashes."""
    authors = graph.degrees.join(scholars, "scholar_id", "left")
    affiliations = array_compact(
        array("inst", "dept", concat("inst", lit("/"), "dept"))
    )
    tokens = (
        graph.fields.select(
            "scholar_id", lit("field").alias("channel"), "field", "papers"
        )
        .union(
            authors.select(
                "scholar_id", lit("affiliation"), explode(affiliations), lit(1)
            )
        )
        .union(
            authors.select(
                "scholar_id", lit("identity"), col("scholar_id").cast("string"), lit(1)
            )
        )
        .toDF("scholar_id", "channel", "token", "weight")
    )
    projection = transform(
        sequence(lit(0), lit(CHANNEL_WIDTH - 1)),
        lambda bit: 2.0 * getbit("hash", bit) - 1,
    )
    zeros = array_repeat(lit(0.0), CHANNEL_WIDTH)
    vector = concat(
        *[
            when(col("channel") == channel, projection).otherwise(zeros)
            for channel in CHANNELS
        ]
    )
    # Repartition before expanding the hashes into vectors to keep the shuffle small.
    hashed = tokens.withColumn("hash", xxhash64("token")).repartition(
        num_partitions, "scholar_id"
    )
    return (
        hashed.withColumn("vector", vector).groupBy("scholar_id").agg(_weighted_sum())
    )


def _weighted_sum() -> Column:
    return vector_to_array(
        Summarizer.sum(array_to_vector("vector"), col("weight")), "float32"
    ).alias("vector")
