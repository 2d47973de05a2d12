"""Detect near duplicates with SuperMinHash LSH, exact verification on shingle sets, and union-find clustering.

The clusters match those of an all-pairs comparison within every bucket, but the pairs are never materialized:

1. Each document is compared with the pivot it shares the most buckets with. This resolves duplicate clusters of any
   size in linear work.
2. Buckets that still span several components are compared exhaustively, skipping pairs within the largest component.
   A passage or template shared by many documents creates a hot bucket. Counting each document's unshared shingles
   first prunes documents that cannot match any other, and skips comparisons among those that cannot match each other.

Both stages partition their documents into tiles of bounded size. Each task verifies a tile's candidate edges and
returns only a spanning forest.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from carrel.functions.numbers import sum_if
from carrel.llm.frames import (
    materialize_with_join_hint,
    null_to_empty,
    configure_arrow_batch_size,
)
from carrel.llm.superminhash import (
    band_keys,
    bands_needed,
    intersection_sizes,
    compute_signatures,
)
from carrel.llm.texts import (
    RaggedArray,
    distinct,
    hash_shingles,
    split_words,
    text_slices,
    to_utf8_bytes,
)
from carrel.operators.components import connected_components, union_find
from carrel.operators.joins import join_totals, without_broadcast
from carrel.session import materialize, repartition_by_hash

# A tile pairs two blocks of documents (the `hand` columns). A document's load is its shingle count plus
# DOCUMENT_OVERHEAD, so the load per block bounds both the number of shingles and the number of documents.
HAND_LOAD = 2**19
DOCUMENT_OVERHEAD = 256
HOT_BUCKET_LOAD = 2**14
TILE_KEYS = ["group", "first_hand", "second_hand"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Cluster near duplicates in `docs` (doc_id, text). Return doc_id, `n_shingles`, `component_id` and `kept` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingled into runs of `shingle_words` words. A shorter
    text becomes a single shingle. Documents with a Jaccard similarity of at least `threshold` are connected by an edge.
    `component_id` is the smallest doc_id in the connected component, and that document is kept. The number of bands of
    `band_rows` rows is chosen so that a pair exactly at the threshold is missed with `miss_probability`; more similar
    pairs are missed far less often.

    Null texts and texts without words match nothing. Rows that share a doc_id are treated as one document with all of
    their edges. A row with a null doc_id is kept and has no component.
    """
    configure_arrow_batch_size(docs)
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    num_bands = bands_needed(threshold, band_rows, miss_probability)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, num_bands, band_rows)
    )
    buckets = materialize(_shared_buckets(sketches))
    candidates = materialize(
        texts.join(
            materialize_with_join_hint(buckets.select("doc_id").distinct(), 8),
            "doc_id",
            "left_semi",
        )
    )
    exact_threshold = Fraction(str(threshold))

    def find_edges(members: DataFrame) -> DataFrame:
        return _verify_candidates(
            _deal_tiles(materialize(members)),
            candidates,
            shingle_words,
            exact_threshold,
        )

    pivot_components = materialize(
        connected_components(find_edges(_group_by_pivot(buckets)))
    )
    unresolved = materialize(
        _cross_component_buckets(_with_components(buckets, pivot_components))
    )
    eligible = materialize(
        _prune_hot_buckets(unresolved, candidates, shingle_words, exact_threshold)
    )
    extra_edges = find_edges(
        _merge_equivalent_groups(_split_off_dissimilar_members(eligible))
    )
    components = connected_components(
        extra_edges.union(pivot_components.select("component", "node"))
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return _with_components(sketches, components).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Remove near duplicates from `docs`. Keyword arguments are passed to `near_duplicate_groups`."""
    duplicate_ids = (
        near_duplicate_groups(docs, **kwargs).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        materialize_with_join_hint(duplicate_ids, 8), "doc_id", "left_anti"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingles as 64-bit hashes."""
    return distinct(
        hash_shingles(split_words(to_utf8_bytes(texts)).hashes, shingle_words)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, band_rows: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][part], shingle_words)
                keys = band_keys(
                    compute_signatures(sets, num_bands * band_rows), band_rows
                )
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * num_bands, keys.ravel()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][part],
                        "n_shingles": sets.lengths,
                        "buckets": buckets,
                    }
                )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, buckets array<long>"
    )


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, load, pivot) for buckets with multiple documents. The pivot is a pseudorandom member."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    load = (col("n_shingles") + DOCUMENT_OVERHEAD).alias("load")
    members = valid_sketches.select(explode("buckets").alias("bucket"), "doc_id", load)
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", F.hash("doc_id")).alias("pivot"), count("*").alias("n")
    )
    return join_totals(
        members, without_broadcast(pivots.filter("n > 1").drop("n")), "bucket"
    )


def _group_by_pivot(buckets: DataFrame) -> DataFrame:
    """Group documents by their most frequent pivot. Non-pivots are `passive`: no two of them need to be compared."""
    non_pivots = buckets.filter(col("doc_id") != col("pivot")).groupBy("doc_id")
    non_pivots = non_pivots.agg(
        mode("pivot", deterministic=True).alias("group"), F.max("load").alias("load")
    )
    pivots = (
        non_pivots.select("group")
        .distinct()
        .select(col("group").alias("doc_id"), "group", lit(DOCUMENT_OVERHEAD))
    )
    return non_pivots.union(pivots).withColumn("passive", col("doc_id") != col("group"))


def _cross_component_buckets(buckets: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, marking each bucket's largest component `passive`.

    A large component collides with the same outside documents in many bands. Its buckets are therefore merged into
    groups with about one block of outside documents each, so its texts are shuffled only once per `group`.
    """
    component_loads = buckets.groupBy("bucket", "component_id").agg(
        F.sum("load").alias("load")
    )
    load = col("load")
    stats = component_loads.groupBy("bucket").agg(
        F.max(struct(load, "component_id"))["component_id"].alias("largest"),
        (F.sum(load) - F.max(load)).alias("outsiders"),
        (F.sum(load) > HOT_BUCKET_LOAD).alias("is_crowded"),
    )
    stats = materialize(stats.filter("outsiders > 0"))
    group_counts = stats.groupBy("largest").agg(
        ceil(F.sum("outsiders") / HAND_LOAD).alias("groups")
    )
    group = xxhash64("largest", pmod("bucket", "groups")).alias("group")
    unresolved = join_totals(stats, without_broadcast(group_counts), "largest").select(
        "bucket", "largest", "is_crowded", group
    )
    members = buckets.join(materialize_with_join_hint(unresolved, 32), "bucket")
    is_passive = (col("component_id") == col("largest")).alias("passive")
    return members.select(
        "doc_id", "group", "load", is_passive, "component_id", "is_crowded"
    ).distinct()


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop hot-bucket members that share less than `threshold` of their shingles with all other components combined.

    No edges are lost: a document shares at least that fraction of its shingles with any similar document.

    A remaining document is flagged `aloof` (low overlap) if more than (1 - threshold) / (1 + threshold) of its shingles
    occur in no other component. The symmetric difference of two similar sets is at most that fraction of their summed
    sizes, so two low-overlap documents cannot be similar unless they are already in the same component.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][part], shingle_words)
                shingles = pa.ListArray.from_arrays(
                    sets.offsets, sets.values.view(np.int64)
                )
                yield batch[part].drop_columns("text").append_column(
                    "shingles", shingles
                )

    hot_docs = materialize_with_join_hint(
        members.filter("is_crowded").select("doc_id", "component_id").distinct(), 16
    )
    sets = texts.join(hot_docs, "doc_id").mapInArrow(
        extract_shingles, "doc_id long, component_id long, shingles array<long>"
    )
    exploded = materialize(sets).withColumns(
        {"size": F.size("shingles"), "shingle": explode("shingles")}
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_common")
    )
    overlaps = (
        join_totals(
            exploded, without_broadcast(shingle_flags.filter("is_common")), "shingle"
        )
        .groupBy("doc_id", "size")
        .count()
    )
    overlap, size, (numerator, denominator) = (
        col("count"),
        col("size").cast("long"),
        threshold.as_integer_ratio(),
    )
    is_low_overlap = (size - overlap) * (denominator + numerator) > size * (
        denominator - numerator
    )
    eligible = (
        overlaps.filter(overlap * denominator >= size * numerator)
        .groupBy("doc_id")
        .agg(bool_and(is_low_overlap).alias("aloof"))
    )
    retained = members.join(
        materialize_with_join_hint(eligible, 16), "doc_id", "left"
    ).filter("aloof IS NOT NULL OR NOT is_crowded")
    return (
        retained.select("doc_id", "group", "load", "passive", "aloof")
        .fillna({"aloof": False})
        .distinct()
    )


def _split_off_dissimilar_members(members: DataFrame) -> DataFrame:
    """Mark low-overlap (`aloof`) members as passive.

    They are compared with the already passive members in a second group, where the side with more load is passive.
    """
    is_low_overlap = col("aloof")
    is_passive = col("passive")
    load = col("load")
    to_compare = members.filter(is_low_overlap != is_passive)
    side_loads = to_compare.groupBy("group").agg(
        sum_if(is_low_overlap, load).alias("aloof_load"),
        sum_if(is_passive, load).alias("rest"),
    )
    to_compare = join_totals(
        to_compare,
        without_broadcast(side_loads.filter("aloof_load > 0 AND rest > 0")),
        "group",
    )
    secondary_groups = to_compare.select(
        "doc_id",
        xxhash64("group"),
        load,
        is_low_overlap == (col("aloof_load") > col("rest")),
    )
    return members.select(
        "doc_id", "group", load, (is_passive | is_low_overlap).alias("passive")
    ).union(secondary_groups)


def _merge_equivalent_groups(members: DataFrame) -> DataFrame:
    """Rekey groups by a hash of their active members, merging those with the same ones and dropping those with none."""
    group_keys = (
        members.filter(~col("passive"))
        .groupBy("group")
        .agg(bit_xor(xxhash64("doc_id", "load")).alias("name"))
    )
    keyed_members = join_totals(members, without_broadcast(group_keys), "group")
    return keyed_members.select(
        "doc_id", col("name").alias("group"), "load", "passive"
    ).distinct()


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        without_broadcast(components.toDF("doc_id", "component_id")), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _deal_tiles(members: DataFrame) -> DataFrame:
    """Assign each group's members to tiles so that every pair with at least one active member shares a tile."""
    passive_load = F.sum(when(col("passive"), col("load")).otherwise(0))
    # Keep a small passive load in the active blocks, so that a small group fits in a single block.
    separate_load = when(passive_load > HAND_LOAD // 2, passive_load).otherwise(0)
    block_counts = members.groupBy("group").agg(
        ceil((F.sum("load") - separate_load) / HAND_LOAD).alias("active_hands"),
        ceil(separate_load / HAND_LOAD).alias("passive_hands"),
    )
    num_active = col("active_hands")
    num_passive = col("passive_hands")
    doc_hash = xxhash64("doc_id", "group")
    in_passive_block = col("passive") & (num_passive > 0)
    block = when(in_passive_block, num_active + pmod(doc_hash, num_passive)).otherwise(
        pmod(doc_hash, num_active)
    )
    other_block = explode(
        sequence(
            lit(0),
            when(in_passive_block, num_active).otherwise(num_active + num_passive) - 1,
        )
    )
    assignments = join_totals(
        members, without_broadcast(block_counts), "group"
    ).withColumns({"hand": block, "other": other_block})
    first = least("hand", "other").alias("first_hand")
    second = greatest("hand", "other").alias("second_hand")
    return assignments.select("doc_id", "group", first, second, "hand")


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges (a, b) that form a spanning forest of the similar documents in each tile."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                columns = [
                    batch[name][part].to_pylist()
                    for name in (*TILE_KEYS, "hand", "doc_id")
                ]
                yield from zip(
                    *columns,
                    shingle_sets(batch["text"][part], shingle_words),
                    strict=True,
                )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first_block, _), tile_rows in groupby(
            iter_shingled_rows(batches), itemgetter(0, 1, 2)
        ):
            *_, blocks, doc_ids, sets = zip(*tile_rows, strict=True)
            doc_ids = np.array(doc_ids)
            roots = doc_ids[
                _union_similar_sets(sets, blocks.count(first_block), threshold)
            ]
            if (is_linked := roots != doc_ids).any():
                yield pa.record_batch({"a": roots[is_linked], "b": doc_ids[is_linked]})

    tiled_texts = repartition_by_hash(
        texts.join(materialize_with_join_hint(assignments, 40), "doc_id"), *TILE_KEYS
    )
    return tiled_texts.sortWithinPartitions(*TILE_KEYS, "hand", "doc_id").mapInArrow(
        emit_edges, "a long, b long"
    )


def _union_similar_sets(
    sets: tuple[np.ndarray, ...], num_probes: int, threshold: Fraction
) -> np.ndarray:
    """Connect each of the first `num_probes` sets to all similar sets, and return every set's union-find root."""
    sizes = np.array([len(elements) for elements in sets])
    # Evaluate overlap / (size_a + size_b - overlap) >= threshold in integer arithmetic.
    min_overlap = -(
        -threshold.numerator
        * np.add.outer(sizes[:num_probes], sizes)
        // sum(threshold.as_integer_ratio())
    )
    return union_find(
        len(sets),
        *np.nonzero(
            np.triu(
                intersection_sizes(sets, num_probes) >= np.maximum(min_overlap, 1), 1
            )
        ),
    )
