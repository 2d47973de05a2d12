"""Exact nearest neighbor search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Codes are split into m segments, each with its own hash table. Step t of a search probes table t mod m at radius
t div m. By the pigeonhole principle, every code within distance t has then been visited, so a query terminates as soon
as its k-th verified distance is at most t.

Spark partitions the corpus into shards and the queries into blocks. Each task indexes one shard and searches it for one
block of queries, and the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    rpad,
    sequence,
    transform,
    unhex,
    when,
)

from carrel.llm.texts import (
    even_slices,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from carrel.operators.ranking import top_k
from carrel.session import materialize, repartition_by_hash

# Number of probes, and of candidates, that a task holds in memory at a time.
CHUNK_SIZE = 2**18
# A neighbor is packed into one integer (distance in the high bits, row in the low bits) to sort by both at once.
ROW_BITS = 32
NO_NEIGHBOR = np.iinfo(np.int64).max


def sign_code(vector: Column | str) -> Column:
    """Binarize `vector`: 1 for positive components, 0 otherwise (including null and NaN). Null input returns null."""
    bits = array_join(
        transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0")), ""
    )
    octets = regexp_extract_all(bits, lit(".{1,8}"), 0)
    return unhex(
        array_join(
            transform(octets, lambda x: lpad(conv(rpad(x, 8, "0"), 2, 16), 2, "0")), ""
        )
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    shard_rows: int = 2**20,
    block_rows: int = 2**16
) -> DataFrame:
    """Find the `k` nearest rows of `corpus` (vec_id, code) to each of `queries` (query_id, code) by Hamming distance.

    Returns (query_id, rank, vec_id, distance), breaking ties by the smaller vec_id. Only codes of equal length are
    compared, so a query may return fewer than `k` rows. Rows with a null ID or a null or empty code are dropped, and
    both inputs are deduplicated. `shard_rows` and `block_rows` limit the work per task and do not affect the result.
    """
    # Only the first k rows per code can appear in a result. Dropping the rest also prevents bucket skew from hot codes.
    corpus = materialize(
        top_k(_select_valid_codes(corpus, "vec_id"), ["code"], ["vec_id"], k).drop(
            "rank"
        )
    )
    queries = materialize(_select_valid_codes(queries, "query_id"))
    num_shards = corpus.count() // shard_rows + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_queries = queries.count()
    # The corpus is replicated per block, so add blocks for idle cores only if they are large enough to justify it.
    num_blocks = max(
        num_queries // block_rows + 1,
        min(parallelism // num_shards, num_queries // 256),
    )

    def search_tile(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        return _search_shard(
            query_block, corpus_shard.sort_by("vec_id"), min(k, corpus_shard.num_rows)
        )

    grouped_queries = _group_by_tile(
        queries, "query_id", ("block", num_blocks), ("shard", num_shards)
    )
    grouped_corpus = _group_by_tile(
        corpus, "vec_id", ("shard", num_shards), ("block", num_blocks)
    )
    neighbors = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search_tile, "query_id long, vec_id long, distance long"
    )
    return top_k(neighbors, ["query_id"], ["distance", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "distance"
    )


class MultiIndex:
    """Per-segment hash tables over one shard's `codes`, a byte matrix. Segments have about log2(rows) bits."""

    def __init__(self, codes: np.ndarray):
        num_bits = 8 * codes.shape[1]
        self.segments = np.array_split(
            np.arange(num_bits), -(-num_bits // max(len(codes).bit_length(), 4))
        )
        self.keys = self._cut(codes)
        self.rows = np.argsort(self.keys, axis=1)
        self.starts = [
            lengths_to_offsets(np.bincount(keys, minlength=2 ** len(segment)))
            for keys, segment in zip(self.keys, self.segments, strict=True)
        ]

    def search(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each code's `k` nearest neighbors. Requires `k` <= index size."""
        query_keys = self._cut(codes)
        num_tables = len(self.segments)
        nearest = np.full((len(codes), k), NO_NEIGHBOR)
        active_queries = np.arange(len(codes))
        step = 0
        while len(active_queries):
            for query_idx, row_idx in self._probe(
                query_keys, active_queries, *divmod(step, num_tables)
            ):
                segment_distances = np.bitwise_count(
                    query_keys.take(query_idx, axis=1) ^ self.keys.take(row_idx, axis=1)
                )
                candidates = (
                    segment_distances.sum(axis=0, dtype=np.int64) << ROW_BITS | row_idx
                )
                closer_idx = np.flatnonzero(candidates < nearest[query_idx, -1])
                first_seen_step = (
                    segment_distances[:, closer_idx].astype(np.int64) * num_tables
                    + np.arange(num_tables)[:, None]
                ).min(axis=0)
                new_idx = closer_idx[first_seen_step == step]
                _merge_top_k(nearest, query_idx[new_idx], candidates[new_idx])
            active_queries = active_queries[
                nearest[active_queries, -1] >> ROW_BITS > step
            ]
            step += 1
        return np.divmod(nearest, 2**ROW_BITS)

    def _cut(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(self.segments), len(codes)), np.uint32)
        for key, segment in zip(keys, self.segments, strict=True):
            for bit in segment.tolist():
                key <<= 1
                key |= (codes[:, bit // 8] >> (bit % 8)) & 1
        return keys

    def _probe(
        self,
        query_keys: np.ndarray,
        active_queries: np.ndarray,
        radius: int,
        table: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (query indices, row indices) whose keys in `table` differ in exactly `radius` bits."""
        offsets = self.starts[table]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for queries in np.array_split(
            active_queries, len(active_queries) * len(flip_masks) // CHUNK_SIZE + 1
        ):
            buckets = (query_keys[table, queries, None] ^ flip_masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(queries, len(flip_masks))
            for chunk in even_slices(lengths_to_offsets(sizes), CHUNK_SIZE):
                yield np.repeat(query_idx[chunk], sizes[chunk]), self.rows[table][
                    concat_ranges(starts[chunk], sizes[chunk])
                ]


def _merge_top_k(
    nearest: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge each query's `candidates` into its sorted row of `nearest`, in place."""
    updated_queries = np.unique(query_idx)
    k = nearest.shape[1]
    merged_query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    neighbors = np.concatenate([nearest[updated_queries].ravel(), candidates])
    order = np.lexsort((neighbors, merged_query_idx))
    nearest[updated_queries] = neighbors[order][
        np.searchsorted(merged_query_idx[order], updated_queries)[:, None]
        + np.arange(k)
    ]


def _search_shard(query_block: pa.Table, corpus_shard: pa.Table, k: int) -> pa.Table:
    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return to_utf8_bytes(table["code"].combine_chunks()).values.reshape(
            table.num_rows, -1
        )

    if not query_block.num_rows or not k:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "distance"), pa.array([], pa.int64()))
        )
    distances, row_idx = MultiIndex(to_code_matrix(corpus_shard)).search(
        to_code_matrix(query_block), k
    )
    query_ids = np.repeat(query_block["query_id"].to_numpy(), k)
    vec_ids = corpus_shard["vec_id"].take(row_idx.ravel())
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "distance": distances.ravel()}
    )


def _select_valid_codes(df: DataFrame, id_col: str) -> DataFrame:
    return (
        df.select(col(id_col).cast("long"), "code")
        .dropna()
        .filter(length("code") > 0)
        .distinct()
    )


def _group_by_tile(
    df: DataFrame,
    id_col: str,
    hash_dim: tuple[str, int],
    replicated_dim: tuple[str, int],
) -> GroupedData:
    """Group `df` by (width, shard, block), hash-partitioning along `hash_dim` and replicating across `replicated_dim`.

    Each dimension is a (column name, partition count) pair.
    """
    tiled = df.select(
        "*",
        length("code").alias("width"),
        pmod(F.hash(id_col), lit(hash_dim[1])).alias(hash_dim[0]),
        explode(sequence(lit(0), lit(replicated_dim[1] - 1))).alias(replicated_dim[0]),
    )
    return repartition_by_hash(tiled, "width", "shard", "block").groupBy(
        "width", "shard", "block"
    )
