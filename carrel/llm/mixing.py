"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

A seeded hash of doc_id gives each document a position within its source, and each source is split into blocks of equal
hash ranges. The mix takes some full passes over a source plus one partial pass, which determines an exact block quota.
A binary tree over the output shards splits all quotas at each node with one multivariate hypergeometric draw, matching
the distribution of a global shuffle. Each shard gets a range of every source's permuted blocks and shuffles it locally.

A shard's blocks are derived from the seed alone, and a document's block from its ID, so no global sort is needed.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from carrel.llm.frames import (
    materialize_with_join_hint,
    null_to_empty,
    temp_column_names,
)
from carrel.llm.texts import mix64, concat_ranges, salts
from carrel.session import materialize, get_shuffle_partitions

Source = str | None

MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than 10^9 items, so the block size grows if the block count would exceed this limit.
MAX_BLOCKS = 5 * 10**8
HASH_SPACE_SIZE = 2**62
BRANCHING_FACTOR = 4096


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate `total` by `weights`, capping each source at `max_passes` times its size and redistributing the excess.

    Sources without a weight get 0. The targets sum to less than `total` only if every weighted source is capped.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        targets[source], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - active_weights[source],
        )
    return targets


class Mixer:
    """Compute the source sizes of `docs` (doc_id, source, ...) once and reuse them to sample mixes.

    `size` is the document size and defaults to the word count of `text`; null counts as 0. `source_sizes` is ordered by
    source name in code point order. Null is a valid source and sorts last. Raises ValueError above MAX_SOURCES sources.
    """

    def __init__(self, docs: DataFrame, size: Column | None = None, seed: int = 0):
        self.docs, self.seed = docs, seed
        self.size = word_count("text") if size is None else coalesce(size, lit(0))
        self.place = pmod(xxhash64("doc_id", lit(seed)), lit(HASH_SPACE_SIZE))
        self.sized = materialize(
            docs.select("source", self.place.alias("place"), self.size.alias("size"))
        )
        totals = (
            self.sized.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
        )
        self.source_sizes: dict[Source, int] = dict(totals.take(MAX_SOURCES + 1))
        if len(self.source_sizes) > MAX_SOURCES:
            raise ValueError(f"a mix may have {MAX_SOURCES} sources at most")

    def draw(
        self,
        targets: Mapping[Source, float],
        *,
        whole_documents: bool = False,
        block_size: int = 2**14,
        shard_blocks: int = 256,
    ) -> DataFrame:
        """Sample a mix, ordered within each `shard`, with one row per document and `epoch` and the size `taken`.

        Each source meets its rounded target exactly by taking a prefix of its last document. With `whole_documents`,
        that document is included in full if at least half of it fits, and dropped otherwise. No document repeats until
        its source is exhausted. Rows with the same or a null doc_id are sampled together. The result is deterministic
        for a given seed, regardless of input partitioning. `block_size` is the average size of a block, and
        `shard_blocks` is the average number of blocks per shard.
        """
        spark = self.docs.sparkSession
        plans = self._plan(targets, block_size)
        quotas = plans["quota"].to_numpy()
        num_shards = int(quotas.sum()) // shard_blocks + 1

        temp_cols = plan_col, source_id_col, block_col, epoch_col, shard_col = (
            temp_column_names(self.docs, "plan", "n", "block", "epoch", "shard")
        )
        plan = col(plan_col)
        last_fraction = (
            F.round(plan["last_share"]) if whole_documents else plan["last_share"]
        )
        is_last = self.place == plan["last_place"]
        num_epochs = plan["passes"] + (
            (self.place < plan["last_place"]) | (is_last & (last_fraction > 0))
        ).cast("int")
        plans = broadcast(
            spark.createDataFrame(plans).select(struct("*").alias(plan_col))
        )
        sampled = self.docs.join(
            plans, col("source").eqNullSafe(plan["source"])
        ).filter(num_epochs > 0)
        sampled = sampled.withColumn(
            epoch_col, explode(sequence(lit(0), num_epochs - 1))
        )
        block_id = col(epoch_col) * plan["blocks"] + _range_bucket(
            self.place, lit(HASH_SPACE_SIZE), plan["blocks"]
        )
        shard_map = materialize_with_join_hint(
            _assign_blocks_to_shards(spark, quotas, num_shards, self.seed).toDF(
                source_id_col, block_col, shard_col
            ),
            24,
        )
        sharded = sampled.withColumns(
            {source_id_col: plan["number"], block_col: block_id}
        ).join(shard_map, [source_id_col, block_col])

        fraction = when(
            is_last & (col(epoch_col) == plan["passes"]), last_fraction
        ).otherwise(1)
        output_cols = {
            "shard": col(shard_col),
            "epoch": col(epoch_col),
            "taken": F.round(self.size * fraction).cast("long"),
        }
        mixed = sharded.withColumns(output_cols).drop(*temp_cols)
        sort_key = xxhash64("doc_id", "epoch", lit(self.seed))
        num_partitions = min(num_shards, get_shuffle_partitions(spark))
        return mixed.repartitionById(
            num_partitions, col("shard").cast("int")
        ).sortWithinPartitions("shard", sort_key)

    def _plan(self, targets: Mapping[Source, float], block_size: int) -> pa.Table:
        """Compute each source's full `passes`, partial-pass cutoff, `blocks` per pass and block `quota`."""
        names = pa.array(list(self.source_sizes), pa.string())
        sizes = np.array(list(self.source_sizes.values()), np.int64)
        target_sizes = np.array(
            [round(targets.get(source, 0)) for source in self.source_sizes], np.int64
        ) * (sizes > 0)
        passes, remaining = np.divmod(target_sizes, np.maximum(sizes, 1))
        cutoffs, fractions = self._stops(names, remaining)
        num_blocks = sizes // max(block_size, target_sizes.sum() // MAX_BLOCKS + 1) + 1
        quotas = (
            passes * num_blocks + cutoffs // (HASH_SPACE_SIZE // num_blocks + 1) + 1
        )
        columns = (
            names,
            np.arange(len(names)),
            passes,
            cutoffs,
            fractions,
            num_blocks,
            quotas,
        )
        return pa.table(
            list(columns),
            [
                "source",
                "number",
                "passes",
                "last_place",
                "last_share",
                "blocks",
                "quota",
            ],
        )

    def _stops(
        self, names: pa.Array, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's cutoff position and the fraction of the size at that position to include.

        The cutoff is the hash position where the cumulative size reaches `remaining`, or -1 if nothing remains. Each
        iteration splits a hash range into BRANCHING_FACTOR buckets and narrows to the one containing the cutoff.
        """
        cutoffs = np.full(len(remaining), -1)
        fractions = np.zeros(len(remaining))
        source_ids = np.flatnonzero(remaining)
        remaining, low, high = (
            remaining[source_ids],
            np.zeros_like(source_ids),
            np.full_like(source_ids, HASH_SPACE_SIZE),
        )
        while len(source_ids):
            ranges = pa.table(
                {
                    "name": names.take(source_ids),
                    "number": source_ids,
                    "rest": remaining,
                    "low": low,
                    "high": high,
                }
            )
            narrowed = self._narrowed(
                self.docs.sparkSession.createDataFrame(ranges)
            ).toArrow()
            source_ids, remaining, low, high, size = (
                column.to_numpy() for column in narrowed.columns
            )
            cutoffs[source_ids], fractions[source_ids] = low, remaining / size
            source_ids, remaining, low, high = (
                values[low < high] for values in (source_ids, remaining, low, high)
            )
        return cutoffs, fractions

    def _narrowed(self, ranges: DataFrame) -> DataFrame:
        in_range = col("source").eqNullSafe(col("name")) & col("place").between(
            col("low"), col("high")
        )
        bucket = _range_bucket(
            col("place") - col("low"), col("high") - col("low"), lit(BRANCHING_FACTOR)
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("number").orderBy("low")
        ) - col("size")
        return (
            self.sized.join(broadcast(ranges), in_range)
            .groupBy("number", "rest", bucket)
            .agg(
                F.min("place").alias("low"),
                F.max("place").alias("high"),
                F.sum("size").alias("size"),
            )
            .select(
                "number",
                (col("rest") - preceding_size).alias("rest"),
                "low",
                "high",
                "size",
            )
            .filter(col("rest").between(1, col("size")))
        )


def get_shard_block_range(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the splitting tree to `shard` and return its block offset and block count for each source."""
    offsets = np.zeros_like(quotas)
    counts = quotas
    total = int(quotas.sum())
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of range(size), using a cycle-walking Feistel network."""
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for salt in salts(4):
            left, right = right, left ^ (mix64(right + keys[pending] + salt) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _range_bucket(value: Column, max_value: Column, num_buckets: Column) -> Column:
    """Return the bucket index of `value` when [0, `max_value`] is split into `num_buckets` equal-width ranges."""
    return call_function("div", value, call_function("div", max_value, num_buckets) + 1)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` in each source's quota. The `number` column is the source ID."""
    keys = mix64(salts(len(quotas)) + np.uint64(seed))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = get_shard_block_range(quotas, shard, num_shards, seed)
                source_ids = np.repeat(np.arange(len(quotas)), counts)
                blocks = permute(
                    concat_ranges(offsets, counts), quotas[source_ids], keys[source_ids]
                )
                yield pa.record_batch(
                    {
                        "number": source_ids,
                        "block": blocks,
                        "shard": np.full(len(source_ids), shard),
                    }
                )

    all_shards = spark.range(
        num_shards,
        numPartitions=min(num_shards // 64 + 1, get_shuffle_partitions(spark)),
    )
    return all_shards.mapInArrow(assign_blocks, "number long, block long, shard long")
