"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al. 2024).

Documents longer than the context window are first split into full windows. The remainders are then assigned unsplit,
longest first, to the open sequence with the tightest fit, found with a segment tree over the remaining capacities.

Each task packs its own partition, buffering a few million tokens at a time. A buffer of that size keeps padding well
under 1%, so no shuffle is needed and any upstream data mix is preserved within each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from carrel.llm.frames import null_to_empty, configure_arrow_batch_size
from carrel.llm.texts import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from carrel.llm.tokens import BatchEncoder

PIECE_SCHEMA = "sequence long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
# Bytes of text to tokenize at a time.
SLICE_BYTES = 2**21


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int,
    end_id: int,
    pool_tokens: int = 3 * 2**20,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `window` tokens, returning one row per document piece.

    Each document is encoded with the `tokenizers` JSON at `tokenizer_file` and terminated with `end_id`; `doc_tokens`
    is the resulting token count. A piece holds `length` tokens beginning at `start`, stored as little-endian uint32
    `ids`, and is placed at `offset` in its sequence. Rows are ordered by sequence_id and offset.

    Null and empty texts encode to just `end_id`. All rows are packed, including duplicates and those with a null
    doc_id. Input rows are sorted by hash within each partition to break ties and keep task retries deterministic.
    """
    configure_arrow_batch_size(docs)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer.value)
        num_sequences = 0
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], SLICE_BYTES)
        )
        pieces = (
            _cut(rows["doc_id"], encoder.encode(rows["text"]), window, end_id)
            for rows in slices
        )
        for buffer in _buffer_pieces(pieces, pool_tokens):
            sequences, offsets = best_fit_decreasing(
                buffer["length"].to_numpy(), window
            )
            assigned = buffer.add_column(
                0, "sequence", num_sequences + sequences
            ).add_column(1, "offset", offsets)
            yield from map(
                assigned.take,
                np.array_split(
                    np.lexsort((offsets, sequences)), len(buffer) // 512 + 1
                ),
            )
            num_sequences += sequences.max() + 1
            # Python workers are reused across tasks, and Arrow would otherwise retain memory freed after tokenization.
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    packed = texts.sortWithinPartitions(xxhash64("doc_id", "text")).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )
    sequence_id = shiftleft(spark_partition_id().cast("long"), 32) + col("sequence")
    return packed.select(sequence_id.alias("sequence_id"), *packed.columns[1:])


def assemble_sequences(pieces: DataFrame, *, window: int, pad_id: int) -> DataFrame:
    """Aggregate `pieces` into one row per sequence: sequence_id, `ids` padded to `window`, and the piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


class SequenceCapacityTree:
    """Sequences bucketed by remaining capacity, with a segment tree tracking the maximum capacity in each range."""

    def __init__(self, window: int):
        self.leaves = 2 ** window.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, capacity: int) -> None:
        """Insert `sequence` with `capacity` tokens remaining."""
        self.by_capacity[capacity].append(sequence)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the (sequence, capacity) with the smallest capacity of at least `length`, or return None if none fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        capacity = node - self.leaves
        sequence = self.by_capacity[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.largest[node] = capacity if self.by_capacity[capacity] else 0
        while node := node // 2:
            self.largest[node] = self.largest[2 * node + 1] or self.largest[2 * node]


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset. `lengths` must be between 1 and `window`."""
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_sequences = SequenceCapacityTree(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[piece], offsets[piece] = sequence, window - capacity
        if capacity > length:
            open_sequences.add(sequence, capacity - length)
    return sequences, offsets


def _cut(
    doc_ids: pa.Array, tokens: RaggedArray, window: int, end_id: int
) -> pa.RecordBatch:
    """Append `end_id` to each document and split it into full windows plus any remainder."""
    ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
    doc_tokens = tokens.lengths + 1
    piece_counts = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = concat_ranges(0, piece_counts) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    pieces = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
    }
    return pa.record_batch(
        {
            **pieces,
            "ids": to_binary_array(RaggedArray(ids, lengths_to_offsets(length))).cast(
                pa.binary()
            ),
        }
    )


def _buffer_pieces(
    pieces: Iterator[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate `pieces` into batches of at least `min_tokens` tokens. The last batch may be smaller."""
    buffer, buffered_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        if (
            buffered_tokens := buffered_tokens + batch["length"].to_numpy().sum()
        ) >= min_tokens:
            yield pa.concat_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
