"""Represent the bytes, words and shingles of a batch of texts as flat NumPy arrays within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text to process at a time, sized for CPU cache locality. Derived arrays are roughly a dozen times larger.
SLICE_BYTES = 2**20
WHITE_SPACE = b" \t\n\v\f\r"
# 2^64 divided by the golden ratio: an odd increment that spreads positions and seeds across the 64-bit range.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: their 64-bit hashes, grouped by text, and their start and end byte offsets."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row `lengths` to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def even_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split the rows defined by `offsets` into slices, each with fewer than `size` values excluding its last row."""
    num_rows = len(offsets) - 1
    num_values = int(offsets[-1])
    target_size = num_values // (num_values // size + 1) + 1
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts.tolist(), num_rows]))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices covering `texts`, each limited to roughly `size` bytes unless a single text is longer."""
    return even_slices(to_utf8_bytes(texts).offsets, size)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Convert each row's raw bytes to one Arrow binary value. This is the inverse of `to_utf8_bytes`."""
    offsets = rows.offsets.astype(np.int64) * rows.values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of `data` through the lookup `table`."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that appear in `members`."""
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return translate(data, table.tobytes()).view(bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 `values`."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def salts(count: int) -> np.ndarray:
    """Return `count` deterministic, pseudorandom 64-bit salts."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def split_words(
    texts: RaggedArray, separators: bytes = WHITE_SPACE, openers: bytes = b""
) -> Words:
    """Split `texts` on `separators` and hash each word, ignoring ASCII case. Bytes in `openers` start a new word."""
    in_word = ~is_any_of(texts.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    if openers:
        continues_word[:-1] &= ~is_any_of(texts.values, openers)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(texts.values.tobytes().lower(), starts, ends - starts)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every shingle of `size` words, in order. A shorter text yields one shingle, or none if it is empty."""
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(words.values), np.uint64)
    for shift in range(size):
        shifted = padded[shift : shift + len(hashes)].copy()
        shifted[words.offsets[:-1][(lengths > 0) & (lengths <= shift)]] = 0
        hashes = hashes * GOLDEN_GAMMA + shifted
    return RaggedArray(
        hashes[concat_ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        sorted_rows.values[unique_idx], np.searchsorted(unique_idx, rows.offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of `data` eight bytes at a time."""
    u64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        (u64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        u64_view[starts[span_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA))
    )
    return hashes
