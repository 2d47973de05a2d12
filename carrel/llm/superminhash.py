"""SuperMinHash signatures (Ertl 2017), LSH banding and exact intersection sizes for sets within a single task."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from carrel.llm.texts import RaggedArray, mix64, salts

UNSET = np.iinfo(np.uint64).max
# Shared elements (incidence matrix columns) per matrix multiplication.
OVERLAP_COLUMNS = 1024


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of `size` components for each set of 64-bit hashes.

    Two signatures match in a component with probability equal to the Jaccard similarity of their sets.

    Each element draws its own permutation of the components and proposes a random value between j and j + 1 for the
    component at rank j. No element can supply many minimums by chance, so estimates have lower variance than with
    independent hashes. Permutations are generated one rank at a time, and a set stops early once no later rank can
    lower any of its components.
    """
    signatures = np.full((len(sets), size), UNSET, np.uint64)
    elements, set_ids = sets.values, sets.rows
    is_active = sets.lengths > 0
    permutations = perm_offsets = None
    for rank, salt in enumerate(salts(size)):
        hashes = mix64(elements + salt)
        components = swap_idx = (((hashes >> 32) * np.uint64(size - rank)) >> 32).view(
            np.int64
        ) + rank
        if rank:
            components = permutations[perm_offsets + swap_idx]
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + components,
            hashes & np.uint64(2**32 - 1) | (rank << 32),
        )
        is_active[is_active] = signatures[is_active].max(axis=1) == UNSET
        active_idx = np.flatnonzero(is_active[set_ids])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        if rank:
            perm_offsets = perm_offsets[active_idx]
        else:
            # Large sets finish at rank 0, so permutations are allocated only for the elements of small sets.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * size
        permutations[perm_offsets + swap_idx[active_idx]] = permutations[
            perm_offsets + rank
        ]
    return signatures


def bands_needed(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the fewest bands with a false negative rate of at most `miss_probability` at this Jaccard `similarity`."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of `band_rows` signature components to a 64-bit key. Keys of different bands are independent."""
    num_sets, size = signatures.shape
    return (
        mix64(signatures + salts(size))
        .reshape(num_sets, size // band_rows, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def intersection_sizes(sets: Sequence[np.ndarray], num_queries: int) -> np.ndarray:
    """Return the exact intersection size of each of the first `num_queries` sets with every other set."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, first_idx, element_ids, counts = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = ((counts > 1) & (set_ids[first_idx] < num_queries))[element_ids]
    # Order columns by first occurrence, so the elements in a chunk tend to belong to the same few sets.
    col_idx = np.unique(first_idx[element_ids[is_shared]], return_inverse=True)[1]
    order = np.argsort(col_idx)
    set_ids = set_ids[is_shared][order]
    col_idx = col_idx[order]
    sizes = np.zeros((num_queries, len(sets)), np.int32)
    chunk_starts = np.flatnonzero(np.diff(col_idx // OVERLAP_COLUMNS, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(col_idx)]):
        chunk_set_ids, row_idx = np.unique(set_ids[start:end], return_inverse=True)
        incidence = np.zeros(
            (len(chunk_set_ids), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx, col_idx[start:end] - col_idx[start]] = 1
        is_query = chunk_set_ids < num_queries
        sizes[np.ix_(chunk_set_ids[is_query], chunk_set_ids)] += (
            incidence[is_query] @ incidence.T
        ).astype(np.int32)
    return sizes
