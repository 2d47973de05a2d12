"""Detect licence text with MinHash LSH over sliding windows, then verify candidates by exact containment.

Templates are split into chunks of p shingles, where p is a power of two, and texts into windows of 2p shingles with 50%
overlap, so any p consecutive shingles fall within one window. If a window contains a fraction c of a chunk, their
Jaccard similarity is at least c / (3 - c), which determines the number of bands. The index is small and is shipped to
the executors, so a scan needs no shuffle.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from carrel.llm.frames import null_to_empty, configure_arrow_batch_size
from carrel.llm.license_templates import common_templates
from carrel.llm.superminhash import band_keys, bands_needed
from carrel.llm.texts import (
    mix64,
    concat_ranges,
    salts,
    hash_shingles,
    split_words,
    text_slices,
    to_utf8_bytes,
)

SHINGLE_WORDS = 3
MAX_PIECE_LENGTH = 16
BAND_ROWS = 2
WINDOW_BATCH_SIZE = 256
# Limits the size of the index shipped to each executor.
MAX_TEMPLATE_SHINGLES = 200_000
FILTER_BITS = 20
NOT_ALPHANUMERIC = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
# (position, shingle) pairs for the shingles of a text that also occur in a template, sorted by position.
Hits = list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Add a `matches` column and the sorted, distinct matched `licenses` to `docs` (text, ...).

    `templates` holds (licence ID, text) pairs and defaults to `common_templates()`. Words are case-insensitive runs of
    ASCII letters and digits. A template matches if at least `min_containment` of its three-word shingles occur within
    a span of twice its length. Each occurrence produces one (license, containment, start, end) match, with zero-based
    code point offsets. When matches overlap, the highest-scoring one (matched minus missing shingles) is kept; ties
    are broken by template order, then by position.

    Each row's result depends only on its text. Null and empty texts have no matches.
    """
    configure_arrow_batch_size(docs)
    index = TemplateIndex(
        common_templates() if templates is None else templates,
        min_containment,
        miss_probability,
    )

    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for part in text_slices(texts)
                for matches in index.scan(texts[part])
            ],
            MATCHES_TYPE,
        )

    scanned = docs.withColumn("matches", find_matches(null_to_empty("text")))
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


class Match(NamedTuple):
    """A span from word `first` to word `last`, inclusive, with `found` of a template's `size` distinct shingles."""

    template: int
    found: int
    size: int
    first: int
    last: int

    def precedence(self) -> tuple[int, int, int]:
        """Return the sort key for resolving overlaps. The match with the lowest key is kept."""
        return self.size - 2 * self.found, self.template, self.last


class TemplateIndex:
    """LSH index of the band keys of all template chunks. Raises ValueError if a template has fewer than three words."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        miss_probability: float,
    ):
        words = split_words(
            to_utf8_bytes(pa.array([text for _, text in templates], pa.string())),
            NOT_ALPHANUMERIC,
        )
        self.wordings = hash_shingles(words.hashes, SHINGLE_WORDS)
        if (words.hashes.lengths < SHINGLE_WORDS).any() or len(
            self.wordings.values
        ) > MAX_TEMPLATE_SHINGLES:
            raise ValueError(
                f"wordings need {SHINGLE_WORDS} words each, and {MAX_TEMPLATE_SHINGLES} in all at most"
            )
        self.licenses = [license_id for license_id, _ in templates]
        self.sets = [frozenset(shingles.tolist()) for shingles in self.wordings]
        self.landmarks = [
            _unique_shingle_positions(shingles.tolist()) for shingles in self.wordings
        ]
        self.min_containment = min_containment
        num_bands = bands_needed(
            min_containment / (3 - min_containment), BAND_ROWS, miss_probability
        )
        self.salts = salts(num_bands * BAND_ROWS)
        self.known = np.unique(self.wordings.values)
        self.may_be_known = (
            np.bincount(self._filter_slots(self.known), minlength=2**FILTER_BITS) > 0
        )
        entries = defaultdict(list)
        for template_id, shingles in enumerate(self.wordings):
            width = min(2 ** (len(shingles).bit_length() - 1), MAX_PIECE_LENGTH)
            starts = np.minimum(
                np.arange(0, len(shingles), width), len(shingles) - width
            )
            entries[width] += [
                (key, template_id)
                for keys in self._band_keys(shingles, starts, width)
                for key in keys
            ]
        # Maps each chunk width to its sorted band keys and their template IDs.
        self.tables = {
            width: np.array(sorted(pairs)).T.copy() for width, pairs in entries.items()
        }

    def scan(self, texts: pa.Array) -> Iterator[list[dict]]:
        """Yield the matches for each text, sorted by position."""
        utf8 = to_utf8_bytes(texts)
        words = split_words(utf8, NOT_ALPHANUMERIC)
        for row, shingles in enumerate(hash_shingles(words.hashes, SHINGLE_WORDS)):
            word_base = words.hashes.offsets[row]
            byte_offset = utf8.offsets[row]
            code_points = 0
            records = []
            for match in self._matches(shingles):
                records.append(
                    {
                        "license": self.licenses[match.template],
                        "containment": match.found / match.size,
                    }
                )
                bounds = {
                    "start": words.starts[word_base + match.first],
                    "end": words.ends[word_base + match.last],
                }
                for name, bound in bounds.items():
                    code_points += np.count_nonzero(
                        utf8.values[byte_offset:bound] & 0xC0 != 0x80
                    )
                    records[-1][name], byte_offset = code_points, bound
            yield records

    def _matches(self, shingles: np.ndarray) -> list[Match]:
        pos = np.flatnonzero(self.may_be_known[self._filter_slots(shingles)])
        if len(pos):
            pos = pos[
                self.known.take(np.searchsorted(self.known, shingles[pos]), mode="clip")
                == shingles[pos]
            ]
        if not len(pos):
            return []
        all_hits = list(zip(pos.tolist(), shingles[pos].tolist(), strict=True))
        candidates = self._retrieve(shingles, pos)
        hits = {
            template_id: [hit for hit in all_hits if hit[1] in self.sets[template_id]]
            for template_id in candidates
        }
        return sorted(
            self._disjoint(hits, len(shingles) + SHINGLE_WORDS),
            key=lambda match: match.first,
        )

    def _disjoint(
        self, hits_by_template: dict[int, Hits], num_words: int
    ) -> Iterator[Match]:
        """Yield non-overlapping matches, best first. A match overlapping a better one is retried on its free words."""
        queue = [
            (match.precedence(), match)
            for template_id, hits in hits_by_template.items()
            for occurrence in self._quotations(template_id, hits)
            for match in self._stretches(template_id, occurrence)
        ]
        heapify(queue)
        matched_mask = bytearray(num_words)
        while queue:
            _, match = heappop(queue)
            start, end, hits = (
                match.first,
                match.last + 1,
                hits_by_template[match.template],
            )
            num_unmatched = matched_mask.count(0, start, end)
            if num_unmatched == end - start:
                matched_mask[start:end] = b"\1" * num_unmatched
                yield match
            elif self._is_enough(match.template, num_unmatched):
                span_hits = hits[
                    bisect_left(hits, (start,)) : bisect_left(
                        hits, (end - SHINGLE_WORDS + 1,)
                    )
                ]
                for run in _unmatched_runs(span_hits, matched_mask):
                    if best := min(
                        self._stretches(match.template, run),
                        key=Match.precedence,
                        default=None,
                    ):
                        heappush(queue, (best.precedence(), best))

    def _retrieve(self, shingles: np.ndarray, hit_positions: np.ndarray) -> set[int]:
        """Return IDs of templates sharing a band key with a window. Skip windows with too few hits to match a chunk."""
        candidates = set()
        for width, (index_keys, template_ids) in self.tables.items():
            starts = np.arange(0, len(shingles), width)
            hit_counts = np.searchsorted(
                hit_positions, starts + 2 * width
            ) - np.searchsorted(hit_positions, starts)
            for keys in self._band_keys(
                shingles, starts[hit_counts >= self.min_containment * width], 2 * width
            ):
                left = np.searchsorted(index_keys, keys)
                right = np.searchsorted(index_keys, keys, "right")
                candidates.update(
                    template_ids[concat_ranges(left, right - left)].tolist()
                )
        return candidates

    def _band_keys(
        self, shingles: np.ndarray, starts: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            windows = shingles.take(
                starts[offset : offset + WINDOW_BATCH_SIZE, None] + np.arange(width),
                mode="clip",
            )
            yield band_keys(
                mix64(windows[:, :, None] ^ self.salts).min(axis=1), BAND_ROWS
            ).ravel()

    def _quotations(self, template_id: int, hits: Hits) -> list[Hits]:
        """Split `hits` where the template restarts between two matching runs, so no match spans both occurrences."""
        anchors = self.landmarks[template_id]
        half_length = len(self.wordings[template_id]) / 2
        anchor_hits = [
            (i, anchors[shingle])
            for i, (_, shingle) in enumerate(hits)
            if shingle in anchors
        ]
        restarts = [
            i
            for (_, prev_pos), (i, pos) in pairwise(anchor_hits)
            if prev_pos - pos > half_length
        ]
        runs = (hits[start:end] for start, end in pairwise([0, *restarts, len(hits)]))
        has_match = (any(self._stretches(template_id, run)) for run in runs)
        split_points = [
            i
            for i, sides in zip(restarts, pairwise(has_match), strict=False)
            if all(sides)
        ]
        return [
            hits[start:end] for start, end in pairwise([0, *split_points, len(hits)])
        ]

    def _stretches(self, template_id: int, hits: Hits) -> list[Match]:
        """Return the highest-containment span ending at each hit, if it meets the threshold. Spans may overlap."""
        size = len(self.sets[template_id])
        max_span = 2 * len(self.wordings[template_id])
        spans, counts, left = [], Counter(), 0
        for pos, shingle in hits:
            counts[shingle] += 1
            while hits[left][0] <= pos - max_span or counts[hits[left][1]] > 1:
                counts[hits[left][1]] -= 1
                if not counts[hits[left][1]]:
                    del counts[hits[left][1]]
                left += 1
            if self._is_enough(template_id, len(counts)):
                last = pos + SHINGLE_WORDS - 1
                # A template may end with repeated shingles, so replace the previous span with this one.
                if spans and (spans[-1].found, spans[-1].last) == (
                    len(counts),
                    last - 1,
                ):
                    spans.pop()
                spans.append(Match(template_id, len(counts), size, hits[left][0], last))
        return spans

    def _is_enough(self, template_id: int, num_matched: int) -> bool:
        return num_matched / len(self.sets[template_id]) >= self.min_containment

    @staticmethod
    def _filter_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - FILTER_BITS)).view(np.int64)


def _unique_shingle_positions(shingles: list[int]) -> dict[int, int]:
    """Map each shingle that occurs exactly once to its position."""
    counts = Counter(shingles)
    return {
        shingle: pos for pos, shingle in enumerate(shingles) if counts[shingle] == 1
    }


def _unmatched_runs(hits: Hits, matched_mask: bytearray) -> Iterator[Hits]:
    """Return the runs of `hits` that neither overlap nor span a word set in `matched_mask`."""
    unmatched = (
        hit for hit in hits if 1 not in matched_mask[hit[0] : hit[0] + SHINGLE_WORDS]
    )
    return (
        list(run)
        for _, run in groupby(
            unmatched, lambda hit: matched_mask.rfind(1, hits[0][0], hit[0])
        )
    )
