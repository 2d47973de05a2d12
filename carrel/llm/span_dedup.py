"""Deduplicate passages using sliding windows of sentences (spans).

Every span of a few consecutive sentences is hashed, and the hashes are joined across the corpus. The first occurrence
of a span is kept, and its sentences are removed everywhere else. A line break may be a sentence boundary or just a line
wrap, so texts are segmented both ways.

A passage pasted into the middle of long sentences may contain no sentence-aligned span. Only those passages get
unaligned fallback spans, selected by winnowing (Schleimer, Wilkerson and Aiken 2003) so every copy gets the same ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, explode, lit

from carrel.llm.frames import (
    materialize_with_join_hint,
    null_to_empty,
    temp_column_names,
    configure_arrow_batch_size,
)
from carrel.llm.texts import (
    GOLDEN_GAMMA,
    RaggedArray,
    Words,
    distinct,
    is_any_of,
    lengths_to_offsets,
    split_words,
    text_slices,
    to_utf8_bytes,
)
from carrel.operators.joins import join_totals, without_broadcast
from carrel.session import materialize

STOPS, CLOSERS = b".!?", b"\"')]"
# UTF-8 lead bytes of kana, Han characters and full-width forms. Each such character counts as a word.
CJK_LEAD_BYTES = bytes([*range(0xE3, 0xEA), 0xEF])
CJK_TERMINATOR_HASHES = split_words(to_utf8_bytes(pa.array(["。 ！ ？"]))).hashes.values
MAX_ID = 2**63 - 1
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds: at least `sentences` sentences and `min_words` words, or at least `enough_words` words.

    `min_words` protects short phrases that repeat by chance, and `enough_words` catches very long sentences.
    Every window of `passage_words` words contains a span: if no sentence-aligned span fits, a fallback span of
    `enough_words` words is used.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    passage_words: int = 50

    def __post_init__(self):
        if not 0 < self.enough_words <= self.passage_words:
            raise ValueError("enough_words must be from 1 to passage_words")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from `text` in `docs` (doc_id, text, ...), adding `removed_sentences` and `removed_words`.

    A sentence ends at a full stop, question mark, exclamation mark or line break. Spans are compared by 64-bit hashes
    of their words, ignoring ASCII case. The first occurrence is the earliest one in the document with the smallest
    doc_id. Removed text is replaced by a line break if it contained one, by a space otherwise, and by nothing at the
    start or end of a text.

    Any `rule.passage_words` consecutive words that also occur in an earlier document have a span removed, regardless of
    sentence alignment or line wrapping. A fallback span removes only its own words from partially covered sentences,
    which still count as removed. Fallback spans are not deduplicated within a single text.

    All rows are returned, and texts without duplicates, including null and empty ones, are unchanged. Rows with the
    same doc_id are not deduplicated against each other, and rows with a null doc_id rank last.
    """
    configure_arrow_batch_size(docs)
    rank_col, dups_col, result_col = temp_column_names(docs, "rank", "repeats", "cut")
    ranked = docs.withColumn(
        rank_col, coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    )

    def extract_span_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                spans = distinct(_Spans(batch["text"][row_slice], rule).hashes)
                span_lists = pa.ListArray.from_arrays(
                    spans.offsets, spans.values.view(np.int64)
                )
                yield pa.record_batch(
                    {"rank": batch["rank"][row_slice], "spans": span_lists}
                )

    @arrow_udf("text string, removed_sentences long, removed_words long")
    def remove_spans(texts: pa.Array, seen_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _Spans(texts[rows], rule).cut(seen_hashes[rows])
                for rows in text_slices(texts)
            ]
        )

    texts = ranked.select(
        col(rank_col).alias("rank"), null_to_empty("text").alias("text")
    )
    spans = materialize(
        texts.mapInArrow(extract_span_hashes, "rank long, spans array<long>")
    )
    spans = spans.select("rank", explode("spans").alias("span"))
    shared = (
        spans.groupBy("span")
        .agg(F.min("rank").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = join_totals(spans, without_broadcast(shared), "span").filter(
        "rank > first"
    )
    duplicates_by_doc = (
        duplicates.groupBy("rank").agg(collect_set("span")).toDF(rank_col, dups_col)
    )

    joined = ranked.join(
        materialize_with_join_hint(duplicates_by_doc, 8 * F.size(dups_col)),
        rank_col,
        "left",
    )
    counts = {
        name: col(result_col)[name] for name in ("removed_sentences", "removed_words")
    }
    deduped = joined.withColumn(
        result_col, remove_spans(null_to_empty("text"), dups_col)
    )
    return deduped.withColumns(
        {"text": coalesce(col(result_col)["text"], "text"), **counts}
    ).drop(rank_col, dups_col, result_col)


class _Spans:
    """The spans of a batch of texts, sorted by position. Each covers the word range [`starts`, `ends`)."""

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.texts = to_utf8_bytes(texts)
        self.words = split_words(self.texts, openers=CJK_LEAD_BYTES)
        punct_bounds, self.borders = _sentence_boundaries(self.texts.values, self.words)
        hasher = _RollingHashes(self.words.hashes.values)
        by_punct, by_line = (
            _sentence_spans(x, self.words.hashes.offsets, rule)
            for x in (punct_bounds, self.borders)
        )
        aligned = _distinct_spans(np.hstack([by_punct, by_line]))
        # Only spans that ignore line breaks are guaranteed to appear in every copy of a passage.
        fallback = _fallback_spans(self.words.hashes, hasher, by_punct, rule)
        spans = np.hstack([aligned, fallback])
        order = np.argsort(spans[0], kind="stable")
        (self.starts, self.ends), self.is_whole = (
            spans[:, order],
            order < aligned.shape[1],
        )
        self.hashes = RaggedArray(
            hasher.of(self.starts, self.ends),
            np.searchsorted(self.starts, self.words.hashes.offsets),
        )

    def cut(self, seen_hashes: pa.Array) -> pa.Array:
        """Remove spans listed in a text's `seen_hashes` or repeated within it. Unchanged texts are returned as null."""
        is_duplicate = self._repeats(seen_hashes)
        offsets = self.words.hashes.offsets
        is_removed = _coverage_mask(
            offsets[-1], self.starts[is_duplicate], self.ends[is_duplicate]
        )
        removed_cumsum = lengths_to_offsets(is_removed)
        word_counts = np.diff(removed_cumsum[offsets])
        is_affected = np.diff(removed_cumsum[self.borders]) > 0
        sentence_counts = np.diff(
            lengths_to_offsets(is_affected)[np.searchsorted(self.borders, offsets)]
        )
        texts = [
            self._without(row, is_removed) if count else None
            for row, count in enumerate(word_counts.tolist())
        ]
        names = ["text", "removed_sentences", "removed_words"]
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), sentence_counts, word_counts], names
        )

    def _repeats(self, seen_hashes: pa.Array) -> np.ndarray:
        def salt_by_row(spans: RaggedArray) -> np.ndarray:
            return spans.values + spans.rows.view(np.uint64) * GOLDEN_GAMMA

        counts = pc.list_value_length(seen_hashes).fill_null(0).to_numpy()
        seen_keys = salt_by_row(
            RaggedArray(
                seen_hashes.flatten().to_numpy().view(np.uint64),
                lengths_to_offsets(counts),
            )
        )
        keys = salt_by_row(self.hashes)
        aligned_idx = np.flatnonzero(self.is_whole)
        is_local_duplicate = self.is_whole.copy()
        is_local_duplicate[
            aligned_idx[np.unique(keys[aligned_idx], return_index=True)[1]]
        ] = False
        return is_local_duplicate | np.isin(keys, seen_keys)

    def _without(self, row: int, is_removed: np.ndarray) -> str:
        first, last = self.words.hashes.offsets[row : row + 2]
        ranges = first + np.flatnonzero(
            np.diff(~is_removed[first:last], prepend=False, append=False)
        ).reshape(-1, 2)
        data = self.texts.values
        segments = []
        previous_end = None
        for start, end in zip(
            self.words.starts[ranges[:, 0]],
            self.words.ends[ranges[:, 1] - 1],
            strict=True,
        ):
            if segments:
                segments.append(
                    b"\n" if ord("\n") in data[previous_end:start] else b" "
                )
            segments.append(data[start:end].tobytes())
            previous_end = end
        return b"".join(segments).decode(errors="replace")


class _RollingHashes:
    """Polynomial rolling hashes over arbitrary ranges of `word_hashes`, computed from prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        self.sums = np.insert(
            np.cumsum(word_hashes * np.full(len(word_hashes), GOLDEN_GAMMA).cumprod()),
            0,
            0,
        )
        self.shifts = np.full(len(word_hashes), GOLDEN_GAMMA_INVERSE).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an order-sensitive, position-independent hash of the words in each range."""
        return (self.sums[ends] - self.sums[starts]) * self.shifts[starts]


def _sentence_boundaries(
    data: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries by punctuation only, and by punctuation plus line breaks.

    Each array holds the word offset of every sentence, followed by the total word count.
    """
    last_byte_idx = words.ends - 1
    last_byte_idx -= is_any_of(data[last_byte_idx], CLOSERS) & (
        last_byte_idx > words.starts
    )
    is_boundary = np.ones(len(last_byte_idx) + 1, bool)
    is_boundary[1:] = is_any_of(data[last_byte_idx], STOPS) | np.isin(
        words.hashes.values, CJK_TERMINATOR_HASHES
    )
    is_boundary[words.hashes.offsets] = True
    punct_bounds = np.flatnonzero(is_boundary)
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return punct_bounds, np.flatnonzero(is_boundary)


def _sentence_spans(
    boundaries: np.ndarray, text_offsets: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return (starts, ends) of the shortest span starting at each sentence and the shortest span ending at it."""
    sentences = RaggedArray(
        np.arange(len(boundaries) - 1), np.searchsorted(boundaries, text_offsets)
    )
    sentence_idx = sentences.values
    text_idx = sentences.rows
    thresholds = (rule.min_words, rule.enough_words)
    at_min_words, at_enough_words = (
        np.searchsorted(boundaries, boundaries[:-1] + n) for n in thresholds
    )
    end = np.minimum(
        np.maximum(sentence_idx + rule.sentences, at_min_words), at_enough_words
    )
    at_min_words, at_enough_words = (
        np.searchsorted(boundaries, boundaries[1:] - n, "right") - 1 for n in thresholds
    )
    start = np.maximum(
        np.minimum(sentence_idx + 1 - rule.sentences, at_min_words), at_enough_words
    )
    forward = np.array([sentence_idx, end])[:, end <= sentences.offsets[text_idx + 1]]
    backward = np.array([start, sentence_idx + 1])[
        :, start >= sentences.offsets[text_idx]
    ]
    return boundaries[np.hstack([forward, backward])]


def _distinct_spans(spans: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `spans` (starts, ends)."""
    packed = np.sort(spans[0] << 32 | spans[1])
    return np.array(np.divmod(packed[np.diff(packed, prepend=-1) > 0], 2**32))


def _fallback_spans(
    words: RaggedArray, hasher: _RollingHashes, aligned: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return (starts, ends) of the minimum-hash window of `enough_words` words in each passage with no `aligned` span.

    An aligned span must lie strictly inside the passage, so its sentence boundaries do not depend on surrounding text.
    """
    num_words = len(words.values)
    size = rule.passage_words
    has_aligned_span = _coverage_mask(
        num_words, np.maximum(aligned[1] - size + 1, 0), aligned[0]
    )
    in_bounds = _coverage_mask(
        num_words, words.offsets[:-1], words.offsets[1:] - size + 1
    )
    passages = np.flatnonzero(in_bounds & ~has_aligned_span)
    num_windows = size - rule.enough_words + 1
    candidates = np.flatnonzero(
        _coverage_mask(num_words, passages, passages + num_windows)
    )
    hashes = hasher.of(candidates, candidates + rule.enough_words)
    first_idx = np.searchsorted(candidates, passages)
    min_idx = first_idx
    for step in range(1, num_windows):
        min_idx = np.where(
            hashes[first_idx + step] < hashes[min_idx], first_idx + step, min_idx
        )
    starts = candidates[min_idx[np.diff(min_idx, prepend=-1) > 0]]
    return np.array([starts, starts + rule.enough_words])


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions in any range [`starts`, `ends`). Reversed ranges are empty."""
    start_counts, end_counts = (
        np.bincount(bounds[starts < ends], minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
