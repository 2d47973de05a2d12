"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword. One binary classifier per bit, a naive Bayes model over hashed byte n-grams,
separates the languages with that bit set from the rest. Decoding is loss-weighted (Escalera, Pujol and Radeva 2008):
each bit's exponential loss is weighted by its classifier's accuracy on that language, and the language with the lowest
total loss is predicted.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from carrel.llm.frames import (
    null_to_empty,
    temp_column_names,
    configure_arrow_batch_size,
)
from carrel.llm.texts import RaggedArray, text_slices, translate, to_utf8_bytes
from carrel.session import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
BUCKET_BITS = 17
# Maps non-letter ASCII characters to 0. All-zero n-grams hash to bucket 0, which has zero weight.
LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)
)
# Each task emits its own n-gram counts, so it needs enough texts to amortize that cost.
TEXTS_PER_TASK = 2000
# Fraction of a language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.05
# Softmax inverse temperature: a text typical of one language scores about 0.98, an even mix of two about 0.5.
SHARPNESS = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """The `codewords` (languages x bits, +1 or -1), per-bit classifier `weights` and per-language `reliability`."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text, clipped to [-1, 1]."""
        ngrams = _hash_ngrams(texts)
        starts = ngrams.offsets[:-1]
        sums = np.array(
            [
                np.add.reduceat(weights.take(ngrams.values), starts)
                for weights in self.weights
            ]
        )
        return np.clip(
            sums
            / np.maximum(np.add.reduceat(ngrams.values > 0, starts, dtype=np.int64), 1),
            -1,
            1,
        ).T

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts x languages) matrix of codeword similarity scores. Each row sums to 1."""
        margins = self.margins(texts)
        losses = sum(
            np.exp(-sign * margins) @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        similarities = np.exp(-SHARPNESS * losses)
        return (similarities / similarities.sum(axis=1, keepdims=True)).round(9)


def has_letter(text: Column | str) -> Column:
    """Return whether `text` contains a Unicode letter, or false if it is null."""
    return null_to_empty(text).rlike(r"\p{L}")


def fit_language_model(
    labeled_docs: DataFrame, *, sample_rows: int = 5000, max_languages: int = 200
) -> LanguageModel:
    """Train on the rows of `labeled_docs` (text, lang) that have a language label and at least one letter.

    Samples about `sample_rows` rows per language by text hash, or all rows if there are fewer, and deduplicates them.
    The model has a fixed size per language. Raises ValueError if there are more than `max_languages` languages.
    """
    configure_arrow_batch_size(labeled_docs)
    labeled_docs = labeled_docs.select("lang", "text").filter(col("lang").isNotNull())
    row_counts = dict(labeled_docs.groupBy("lang").count().take(max_languages + 1))
    if len(row_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    is_sampled = (
        pmod(xxhash64("text"), _map_lookup(row_counts, col("lang"))) < sample_rows
    )
    num_partitions = (
        sum(min(count, sample_rows) for count in row_counts.values()) // TEXTS_PER_TASK
        + 1
    )
    sample = materialize(
        labeled_docs.filter(is_sampled & has_letter("text"))
        .distinct()
        .coalesce(num_partitions)
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    lang_to_idx = {language: lang_idx for lang_idx, language in enumerate(languages)}
    sample = sample.select(
        _map_lookup(lang_to_idx, col("lang")).alias("number"), "text"
    )

    codewords = build_codebook(len(languages))
    ngram_counts = _sum_by_language(
        sample, (len(languages), 2**BUCKET_BITS), _count_ngrams
    )
    model = LanguageModel(
        languages,
        codewords,
        _fit_bit_classifiers(ngram_counts, codewords),
        np.ones(codewords.shape),
    )

    def count_correct_bits(lang_idx: int, texts: pa.Array) -> np.ndarray:
        return (model.margins(texts) * codewords[lang_idx] > 0).sum(axis=0)

    correct_counts = _sum_by_language(sample, codewords.shape, count_correct_bits) + 1
    return replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.1
) -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and `ambiguous` to every row of `docs` (text, ...).

    Each prediction depends only on that row's full text. It is ambiguous if the gap between the top two scores is less
    than `min_lead`. Ties go to the first language in code point order. Texts that are null or contain no letters are
    labeled 'und' with score 0, as are all texts if the model has no languages.
    """
    configure_arrow_batch_size(docs)
    undetermined = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "ambiguous": lit(False),
    }
    if not model.languages:
        return docs.withColumns(undetermined)

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [model.scores(texts[chunk]) for chunk in text_slices(texts)]
        )
        second_score, top_score = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
        labels = pa.array(model.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, top_score, top_score - second_score < min_lead],
            ["lang_pred", "score", "ambiguous"],
        )

    prediction_col, has_letter_col = temp_column_names(docs, "decoded", "lettered")
    output_cols = {
        name: when(col(has_letter_col), col(prediction_col)[name]).otherwise(default)
        for name, default in undetermined.items()
    }
    predictions = docs.withColumns(
        {
            prediction_col: predict_language(null_to_empty("text")),
            has_letter_col: has_letter("text"),
        }
    )
    return predictions.withColumns(output_cols).drop(prediction_col, has_letter_col)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build codewords from all binary splits of the languages, or 10 log2(num_languages) balanced splits if fewer."""
    if num_languages < 2:
        return np.ones((num_languages, 1), int)
    num_bits = math.ceil(10 * math.log2(num_languages))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        return (
            2
            * (
                (
                    np.arange(1, 2 ** (num_languages - 1))
                    >> np.arange(num_languages)[:, None]
                )
                & 1
            )
            - 1
        )
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(np.resize([1, -1], (num_languages, 1)), num_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds per bit, scaled so that the closest languages on either side average +1 and -1."""
    weights = np.zeros((codewords.shape[1], counts.shape[1]), np.float32)
    if len(counts) < 2:
        return weights
    frequencies = counts[:, 1:] / np.maximum(
        counts[:, 1:].sum(axis=1, keepdims=True), 1
    )
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING / frequencies.shape[1]
    for bit, is_set in enumerate(codewords.T > 0):
        log_odds = np.log(
            smoothed[is_set].mean(axis=0) / smoothed[~is_set].mean(axis=0)
        )
        mean_log_odds = frequencies @ log_odds
        low = mean_log_odds[~is_set].max()
        high = mean_log_odds[is_set].min()
        weights[bit, 1:] = (log_odds - (high + low) / 2) / max((high - low) / 2, 1e-3)
    return weights


def _hash_ngrams(texts: pa.Array) -> RaggedArray:
    """Hash each text's n-grams into buckets. Texts are prefixed with three spaces so no n-gram mixes adjacent texts."""
    data = to_utf8_bytes(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, "   "))
    letters = translate(data.values, LETTER_TRANSLATION_TABLE).tobytes() + bytes(3)
    byte_windows = np.ndarray(len(data.values), "<u4", letters, strides=(1,))
    buckets = np.empty((len(byte_windows), len(NGRAM_BYTES)), np.intp)
    for column, size in enumerate(NGRAM_BYTES):
        multiplier = np.uint32(pow(0x9E3779B1, size, 2**32))
        buckets[:, column] = (
            byte_windows & np.uint32(256**size - 1)
        ) * multiplier >> (32 - BUCKET_BITS)
    return RaggedArray(buckets.ravel(), data.offsets * len(NGRAM_BYTES))


def _count_ngrams(_: int, texts: pa.Array) -> np.ndarray:
    return np.bincount(_hash_ngrams(texts).values, minlength=2**BUCKET_BITS)


def _sum_by_language(
    sample: DataFrame,
    shape: tuple[int, int],
    count_fn: Callable[[int, pa.Array], np.ndarray],
) -> np.ndarray:
    """Apply `count_fn` to each language's texts and sum the resulting vectors by language index."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in batch["number"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["number"], lang_idx))
                counts = sum(
                    count_fn(lang_idx, texts[chunk]) for chunk in text_slices(texts)
                )
                nonzero_idx = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": lang_idx * shape[1] + nonzero_idx,
                        "n": counts[nonzero_idx],
                    }
                )

    cells = (
        sample.mapInArrow(count_batches, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    sums = np.zeros(math.prod(shape))
    sums[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return sums.reshape(shape)


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))).cast(
        "map<string, long>"
    )[key]
