"""Tests comparing the vectorized text helpers with pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carrel.llm.texts import (
    distinct,
    hash_shingles,
    split_words,
    text_slices,
    to_utf8_bytes,
)
from tests.llm.support import words_of

TEXTS = st.lists(
    st.lists(
        st.sampled_from([*"aA \n\t\0éÉ\xa0", "longer-than-eight"]), max_size=25
    ).map("".join)
)


def assert_hashes_match_values(hashes: list[int], values: list) -> None:
    assert (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    word_hashes = split_words(to_utf8_bytes(pa.array(["skipped", *texts])[1:])).hashes
    expected_words = [words_of(text) for text in texts]
    assert word_hashes.lengths.tolist() == [len(doc) for doc in expected_words]
    assert_hashes_match_values(
        word_hashes.values.tolist(), [word for doc in expected_words for word in doc]
    )
    shingles = [
        [tuple(doc[i : i + 3]) for i in range(max(len(doc) - 2, bool(doc)))]
        for doc in expected_words
    ]
    assert_hashes_match_values(
        hash_shingles(word_hashes, 3).values.tolist(),
        [shingle for doc in shingles for shingle in doc],
    )
    assert distinct(hash_shingles(word_hashes, 3)).lengths.tolist() == [
        len(set(doc)) for doc in shingles
    ]


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_slices_cover_all_texts_and_respect_target_size(texts, target_bytes):
    batches = [
        texts[batch_slice]
        for batch_slice in text_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[:-1]).encode()) < target_bytes for batch in batches)


def test_long_word_hash_depends_on_every_byte_and_on_order():
    base = "abcdefghABCDEFGH12345678" * 3
    variants = [
        base,
        *(base[:i] + "_" + base[i + 1 :] for i in range(len(base))),
        base[8:] + base[:8],
    ]
    assert len(
        np.unique(split_words(to_utf8_bytes(pa.array(variants))).hashes.values)
    ) == len(variants)
