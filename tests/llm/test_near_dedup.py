"""Tests comparing SuperMinHash with its definition, and near-duplicate groups with an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from carrel.llm import near_dedup
from carrel.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from carrel.llm.superminhash import bands_needed, intersection_sizes, compute_signatures
from carrel.llm.texts import RaggedArray, mix64, lengths_to_offsets, salts
from tests.llm.support import make_dataframe, sorted_rows, words, words_of
from tests.support import reference_components


def to_ragged(sets: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(elements) for elements in sets])
    )


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(original)), num_edits),
            words(rng, num_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def reference_near_dedup(records: list[tuple], shingle_size: int) -> list[tuple]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in records}
    shingle_sets = {
        key: {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for key, w in words_by_doc.items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    components = reference_components(edges)
    return [
        (key, len(shingles), components.get(key, key), components.get(key, key) == key)
        for key, shingles in shingle_sets.items()
    ]


def test_early_termination_matches_full_shuffle_signature():
    size, rng = 24, np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=count, dtype=np.uint64)
        for count in (1, 0, 2, 7, 40, 300)
    ]
    for elements, signature in zip(
        sets, compute_signatures(to_ragged(sets), size).tolist(), strict=True
    ):
        expected = [2**64 - 1] * size
        for element in elements:
            order = list(range(size))
            for rank, hash_value in enumerate(mix64(element + salts(size)).tolist()):
                swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                expected[order[rank]] = min(
                    expected[order[rank]], rank << 32 | hash_value % 2**32
                )
        assert signature == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2000, 50), dtype=np.uint64)
    left, right = (
        compute_signatures(to_ragged(list(side)), 128)
        for side in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.003)
        and estimates.var() < 0.7 * 0.8 * 0.2 / 128
    )
    assert (1 - 0.8**5) ** bands_needed(0.8, 5, 1e-6) <= 1e-6


def test_intersection_sizes_are_exact_across_chunks():
    rng = np.random.default_rng(2)
    sets = [
        rng.choice(9000, count, replace=False).astype(np.uint64)
        for count in (4000, 1, 3000, 700, 5000)
    ]
    actual = intersection_sizes(sets, 3)
    assert all(
        actual[i, j] == len(np.intersect1d(sets[i], sets[j]))
        for i in range(3)
        for j in range(5)
        if i != j
    )


def test_groups_match_reference_when_buckets_span_many_tiles(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(near_dedup, "HAND_LOAD", 6000)
    rng = Random(0)
    base = words(rng, 90)
    passage = words(rng, 60)
    chain = [words(rng, 60)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randrange(1, 4)) for _ in range(120)]
    shared_prefix_texts = [
        passage + words(rng, rng.randrange(4, 25)) for _ in range(80)
    ]
    borderline = [base[:11], base[:13], base[20:30], base[20:32]]
    texts = [
        " ".join(text)
        for text in (
            *chain,
            *variants,
            *shared_prefix_texts,
            *borderline,
            *[words(rng, 30)] * 60,
        )
    ]
    texts += [None, "", " \n", "Two words", "two\tWORDS ", "É", "é", "two"]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert sorted_rows(
        near_duplicate_groups(make_dataframe(spark, records), shingle_words=4)
    ) == sorted_rows(reference_near_dedup(records, 4))


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rng = Random(1)
    long_text = words(rng, 200_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 2000),
        long_text[:150_000] + words(rng, 50_000),
    ]
    records = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    records += [
        (7, "a b"),
        (7, "a b"),
        (8, "a b"),
        (8, "a b"),
        (None, "a b"),
        (7, None),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(make_dataframe(spark, records)).select(
        "doc_id", "kept"
    )
    assert sorted_rows(deduped_df) == [
        (doc_id, "extra") for doc_id in (0, 2, 7, 7, 7, None)
    ]


def test_handles_empty_input(spark):
    groups_df = near_duplicate_groups(make_dataframe(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.collect() == []
    )


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Reduce the tile size and record the number of text-to-tile assignments in each step."""
    monkeypatch.setattr(near_dedup, "HAND_LOAD", 2**15)
    assign_tiles, counts = near_dedup._deal_tiles, []

    def spy_assign_tiles(members_df):
        counts.append(assign_tiles(members_df).count())
        return assign_tiles(members_df)

    monkeypatch.setattr(near_dedup, "_deal_tiles", spy_assign_tiles)
    return counts


def test_work_stays_linear_for_many_duplicates_and_a_common_passage(spark, seats):
    rng = Random(2)
    base, passage = words(rng, 100), words(rng, 70)
    texts = [
        *[base] * 1500,
        apply_random_edits(rng, base, 4),
        *(passage + words(rng, 22) for _ in range(3000)),
    ]
    groups_df = near_duplicate_groups(
        make_dataframe(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert groups_df.filter("kept").count() == 3002
    assert sum(seats) < 1.5 * len(texts)


def test_work_stays_linear_for_templated_pages_just_below_threshold(spark, seats):
    rng = Random(3)
    template = words(rng, 84)
    # Most pairs share 80 of 106 shingles. Only the first two pages reach the Jaccard threshold, with 80 of 100.
    texts = [template + words(rng, count) for count in (8, 12, *[13] * 3000)]
    groups_df = near_duplicate_groups(
        make_dataframe(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert sorted_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(1, 0)]
    assert sum(seats) < 5 * len(texts)
