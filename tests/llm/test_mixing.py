"""Tests for source mixing: capped targets, tree-based shard assignment and sampling."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length

from carrel.llm.jobs import default_mix_targets
from carrel.llm.mixing import Mixer, capped_targets, permute, get_shard_block_range
from tests.llm.support import make_dataframe, sorted_rows, words_of

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = Random(0)
    sources = rng.choices(["hot", "Z", "é", None], [20, 5, 5, 1], k=1500)
    base_records = [
        (doc_id, source, "w\t" * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_records,
        (-1, "wordless", None),
        (-2, "wordless", " \n"),
        (-3, "hot", "w " * 20_000),
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 1, "d": 1}
    assert capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }
    assert capped_targets(sizes, weights, 5000, 2) == {
        "a": 20,
        "b": 200,
        "c": 1780,
        "d": 0,
        "e": 0,
    }


def test_assigns_each_block_once_across_balanced_shards():
    quotas = np.array([5000, 0, 1, 733, 2500])
    offsets, counts = np.array(
        [get_shard_block_range(quotas, shard, 37, seed=1) for shard in range(37)]
    ).transpose(1, 0, 2)
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert np.ptp(counts.sum(axis=1)) == 1


def test_shard_block_counts_match_hypergeometric_mean_and_variance():
    counts = np.array(
        [
            get_shard_block_range(np.array([300, 700]), 3, 5, seed)[1][0]
            for seed in range(2000)
        ]
    )
    assert (counts.mean(), counts.var()) == pytest.approx(
        (60, 200 * 0.3 * 0.7 * 800 / 999), rel=0.08
    )


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 64 or permuted != sorted(permuted)
    )


def test_meets_targets_and_mixes_sources_in_each_shard_regardless_of_partitioning(
    spark, records, either_join
):
    def sample_mix(docs_df):
        mixer = Mixer(docs_df)
        assert list(mixer.source_sizes) == ["Z", "hot", "wordless", "é", None]
        targets = default_mix_targets(mixer.source_sizes)
        mixed_df = mixer.draw(targets, block_size=50, shard_blocks=200)
        return (
            targets,
            mixed_df.select(
                "source", "doc_id", "epoch", "shard", "taken", "size"
            ).collect(),
        )

    targets, rows = sample_mix(make_dataframe(spark, records, DOCUMENTS_SCHEMA))
    assert sample_mix(
        make_dataframe(spark, records[::-1], DOCUMENTS_SCHEMA).repartition(3)
    ) == (targets, rows)
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
        words_by_doc[row.doc_id] += row.taken
    assert words_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    sizes = {doc_id: len(words_of(text)) for doc_id, _, text in records}
    for source in ("Z", "hot", "é", None):
        epochs = [
            words_by_doc[doc_id] / sizes[doc_id]
            for doc_id, doc_source, _ in records
            if doc_source == source and sizes[doc_id]
        ]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(count % 1 > 0 for count in epochs) <= 1
        )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and {
        row.size for row in rows
    } == {"extra"}
    shards = {row.shard for row in rows}
    assert len(shards) > 3 and len(
        {(row.shard, row.source) for row in rows}
    ) == 4 * len(shards)


def test_samples_whole_documents_with_duplicate_and_null_ids(spark):
    records = (
        [(1, "a", "x y z")] * 2
        + [(None, "a", "x y")]
        + [(2, "b", "x y z w"), (3, "c", "x y z w")]
    )
    mixed_df = Mixer(make_dataframe(spark, records, DOCUMENTS_SCHEMA)).draw(
        {"a": 16, "b": 1, "c": 2}, whole_documents=True
    )
    assert (
        sorted_rows(mixed_df.select("doc_id", "taken"))
        == [(1, 3)] * 4 + [(3, 4)] + [(None, 2)] * 2
    )


def test_handles_empty_input(spark):
    mixer = Mixer(make_dataframe(spark, [], DOCUMENTS_SCHEMA), length("text"))
    assert (
        mixer.source_sizes == {}
        and mixer.draw({}).select("doc_id", "shard", "epoch", "taken").collect() == []
    )
