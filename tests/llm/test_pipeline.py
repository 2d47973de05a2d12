"""Tests for the pipeline stages on a synthetic corpus with injected edge cases."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import make_dataframe, random_text, sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdefg", "zz": "tuvwxyz"}


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(records: list[tuple]) -> dict:
        make_dataframe(spark, records, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return {
            name: spark.read.parquet(str(tmp_path / "out" / name))
            for name, _ in corpus_pipeline.STAGES
        }

    return run_pipeline


def test_each_stage_processes_previous_stage_output(spark, run):
    rng = Random(0)
    clean_records = [
        (i, random_text(rng, 100, ALPHABETS[lang]), lang, "ab"[i % 2], None)
        for i, lang in enumerate([*ALPHABETS] * 20)
    ]
    edge_cases = [
        (100, None, "aa", "a", 0),
        (101, "1 2 3", None, "a", 5),
        (102, clean_records[0][1].upper(), None, "a", 0),
        (103, clean_records[1][1] + " tuv", "zz", "b", 0),
        (104, random_text(rng, 100, ALPHABETS["aa"]), None, None, 0),
        clean_records[2],
    ]
    outputs = run(clean_records + edge_cases)
    ids = {
        name: Counter(row.doc_id for row in output_df.collect())
        for name, output_df in outputs.items()
    }
    assert ids["language_id"] == Counter([*range(40), 2, 102, 103, 104])
    assert ids["exact_dedup"] == Counter([*range(1, 40), 102, 103, 104])
    assert ids["near_dedup"] == Counter([*range(1, 40), 102, 104])
    # The null source is capped at three epochs, and the remaining 3800 words are split 1:2.
    assert sorted_rows(outputs["mixing"].groupBy("source").count()) == [
        ("a", 13),
        ("b", 25),
        (None, 3),
    ]
    assert (
        ids["mixing"].keys() <= ids["near_dedup"].keys()
        and ids["packing"] == ids["mixing"]
    )
    input_df = make_dataframe(spark, clean_records + edge_cases, DOCUMENTS_SCHEMA)
    for output_df in list(outputs.values())[:-1]:
        assert output_df.dtypes == input_df.dtypes and set(output_df.collect()) <= set(
            input_df.collect()
        )


def test_handles_empty_input(run):
    assert all(output_df.isEmpty() for output_df in run([]).values())


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_dataframe(
        spark,
        [(None, "word " * 300_000, None, None, None), (2, "...", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_clear_languages(spark, docs_df, "").collect()
    ] == [None]
