"""Tests for the corpus jobs on the provided datasets, checked against reference SQL, labels and known contents."""

import html
import re
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from carrel.cli import main
from carrel.llm import definitions, jobs
from carrel.llm.style_tree import extract_main_text
from tests.llm.support import make_dataframe, sorted_rows, words_of
from tests.llm.test_packing import encode_texts
from tests.support import assert_same_table, table


@pytest.fixture(scope="module")
def documents(large) -> pd.DataFrame:
    return pd.read_parquet(f"{large}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS_SQL),
        (jobs.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact duplicates", "nearest embeddings", "near duplicates"],
)
def test_job_matches_reference_sql(spark, small, job, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{small}/{name}.parquet").create_view(name)
        assert_same_table(
            job(spark, small).toArrow(), conn.sql(statement).to_arrow_table()
        )


def test_source_mix_meets_each_target(spark, large, documents):
    report = table(jobs.source_mix(spark, large)).assign(source=documents["source"])
    assert list(report["size"]) == [len(words_of(text)) for text in documents["text"]]
    sources = report.groupby(["source", "source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert (sources["size"] == sources["source_size"]).all() and (
        sources["taken"] == sources["target"].round()
    ).all()
    weights = np.resize([1, 2, 3], len(sources))
    assert sources["target"].to_numpy() == pytest.approx(
        weights / weights.sum() * report["size"].sum()
    )
    assert (report["taken"] <= 3 * report["size"]).all()


def test_source_mix_reports_every_row_with_duplicate_or_null_id(spark, tmp_path):
    records = [(1, "a b c", "web")] * 4 + [
        (1, "a", "web"),
        (None, "a b", "web"),
        (2, None, None),
    ]
    make_dataframe(
        spark, records, "doc_id long, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.source_mix(spark, str(tmp_path)).select("doc_id", "taken")
    assert sorted_rows(report_df) == sorted_rows(
        [(doc_id, len(words_of(text))) for doc_id, text, _ in records]
    )


def test_identifies_languages_of_held_out_documents(spark, large, documents):
    result = table(jobs.document_languages(spark, large))
    assert list(result["held_out"]) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents["doc_id"]
    ]
    assert (result["lang_pred"] == documents["lang"])[result["held_out"]].mean() > 0.98
    assert result["score"].between(0, 1).all() and result["ambiguous"].mean() < 0.01


def test_removes_duplicate_passages_and_preserves_other_documents(
    spark, large, documents
):
    first_doc_by_hash = {}
    has_ngram_chain = []
    has_copied_passage = []
    has_repeat = []
    for doc_index, text in enumerate(map(words_of, documents["text"])):
        ngrams = [hash(tuple(text[i : i + 20])) for i in range(len(text) - 19)]
        in_earlier_doc = bytes(
            first_doc_by_hash.setdefault(ngram, doc_index) != doc_index
            for ngram in ngrams
        )
        has_ngram_chain.append(b"\1" * 32 in in_earlier_doc)
        passages = [hash(tuple(text[i : i + 50])) for i in range(len(text) - 49)]
        has_copied_passage.append(
            sum(
                first_doc_by_hash.setdefault(passage, doc_index) != doc_index
                for passage in passages
            )
            > 0
        )
        has_repeat.append(any(in_earlier_doc) or len(set(ngrams)) < len(ngrams))
    result = table(jobs.texts_without_repeats(spark, large))
    assert (result["removed_words"] > 0)[has_copied_passage].all()
    # A chain of repeated n-grams may not appear in full in any single earlier document.
    assert (result["removed_words"] > 0)[has_ngram_chain].mean() > 0.99
    assert (result["text"] == documents["text"])[~np.array(has_repeat)].all()


def test_extracts_article_text_from_pages(spark, large):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = (
        pd.read_parquet(f"{large}/pages.parquet")
        .sort_values("page_id")["html"]
        .map(extract_article)
    )
    result = table(jobs.page_texts(spark, large))
    assert list(result["text"]) == list(expected) and list(result["n_chars"]) == list(
        expected.map(len)
    )
    tree_only_df = extract_main_text(
        jobs.read_table(spark, large, "pages"), use_markup=False
    )
    assert (table(tree_only_df)["text"] == list(expected)).mean() > 0.99


def test_detects_license_notices(spark, large, documents):
    result = table(
        jobs.document_licenses(spark, large).selectExpr(
            "doc_id", "size(licenses) > 0 AS has_licence"
        )
    )
    assert list(result["has_licence"]) == list(
        documents["text"].str.contains("License|All rights reserved")
    )


def test_piece_checksums_match_token_ids(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    pieces = table(jobs.packed_pieces(spark, small))
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(docs["doc_id"], encode_texts(docs["text"]), strict=True)
    }
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        crc32(ids_by_doc[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces.itertuples()
    )


@pytest.mark.parametrize("name", jobs.JOBS)
def test_cli_runs_every_job_on_empty_tables(spark, small, tmp_path, name):
    for source in ("conversations", "documents", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small}/{source}.parquet").empty_table(),
            tmp_path / f"{source}.parquet",
        )
    main([name, "--data", str(tmp_path), "--out", str(tmp_path / "out")], jobs.JOBS)
    assert spark.read.parquet(str(tmp_path / "out" / name)).isEmpty()
