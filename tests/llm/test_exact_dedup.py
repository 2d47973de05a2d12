"""Tests comparing radix deduplication with a reference that groups by the full text."""

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from carrel.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import ascii_lower, make_dataframe, sorted_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[ascii_lower(text)].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for ids in groups.values()
    ]
    return [
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids, 1)
    ]


def test_matches_reference_for_varying_prefix_lengths_and_edge_cases(
    spark, either_join
):
    rng, base = Random(0), "Aé" * 30
    variants = [
        base,
        base.lower(),
        base.upper(),
        *(base[:i] + "b" + base[i + 1 :] for i in range(0, 60, 4)),
    ]
    records = [
        (doc_id, rng.choice([*variants, base[:7], base + " "])) for doc_id in range(60)
    ]
    records += [
        (70, None),
        (71, ""),
        (72, " "),
        (73, "\0"),
        (None, base),
        (None, "x"),
        (None, "X"),
        (-5, "y"),
    ]
    records += [(80, "twice"), (80, "twice"), (80, "other"), (79, "TWICE")]
    marked_df = mark_exact_duplicates(
        make_dataframe(spark, records), first_digit=2, growth=4
    )
    assert sorted_rows(marked_df.select(*RESULT_COLUMNS)) == sorted_rows(
        reference_exact_dedup(records)
    )
    assert sorted_rows(marked_df.select("text", "group", "`a.b`")) == sorted_rows(
        [(t, "extra", "extra") for _, t in records]
    )


def test_compares_long_texts_up_to_the_last_byte(spark):
    long_text = "word " * 400_000
    records = [(1, long_text + "a"), (2, long_text + "b"), (3, long_text.upper() + "a")]
    marked_df = mark_exact_duplicates(make_dataframe(spark, records))
    assert sorted_rows(marked_df.select(*RESULT_COLUMNS)) == sorted_rows(
        reference_exact_dedup(records)
    )


def test_handles_skewed_duplicate_group(spark):
    text = when(col("id") % 3 == 0, "the same " * 20).otherwise(
        col("id").cast("string")
    )
    marked_df = mark_exact_duplicates(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    counts_df = marked_df.groupBy("group_size", "kept").agg(
        count("*"), F.max("keep_id")
    )
    assert sorted_rows(counts_df) == [
        (1, True, 20_000, 29_999),
        (10_000, False, 9_999, 29_997),
        (10_000, True, 1, 29_997),
    ]


def test_handles_empty_input(spark):
    assert (
        mark_exact_duplicates(make_dataframe(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
