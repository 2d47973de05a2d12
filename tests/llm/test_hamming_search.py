"""Tests comparing multi-index hashing with brute-force Hamming search."""

from random import Random

import numpy as np
import pytest

from carrel.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.support import make_dataframe, sorted_rows


def brute_force_search(
    queries: list[tuple], corpus: list[tuple], k: int
) -> list[tuple]:
    def get_valid_records(records: list[tuple]) -> set[tuple]:
        return {(key, code) for key, code in records if key is not None and code}

    results = []
    for query_id, query_code in get_valid_records(queries):
        candidates = [
            (vec_id, code)
            for vec_id, code in get_valid_records(corpus)
            if len(code) == len(query_code)
        ]
        ranked = sorted(
            ((int.from_bytes(code) ^ int.from_bytes(query_code)).bit_count(), vec_id)
            for vec_id, code in candidates
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search(
    spark, queries: list[tuple], corpus: list[tuple], k: int, **sizes
) -> list[tuple]:
    input_dfs = make_dataframe(
        spark, queries, "query_id long, code binary"
    ), make_dataframe(spark, corpus, "vec_id long, code binary")
    return sorted_rows(find_nearest_codes(*input_dfs, k, **sizes))


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 150, "block_rows": 20}])
def test_matches_brute_force_with_ties_skew_and_edge_cases(spark, sizes):
    rng = Random(0)
    codes = (
        [rng.randbytes(8) for _ in range(300)]
        + [bytes(8)] * 200
        + [rng.randbytes(1) for _ in range(60)]
    )
    codes += [rng.randbytes(33) for _ in range(3)] + [None, b""]
    corpus = [
        *enumerate(rng.sample(codes, len(codes))),
        (None, bytes(8)),
        (-1, b"\xff"),
        (-1, b"\xff"),
    ]
    queries = [
        *corpus[::9],
        *corpus[-3:],
        (-7, rng.randbytes(33)),
        (-8, rng.randbytes(5)),
        (-9, b"\xff" * 8),
    ]
    assert search(spark, queries, corpus, 7, **sizes) == sorted_rows(
        brute_force_search(queries, corpus, 7)
    )


def test_search_stops_at_radius_covering_nearest_neighbors(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(50_000, 8), dtype=np.uint8)
    codes[1], codes[2] = codes[0] ^ [1, 0, 0, 0, 0, 0, 0, 0], codes[0] ^ [
        1,
        0,
        1,
        0,
        1,
        0,
        1,
        0,
    ]
    original_probe = MultiIndex._probe
    candidate_counts = []

    def spy_probe(*args):
        for query, row in original_probe(*args):
            candidate_counts.append(len(row))
            yield query, row

    monkeypatch.setattr(MultiIndex, "_probe", spy_probe)
    distances, rows = MultiIndex(codes).search(codes[:1], 3)
    assert (distances.tolist(), rows.tolist()) == ([[0, 1, 4]], [[0, 1, 2]])
    assert sum(candidate_counts) < 100


def test_handles_empty_queries_or_corpus(spark):
    assert search(spark, [], [(1, b"a")], 3) == search(spark, [(1, b"a")], [], 3) == []


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0],),
        ([],),
        (None,),
    ]
    codes_df = spark.createDataFrame(vectors, "v array<float>").select(sign_code("v"))
    assert [code for (code,) in codes_df.collect()] == [
        bytes([0b10000110, 0b10000000]),
        b"",
        None,
    ]
