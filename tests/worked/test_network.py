"""Test network jobs on a co-author triangle with a fourth scholar attached, a solo author and a scholar with no papers."""

from functools import partial, update_wrapper
from math import log, sqrt

import pytest

from carrel.plans import network
from tests.support import write_library
from tests.worked import parametrize_cases, assert_rows_equal, make_records

# Base score per node in one PageRank iteration: teleportation plus rank redistributed from dangling nodes (two of six).
BASE_PAGERANK = 0.15 / 6 + 0.85 * 2 / 36


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_library(
        tmp_path_factory.mktemp("network"),
        scholars=make_records(
            "scholar_id dept inst",
            (1, "x", "u"),
            (2, "X", " u"),
            (3, None, "v"),
            (4, "y", "u"),
            (6,),
        ),
        authorships=make_records(
            "paper_id scholar_id field pub_year",
            *[("p", 1, "a", 2020), ("p", 2, "a", 2020), ("p", 3, "A", 2019)],
            *[("q", 1, "b"), ("q", 2, "b"), ("q", 2, "b"), ("q", None, "b")],
            *[("r", 3, "a", 2021), ("r", 4, "c"), ("s", 5, "a")],
        ),
    )


@parametrize_cases(
    (
        network.coauthor_network,
        "scholar_a <> 2",
        [
            (1, 2, 2, 1.5, 2019, 2019),
            (1, 3, 1, 0.5, 2019, 2019),
            (3, 4, 1, 1, 2021, 2021),
        ],
    ),
    (
        network.collaboration_components,
        "scholar_id > 3",
        [(4, 1, 4, True), (5, 5, 1, False), (6, 6, 1, False)],
    ),
    (
        network.scholar_triangles,
        "true",
        [(1, 2, 1, 1), (2, 2, 1, 1), (3, 3, 1, 1 / 3), (4, 1, 0, 0), (5, 0, 0, 0)],
    ),
    (
        update_wrapper(
            partial(network.scholar_influence, iterations=1), network.scholar_influence
        ),
        "scholar_id IN (1, 3, 4, 6)",
        [
            (1, 2, 3, BASE_PAGERANK + 0.85 / 6),
            (3, 3, 3, BASE_PAGERANK + 0.85 * 5 / 18),
            (4, 1, 1, BASE_PAGERANK + 0.85 / 18),
            (6, 0, 0, BASE_PAGERANK),
        ],
    ),
    (
        network.scholar_feature_propagation,
        "field = 'c' OR scholar_id = 5",
        [
            *[(scholar, "c", 0, 1 / sqrt(8 * 12)) for scholar in (1, 2)],
            (3, "c", 0, (1 / 4 + 1 / 2) / sqrt(8)),
            (4, "c", 1, 1 / 4 + 1 / 8),
            (5, "a", 1, 1),
        ],
    ),
    (
        network.field_similar_scholars,
        "true",
        [(1, 1, 2, 1, 2, True), (2, 1, 1, 1, 2, True)],
    ),
    (
        network.interdisciplinary_partners,
        "scholar_id = 4",
        [
            (4, partner, partner, "y", "x", 1 / log(3), 0, 1 / log(3))
            for partner in (1, 2)
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, job, where, expected):
    assert_rows_equal(job(spark, data_dir).filter(where), expected)
