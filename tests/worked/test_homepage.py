"""Test homepage jobs on four articles, with all access events on Mondays at midnight."""

from math import hypot, log, sqrt

import pytest

from carrel.plans import homepage, ingest, recommendation
from tests.support import at, write_library
from tests.worked import parametrize_cases, assert_rows_equal, make_records

# Inverse document frequency (IDF) of terms that appear in one and two of the four articles, respectively.
IN_ONE, IN_TWO = log(5 / 2), log(5 / 3)
OWL_WEIGHT_IN_FIRST_ARTICLE = 6 * IN_TWO / hypot(6 * IN_TWO, IN_ONE, IN_ONE)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_library(
        tmp_path_factory.mktemp("homepage"),
        patrons=make_records("user_id college", (1, "law"), (2, "art")),
        articles=make_records(
            "article_id column_name title content",
            (1, "news", "Owl owl", "图书馆 x"),
            (2, "news", "Owl cat"),
            (3, " Events", None, "cat"),
            (4,),
        ),
        access_log=make_records(
            "record_id user_id article_id action ts",
            *[(1, 1, 1, "click", at("2025-05-26"))] * 2,
            (2, None, 1, "view", at("2025-05-19")),
            (3, 2, 3, "View ", at("2025-05-26")),
            (4, 2, 2, "view", at("2025-05-05")),
            (5, 1, 9, "view", at("2025-05-26")),
            (6, 1, 2, "ping", at("2025-05-26")),
        ),
    )


@parametrize_cases(
    (
        homepage.article_keywords,
        "true",
        [
            (1, 1, "owl", 6, 2, 6 * IN_TWO),
            (1, 2, "书馆", 1, 1, IN_ONE),
            (1, 3, "图书", 1, 1, IN_ONE),
            (2, 1, "cat", 3, 2, 3 * IN_TWO),
            (2, 2, "owl", 3, 2, 3 * IN_TWO),
            (3, 1, "cat", 1, 2, IN_TWO),
        ],
    ),
    (
        homepage.article_popularity,
        "true",
        [
            (1, "news", 1.25, 1, 1, 1, 1),
            (2, "news", 1 / 16, 0.05, 0, 0, None),
            (3, "events", 0.5, 1, 1, 0, None),
        ],
    ),
    (
        homepage.column_article_traffic,
        "level IN ('column', 'site')",
        [
            ("column", "events", None, None, 1, 0, 0, 1),
            ("column", "news", None, None, 3, 1, 1, 2),
            ("column", "unknown", None, None, 1, 0, 0, 1),
            ("site", None, None, None, 5, 1, 1, 2),
        ],
    ),
    (
        homepage.hot_keywords,
        "true",
        [
            ("2025-05-05", 1, "cat", 1, 1, IN_ONE),
            ("2025-05-05", 2, "owl", 1, 1, IN_TWO),
            ("2025-05-19", 1, "owl", 1, 1, IN_TWO),
            ("2025-05-26", 1, "owl", 1, 1, IN_TWO),
        ],
    ),
    (
        homepage.personal_homepage,
        "true",
        [(1, 1, 1, "news", 2, 1), (1, 2, 1, "events", 3, 1), (2, 1, 1, "news", 1, 2)],
    ),
    (
        homepage.reader_interest_points,
        "true",
        [
            ("college", "art", "events", 1, 1, 0.5, 1.5, 1),
            ("college", "art", "news", 1, 1, 0.5, 0.75, 2),
            ("college", "law", "news", 1, 1, 1, 1.5, 1),
            ("identity", "unknown", "events", 1, 1, 1 / 3, 1, 2),
            ("identity", "unknown", "news", 2, 2, 2 / 3, 1, 1),
        ],
    ),
    (
        homepage.user_column_interests,
        "true",
        [(1, "news", 1, 1, 1.5), (2, "events", 1, 0.5, 1.5), (2, "news", 1, 0.5, 0.75)],
    ),
    (
        homepage.reader_keyword_interests,
        "true",
        [
            ("college", "art", "cat", 1, 0.5, 1.5, log(1.5), 1),
            ("college", "law", "owl", 1, 1, 1.5, log(1.5), 1),
        ],
    ),
    (
        recommendation.content_article_recommendations,
        "true",
        [
            (1, 1, 2, OWL_WEIGHT_IN_FIRST_ARTICLE / sqrt(2)),
            (2, 1, 1, OWL_WEIGHT_IN_FIRST_ARTICLE / sqrt(2) / sqrt(2 + sqrt(2))),
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, job, where, expected):
    assert_rows_equal(job(spark, data_dir).filter(where), expected)


def test_detects_reposts_at_80_percent_similarity_except_two_term_articles(
    spark, library
):
    texts = [
        "aa bb cc dd ee ff",
        "AA bb cc dd ee ff gg",
        "aa bb cc dd ee ff gg hh ii",
        "aa bb",
        "aa bb",
    ]
    result_df = homepage.reposted_articles(
        spark, library(articles=make_records("article_id content", *enumerate(texts)))
    )
    assert_rows_equal(
        result_df,
        [
            (0, 0, 2, False),
            (1, 0, 2, True),
            *[(article, article, 1, False) for article in (2, 3, 4)],
        ],
    )


def test_extracts_visits_only_from_successful_article_requests(spark, library):
    requests = [
        "7 GET /read?a=1&id=05&id=6 304",
        "- GET /article/9?x 200 A",
        "7 GET /article/5 404",
        "7 GET /read 200",
    ]
    lines = make_records(
        "line_id line",
        *enumerate(f"2025-03-04T10:11:12 192.0.2.7 {request}" for request in requests),
    )
    data_dir = library(
        server_lines=lines * 2,
        articles=make_records("article_id column_name title", (5, " News", "T")),
    )
    visits_df = ingest.homepage_visit_extraction(spark, data_dir).drop("ts")
    assert_rows_equal(visits_df, [(0, 7, 5, "news", "T"), (1, None, 9, None, None)])
