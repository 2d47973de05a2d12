"""Content-based recommendations for books, articles and courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    sqrt,
    transform,
    trim,
    upper,
    xxhash64,
)

from carrel.functions.numbers import comparable
from carrel.operators.joins import join_totals
from carrel.operators.keywords import keywords
from carrel.operators.matching import unit_length, vector_sums
from carrel.operators.ranking import top_k
from carrel.operators.tiled_matching import tiled_top_matches
from carrel.plans.recommendation.profiles import strengths
from carrel.plans.recommendation.shelves import Shelves
from carrel.session import materialize
from carrel.sources import Library
from carrel.sources.records import valid_visits


def content_book_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each user's top `k` unread books by category, language and subject similarity to their loan history."""
    library = Library(spark, data_dir)
    return Shelves(strengths(library.loans), library.loans, library.books).best_matches(
        k
    )


def content_article_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 5, keywords_per_article: int = 10
) -> DataFrame:
    """Return each user's top `k` unread articles by keyword cosine similarity to the articles they have read."""
    library = Library(spark, data_dir)
    term_hash = xxhash64("term").alias("term")
    keyword_weights = keywords(
        library.articles, "article_id", keywords_per_article
    ).select("article_id", term_hash, "score")
    article_vectors = materialize(unit_length(materialize(keyword_weights)))
    seen_articles = materialize(
        valid_visits(library.raw("access_log"))
        .select("user_id", "article_id")
        .dropna()
        .distinct()
    )
    profiles = vector_sums(seen_articles, article_vectors, keywords_per_article)
    matches = tiled_top_matches(
        unit_length(profiles, partitioned=True),
        article_vectors,
        k,
        excluded=seen_articles,
    )
    return matches.drop("shared").toDF("user_id", "rank", "article_id", "score")


def course_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return each user's top `k` courses by reading list overlap with their loan history, penalising long lists."""
    library = Library(spark, data_dir)
    course_codes = array_distinct(
        transform("course_codes", lambda code: upper(trim(code)))
    )
    reading_lists = library.books.select(
        "book_id", explode(course_codes).alias("course_code")
    ).filter(col("course_code") != "")
    list_sizes = reading_lists.groupBy("course_code").agg(count("*").alias("list_size"))
    course_scores = (
        strengths(library.loans)
        .join(join_totals(reading_lists, list_sizes, "course_code"), "book_id")
        .groupBy("user_id", "course_code", "list_size")
        .agg(
            count("*").alias("matched_books"),
            (F.sum("strength") / sqrt("list_size")).alias("score"),
        )
    )
    ranked = top_k(
        course_scores, ["user_id"], [comparable("score").desc(), "course_code"], k
    )
    return ranked.select(
        "user_id", "rank", "course_code", "matched_books", "list_size", "score"
    )
