"""Time-aware book recommendations, with recency decay and a seasonal boost for the upcoming semester."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import clipped_ratio, comparable, share_of_group
from carrel.functions.times import is_before, is_autumn
from carrel.operators.matching import LEVEL_DECIMALS
from carrel.operators.ordered import with_previous, with_rank
from carrel.operators.ranking import top_k_unseen, top_k
from carrel.plans.dates import AS_OF, next_semester_start
from carrel.session import materialize
from carrel.sources import Library
from carrel.sources.records import loan_recency_weight


def semester_adjusted_recommendations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, k: int = 10
) -> DataFrame:
    """Return each user's top `k` unread books by recent category interest, seasonal boost and recent popularity.

    A category's `boost` is its borrowing lift in semesters of the same season as the one after `as_of`. Book order
    within a category is the same for all users, so each user needs only the top of one shared ranking per category.
    """
    loans = (
        Library(spark, data_dir)
        .catalogued_loans.filter(is_before("borrowed_at", as_of))
        .fillna(UNKNOWN, "doc_type")
    )
    in_season = is_autumn("borrowed_at") == is_autumn(lit(next_semester_start(as_of)))
    interactions = materialize(
        loans.groupBy("user_id", "doc_type", "book_id").agg(
            F.sum(loan_recency_weight(as_of)).alias("weight"),
            count("*").alias("loans"),
            count_if(in_season).alias("seasonal"),
        )
    )
    rankings = _rank_books_by_category(interactions)
    interests = materialize(_category_interests(interactions))
    seen_books = interactions.select("user_id", "book_id")
    candidates = materialize(
        top_k_unseen(interests, rankings, seen_books, ["doc_type"], k, "depth")
    )
    cutoff_ties = _lists_with_cutoff_ties(candidates, rankings, k)
    remaining_books = (
        interests.join(cutoff_ties, ["user_id", "doc_type"])
        .join(rankings, "doc_type")
        .filter(col("place") > col("last"))
    )
    extra_candidates = remaining_books.drop("last").join(
        seen_books, seen_books.columns, "left_anti"
    )
    recommendations = _top_k_candidates(
        candidates.drop("depth").unionByName(extra_candidates), k
    )
    return recommendations.select(
        "user_id", "rank", "book_id", "doc_type", "boost", "score"
    )


def _category_interests(interactions: DataFrame) -> DataFrame:
    """Return the seasonal `boost` and the book popularity multiplier (`factor`) per user and category."""
    category_counts = interactions.groupBy("doc_type").agg(
        F.sum("seasonal").alias("seasonal"), F.sum("loans").alias("loans")
    )
    boost = clipped_ratio(share_of_group("seasonal"), share_of_group("loans"))
    boosts = category_counts.select("doc_type", boost.alias("boost"))
    weights = (
        interactions.dropna(subset="user_id")
        .groupBy("user_id", "doc_type")
        .agg(F.sum("weight").alias("weight"))
    )
    factor = share_of_group("weight", "user_id") * col("boost")
    return weights.join(boosts, "doc_type").select(
        "user_id", "doc_type", "boost", factor.alias("factor")
    )


def _rank_books_by_category(interactions: DataFrame) -> DataFrame:
    popularity = interactions.groupBy("doc_type", "book_id").agg(
        F.sum("weight").alias("popularity")
    )
    rounded_popularity = popularity.withColumn(
        "level", comparable("popularity", LEVEL_DECIMALS)
    )
    return materialize(
        with_rank(
            rounded_popularity, ["doc_type"], [-col("level"), col("book_id")], "place"
        )
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    scored = candidates.withColumn("score", col("factor") * col("popularity")).filter(
        col("score") > 0
    )
    return top_k(scored, ["user_id"], [comparable("score").desc(), "book_id"], k)


def _lists_with_cutoff_ties(
    candidates: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Find the rare rankings where a less popular book past the `last` candidate still rounds to the k-th score."""
    popularity_levels = with_previous(
        rankings.select("doc_type", "level").distinct(), ["doc_type"], ["level"]
    )
    cutoff_scores = (
        _top_k_candidates(candidates, k)
        .filter(col("rank") == k)
        .select("user_id", "score")
    )
    last_candidates = (
        candidates.filter(col("depth") == k)
        .join(popularity_levels, ["doc_type", "level"])
        .join(cutoff_scores, "user_id")
    )
    cutoff_ties = last_candidates.filter(
        comparable(col("factor") * col("previous.level")) >= comparable("score")
    )
    return materialize(
        cutoff_ties.select("user_id", "doc_type", col("place").alias("last"))
    )
