"""Keyword extraction, topic modelling and near-duplicate detection for homepage articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from carrel.functions.numbers import comparable
from carrel.functions.text import shingles, terms
from carrel.functions.times import week_start
from carrel.learning.topics import theme_sizes, with_themes
from carrel.operators.joins import join_totals
from carrel.operators.keywords import (
    document_frequencies,
    keywords,
    rarity,
    title_terms,
)
from carrel.operators.near_duplicates import find_similar_groups
from carrel.operators.ranking import top_k
from carrel.session import materialize_with_stats, repartition_by_hash
from carrel.sources import Library, Output


def article_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return each article's top `k` keywords by TF-IDF over its full title and content."""
    return keywords(Library(spark, data_dir).articles, "article_id", k)


def article_themes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    themes: int = 12,
    seed: int = 0
) -> DataFrame:
    """Write each article's topic distribution to `article_themes`, and each topic's terms and size to `themes`."""
    article_topics = with_themes(
        Library(spark, data_dir).articles, "article_id", themes, seed
    )
    output = Output(spark, out_dir)
    output.replace("themes", theme_sizes(article_topics))
    return output.replace("article_themes", article_topics)


def hot_keywords(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return each week's top `k` title terms by visits, weighted by inverse document frequency across titles."""
    library = Library(spark, data_dir)
    article_terms = title_terms(library.articles, "article_id")
    weekly_scores = (
        library.visits.groupBy("article_id", week_start("ts").alias("week_start"))
        .count()
        .join(article_terms, "article_id")
        .groupBy("week_start", "term")
        .agg(F.sum("count").alias("visits"), count("*").alias("article_count"))
        .join(document_frequencies(article_terms), "term")
        .withColumn("score", col("visits") * rarity(library.articles))
    )
    ranked = top_k(
        weekly_scores, ["week_start"], [comparable("score").desc(), "term"], k
    )
    return ranked.select(
        "week_start", "rank", "term", "visits", "article_count", "score"
    )


def reposted_articles(
    spark: SparkSession, data_dir: str, *, similarity: float = 0.8
) -> DataFrame:
    """Group articles into stories by the Jaccard `similarity` of 3-term content shingles, with no false negatives."""
    tokenised = repartition_by_hash(
        Library(spark, data_dir).articles, "article_id"
    ).withColumn("terms", terms("content"))
    articles = materialize_with_stats(
        tokenised.select("article_id", shingles("terms", 3).alias("shingles"))
    )
    duplicate_groups = find_similar_groups(articles.dropna(), similarity).toDF(
        "article_id", "story_id"
    )
    stories = articles.join(duplicate_groups, "article_id", "left").withColumn(
        "story_id", coalesce("story_id", "article_id")
    )
    story_sizes = stories.groupBy("story_id").agg(count("*").alias("story_size"))
    is_repost = (col("article_id") != col("story_id")).alias("is_repost")
    return join_totals(stories, story_sizes, "story_id").select(
        "article_id", "story_id", "story_size", is_repost
    )
