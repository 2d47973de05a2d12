"""Loan time distributions and per-user borrowing preferences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, row_number

from carrel.functions.labels import UNKNOWN, unpivot
from carrel.functions.numbers import entropy, share_of_group
from carrel.functions.times import calendar_buckets
from carrel.operators.categories import MAX_CATEGORIES, categories_of, vector_over
from carrel.sources import Library


def loan_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and distinct borrowers by hour, weekday, month and semester."""
    buckets = calendar_buckets("borrowed_at", "hour", "weekday", "month", "semester")
    return (
        Library(spark, data_dir)
        .loans.select("user_id", unpivot(buckets, "grain", "bucket"))
        .groupBy("grain", "bucket")
        .agg(
            count("*").alias("loan_count"), count_distinct("user_id").alias("borrowers")
        )
        .withColumn("share", share_of_group("loan_count", "grain"))
    )


def book_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's book categories and languages by loan count."""
    facets = unpivot(
        {name: col(name) for name in ("doc_type", "language")}, "facet", "label"
    )
    rank_window = Window.partitionBy("user_id", "facet").orderBy(
        desc("loan_count"), "label"
    )
    return (
        Library(spark, data_dir)
        .catalogued_loans.select("user_id", "book_id", facets)
        .filter(col("user_id").isNotNull() & col("label").isNotNull())
        .groupBy("user_id", "facet", "label")
        .agg(count("*").alias("loan_count"), count_distinct("book_id").alias("titles"))
        .withColumns(
            {
                "share": share_of_group("loan_count", "user_id", "facet"),
                "rank": row_number().over(rank_window),
            }
        )
    )


def borrowing_category_mix(
    spark: SparkSession, data_dir: str, *, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Compute each user's loan distribution over the catalogue's sorted categories, and its entropy."""
    library = Library(spark, data_dir)
    books = library.books.fillna(UNKNOWN, "doc_type")
    return category_shares(
        library.loans.join(books, "book_id"),
        categories_of(books, "doc_type", max_categories),
    )


def category_shares(loans: DataFrame, categories: list[str]) -> DataFrame:
    """Compute the share of each user's total `loans` (user_id, doc_type) that falls in each of `categories`."""
    counts = (
        loans.filter(col("user_id").isNotNull()).groupBy("user_id", "doc_type").count()
    )
    return (
        counts.withColumn("share", share_of_group("count", "user_id"))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("loan_count"),
            vector_over(lit(categories), "doc_type", "share").alias("shares"),
            count("*").cast("int").alias("categories"),
            entropy("share").alias("entropy"),
        )
    )
