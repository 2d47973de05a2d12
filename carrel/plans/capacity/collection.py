"""Utilisation metrics for the book collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from carrel.functions.labels import UNKNOWN
from carrel.sources import Library
from carrel.sources.records import copy_count


def collection_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles, copies, loans, borrowers and never-borrowed titles by category and language."""
    library = Library(spark, data_dir)
    group_keys = ["doc_type", "language"]
    books = library.books.fillna(UNKNOWN, group_keys)
    holdings = books.groupBy(*group_keys).agg(
        count("*").alias("titles"), F.sum(copy_count()).alias("copies")
    )
    loan_stats = (
        library.loans.join(books, "book_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("loan_count"),
            count_distinct("user_id").alias("borrowers"),
            count_distinct("book_id").alias("borrowed"),
        )
    )
    never_borrowed = col("titles") - col("borrowed")
    metrics = {
        "never_borrowed": never_borrowed,
        "never_borrowed_share": never_borrowed / col("titles"),
        "loans_per_title": col("loan_count") / col("titles"),
        "loans_per_copy": col("loan_count") / col("copies"),
    }
    return (
        holdings.join(loan_stats, group_keys, "left")
        .fillna(0)
        .withColumns(metrics)
        .drop("borrowed")
    )
