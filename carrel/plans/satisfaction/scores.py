"""Composite satisfaction score per patron."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import sum_columns
from carrel.operators.joins import join_totals
from carrel.operators.scaling import min_max_scale
from carrel.plans.satisfaction.seats import seat_break_stats
from carrel.session import materialize
from carrel.sources import Library, Output
from carrel.sources.records import copy_count, renewal_count, valid_sits

SCORE_COMPONENTS = ("lending_part", "supply_part", "seat_part")


def satisfaction_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `satisfaction` and the mean scores by category borrowed and by room used.

    The score is the mean of up to three components in [0, 1]: the patron's loan and renewal activity, the share of
    their loans whose book has a copy available, and their median seat break duration.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    patrons = library.patrons.select("user_id").join(
        _borrower_stats(library), "user_id", "left"
    )
    features = materialize(
        patrons.join(seat_break_stats(library.sits), "user_id", "left")
    )
    columns_to_scale = {
        "lending_part": col("lending"),
        "seat_part": col("median_away_minutes"),
    }
    non_null_count = sum_columns(
        col(component).isNotNull().cast("int") for component in SCORE_COMPONENTS
    )
    score = try_divide(
        sum_columns(coalesce(component, lit(0.0)) for component in SCORE_COMPONENTS),
        non_null_count,
    )
    scaled = features.withColumns(
        min_max_scale(features, columns_to_scale, constant=0.5)
    )
    scores = output.replace(
        "satisfaction",
        scaled.select("user_id", *SCORE_COMPONENTS, score.alias("score")),
    )
    output.replace(
        "satisfaction_by_doc_type",
        _mean_scores(scores, library.catalogued_loans, "doc_type"),
    )
    output.replace(
        "satisfaction_by_room",
        _mean_scores(scores, valid_sits(library.raw("seat_records")), "room"),
    )
    return scores


def _mean_scores(scores: DataFrame, records: DataFrame, group_col: str) -> DataFrame:
    """Return the count and mean score of distinct patrons for each value of `group_col`."""
    user_scores = (
        records.fillna(UNKNOWN, group_col)
        .select("user_id", group_col)
        .distinct()
        .join(scores, "user_id")
    )
    return user_scores.groupBy(group_col).agg(
        count("*").alias("patrons"), avg("score").alias("mean_score")
    )


def _borrower_stats(library: Library) -> DataFrame:
    """Return each borrower's loans plus renewals, and the share of their loans whose book has a copy available."""
    open_loan_counts = (
        library.loans.filter(col("returned_at").isNull()).groupBy("book_id").count()
    )
    unavailable_books = open_loan_counts.join(library.books, "book_id", "left").filter(
        col("count") >= copy_count()
    )
    loans = join_totals(
        library.loans,
        unavailable_books.select("book_id", lit(True).alias("is_short")),
        "book_id",
        "left",
    )
    return loans.groupBy("user_id").agg(
        (count("*") + F.sum(renewal_count())).alias("lending"),
        (count_if(col("is_short").isNull()) / count("*")).alias("supply_part"),
    )
