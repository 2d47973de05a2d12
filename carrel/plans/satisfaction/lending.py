"""Satisfaction and book shortage metrics derived from renewals and unreturned loans."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import comparable
from carrel.functions.times import is_before, days_until, to_micros
from carrel.operators.intervals import peak_concurrency
from carrel.operators.ordered import with_rank
from carrel.operators.quantiles import compute_quantiles
from carrel.plans.dates import AS_OF
from carrel.plans.portrait.totals import loan_totals
from carrel.session import materialize
from carrel.sources import Library, Output
from carrel.sources.records import copy_count


def renewal_satisfaction(
    spark: SparkSession, data_dir: str, *, quantile: float = 0.8
) -> DataFrame:
    """Count loans and renewals per borrower, flagging those who reach `quantile` in both as likely satisfied."""
    user_totals = materialize(
        loan_totals(Library(spark, data_dir).loans).drop("titles")
    )
    thresholds = compute_quantiles(user_totals, ["loan_count", "renewals"], quantile)
    loan_count = col("loan_count")
    renewals = col("renewals")
    return user_totals.select(
        "user_id",
        loan_count,
        renewals,
        (renewals / loan_count).alias("renewals_per_loan"),
        "renewed_share",
        (
            (loan_count >= thresholds["loan_count"])
            & (renewals >= thresholds["renewals"])
            & (renewals > 0)
        ).alias("likely_satisfied"),
    )


def unreturned_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the `as_of` partition of `unreturned_loans`: outstanding loans with book details and days overdue."""
    library = Library(spark, data_dir)
    days_overdue = days_until(as_of, "due_at")
    status = (
        when(days_overdue.isNull(), "no_due_date")
        .when(days_overdue > 0, "overdue")
        .otherwise("on_loan")
    )
    snapshot = (
        library.loans.filter(is_before("borrowed_at", as_of) & _is_unreturned(as_of))
        .join(library.books, "book_id", "left")
        .select(
            "loan_id",
            "user_id",
            "book_id",
            "title",
            "doc_type",
            days_until(as_of, "borrowed_at").alias("days_out"),
            when(days_overdue < 0, 0).otherwise(days_overdue).alias("overdue_days"),
            status.alias("status"),
        )
    )
    return Output(spark, out_dir).replace(f"unreturned_loans/as_of={as_of}", snapshot)


def book_shortage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank each category's books by shortage; write `book_shortage` and its summary `category_shortage`.

    The shortage index is a book's peak concurrent loans per copy plus the share of its loans that are overdue.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    books = library.books.fillna(UNKNOWN, "doc_type").select(
        "book_id", "doc_type", copy_count().alias("copies")
    )
    book_metrics = books.join(
        _book_demand(library.loans, as_of), "book_id"
    ).withColumns(
        {
            "extra_copies": greatest(col("peak_out") - col("copies"), lit(0)),
            "shortage_index": col("peak_out") / col("copies")
            + col("overdue") / col("loan_count"),
        }
    )
    ranked = with_rank(
        book_metrics, ["doc_type"], [-comparable("shortage_index"), col("book_id")]
    )
    shortage = output.replace(
        "book_shortage", ranked.withColumn("rank", col("rank").cast("int"))
    )
    by_category = shortage.groupBy("doc_type").agg(
        (F.sum("unreturned") / F.sum("loan_count")).alias("unreturned_share"),
        F.sum("extra_copies").alias("extra_copies"),
    )
    output.replace("category_shortage", by_category)
    return shortage


def _is_unreturned(as_of: date) -> Column:
    return col("returned_at").isNull() | ~is_before("returned_at", as_of)


def _book_demand(loans: DataFrame, as_of: date) -> DataFrame:
    """Count total, unreturned, overdue and peak concurrent loans per book, excluding non-positive durations."""
    has_positive_duration = col("returned_at").isNull() | (
        col("returned_at") > col("borrowed_at")
    )
    valid_loans = loans.filter(is_before("borrowed_at", as_of) & has_positive_duration)
    counts = valid_loans.groupBy("book_id").agg(
        count("*").alias("loan_count"),
        count_if(_is_unreturned(as_of)).alias("unreturned"),
        count_if(_is_unreturned(as_of) & is_before("due_at", as_of)).alias("overdue"),
    )
    intervals = valid_loans.select(
        "book_id",
        to_micros("borrowed_at").alias("start"),
        to_micros("returned_at").alias("end"),
    )
    return counts.join(
        peak_concurrency(intervals, ["book_id"]).withColumnRenamed("peak", "peak_out"),
        "book_id",
    )
