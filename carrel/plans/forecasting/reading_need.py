"""Next-semester demand forecasts for each book category, in total and per user."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import clipped_ratio
from carrel.functions.times import is_before, between
from carrel.operators.joins import join_totals
from carrel.plans.dates import AS_OF, next_semester_start, semester_start, year_before
from carrel.sources import Library
from carrel.sources.records import loan_recency_weight


def reading_need_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast category demand for the semester after `as_of` and allocate it to users by recency-weighted loans."""
    loans = (
        Library(spark, data_dir)
        .catalogued_loans.filter(is_before("borrowed_at", as_of))
        .fillna(UNKNOWN, "doc_type")
    )
    loans_with_user = loans.filter(col("user_id").isNotNull())
    interests = loans_with_user.groupBy("user_id", "doc_type").agg(
        F.sum(loan_recency_weight(as_of)).alias("interest")
    )
    category_totals = interests.groupBy("doc_type").agg(
        F.sum("interest").alias("all_interest")
    )
    expected = col("category_demand") * try_divide("interest", "all_interest")
    return join_totals(
        interests,
        category_totals.join(forecast_category_demand(loans, as_of), "doc_type"),
        "doc_type",
    ).select("user_id", "doc_type", "category_demand", expected.alias("expected_loans"))


def forecast_category_demand(loans: DataFrame, as_of: date) -> DataFrame:
    """Forecast next semester's loans per `doc_type`: its prior-year count times this semester's year-on-year growth."""
    current_start = semester_start(as_of)
    next_start = next_semester_start(as_of)

    def count_loans_between(start: date, end: date) -> Column:
        return count_if(between("borrowed_at", start, end))

    full_months_end = as_of.replace(day=1)
    growth = clipped_ratio(
        count_loans_between(current_start, full_months_end),
        count_loans_between(year_before(current_start), year_before(full_months_end)),
    )
    prior_year_loans = count_loans_between(year_before(next_start), current_start)
    return loans.groupBy("doc_type").agg(
        (prior_year_loans * growth).alias("category_demand")
    )
