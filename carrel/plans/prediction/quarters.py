"""Next-quarter forecast of each user's loans per category, based on their full quarterly history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    log1p,
    row_number,
    sequence,
    transform,
)

from carrel.learning.metrics import regression_errors
from carrel.learning.networks import RATES, Lstm
from carrel.learning.training import train
from carrel.operators.categories import MAX_CATEGORIES, categories_of, vector_over
from carrel.plans.dates import BORROWING_CUTOFF
from carrel.plans.prediction.category import count_past_quarters, quarterly_loans
from carrel.plans.prediction.weekly import recent_total
from carrel.session import materialize
from carrel.sources import Library, Output

# A series' baseline is its mean over this many recent quarters, plus a small offset that keeps it positive.
BASELINE_QUARTERS = 4
MIN_BASELINE = 0.25


def lstm_category_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = BORROWING_CUTOFF,
    epochs: int = 4,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Write `category_loans`: each borrower's categories, ranked by predicted loans in the 13 weeks from `cut`.

    A single LSTM for all categories is trained on all earlier quarters and saved to `category_loan_model`. Its inputs
    are a user's quarterly loan counts, per category and in total. Error metrics are written to `category_loan_errors`.
    """
    out = Output(spark, out_dir)
    counts = quarterly_loans(Library(spark, data_dir), cut)
    categories = categories_of(counts.filter("quarter < 0"), "doc_type", max_categories)
    num_quarters = count_past_quarters(counts)
    series = materialize(_build_quarterly_series(counts, categories, num_quarters))
    target = array(col("actual") / col("usual")).alias("target")
    training_windows = _series_as_of(series, range(1, num_quarters), num_quarters)
    examples = training_windows.select(
        "user_id", "doc_type", "origin", "features", target
    )
    model = train(
        Lstm(2, 8, 1, RATES), examples, out.path("category_loan_model"), epochs
    )

    predictions = _series_as_of(series, [num_quarters], num_quarters).select(
        "user_id",
        "doc_type",
        recent_total("past_own", num_quarters).cast("long").alias("past_loans"),
        col("actual").alias("actual_loans"),
        (model.predict("features")[0] * col("usual")).alias("predicted_loans"),
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("predicted_loans"), "doc_type")
    )
    forecast = out.replace("category_loans", predictions.withColumn("rank", rank))
    eval_df = forecast.withColumnsRenamed(
        {"actual_loans": "actual", "predicted_loans": "predicted"}
    )
    out.replace("category_loan_errors", regression_errors(eval_df, ["doc_type"]))
    return forecast


def _build_quarterly_series(
    counts: DataFrame, categories: list[str], num_quarters: int
) -> DataFrame:
    """Build category (`own`) and total (`all`) loan series per user and category, including the forecast quarter."""
    counts_in_range = counts.filter("quarter <= 0")
    quarterly_vector = vector_over(
        sequence(lit(-num_quarters), lit(0)), "quarter", "count"
    )
    totals = counts_in_range.groupBy("user_id", "quarter").agg(
        F.sum("count").alias("count")
    )
    return (
        totals.groupBy("user_id")
        .agg(quarterly_vector.alias("all"))
        .withColumn("doc_type", explode(lit(categories).cast("array<string>")))
        .join(
            counts_in_range.groupBy("user_id", "doc_type").agg(
                quarterly_vector.alias("own")
            ),
            ["user_id", "doc_type"],
            "left",
        )
        .withColumn("own", coalesce("own", array_repeat(lit(0), num_quarters + 1)))
    )


def _series_as_of(
    series: DataFrame, origins: range | list[int], num_quarters: int
) -> DataFrame:
    """Truncate each series to its first `origin` quarters and left-pad with zeros, for users with a loan by then."""
    origin = col("origin")
    padding = array_repeat(lit(0), num_quarters)
    history_cols = {
        f"past_{name}": F.slice(concat(padding, name), origin + 1, num_quarters)
        for name in ("own", "all")
    }
    windows = series.withColumn(
        "origin", explode(lit(list(origins)).cast("array<int>"))
    ).withColumns(history_cols)
    return windows.filter(array_max("past_all") > 0).withColumns(
        {
            "features": transform(concat(*history_cols), lambda count: log1p(count)),
            "usual": recent_total("past_own", BASELINE_QUARTERS) / BASELINE_QUARTERS
            + MIN_BASELINE,
            "actual": get("own", origin),
        }
    )
