"""Prediction of each user's most borrowed category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log10,
    min_by,
    struct,
    transform,
    when,
)

from carrel.functions.numbers import share_of_group, sum_if
from carrel.functions.times import days_until, exponential_decay
from carrel.learning.metrics import classification_scores
from carrel.learning.networks import CLASSES, Perceptron
from carrel.learning.training import train
from carrel.operators.categories import MAX_CATEGORIES, categories_of, vector_over
from carrel.plans.dates import BORROWING_CUTOFF
from carrel.session import materialize
from carrel.sources import Library, Output

QUARTER_DAYS = 91


def borrow_category_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = BORROWING_CUTOFF,
    epochs: int = 5,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Write `category_forecast`: each existing borrower's predicted top category from `cut` onwards.

    A neural network is trained on all earlier quarters, using all-time and recency-weighted category shares, and
    saved to `category_model`. Its accuracy and macro F1 on the held-out loans are written to `category_scores`.
    """
    out = Output(spark, out_dir)
    counts = quarterly_loans(Library(spark, data_dir), cut)
    counts = counts.withColumn("quarter", least("quarter", lit(0)))
    categories = categories_of(
        counts.filter(col("quarter") < 0), "doc_type", max_categories
    )
    category_array = lit(categories).cast("array<string>")

    target = transform(
        category_array,
        lambda category: (category == col("actual_doc_type")).cast("float"),
    )
    labelled = _build_history_features(
        counts, list(range(-count_past_quarters(counts), 0)), category_array
    ).dropna(subset="actual_doc_type")
    examples = labelled.select("user_id", "origin", "features", target.alias("target"))
    network = Perceptron(2 * len(categories) + 1, 32, len(categories), CLASSES)
    model = train(network, examples, out.path("category_model"), epochs)

    max_probability = array_max("probabilities")
    predictions = _build_history_features(counts, [0], category_array).withColumn(
        "probabilities", model.predict("features")
    )
    predicted_category = element_at(
        category_array, array_position("probabilities", max_probability).cast("int")
    )
    output_cols = (
        "user_id",
        "previous_doc_type",
        "actual_doc_type",
        predicted_category.alias("predicted_doc_type"),
    )
    forecast = out.replace(
        "category_forecast",
        predictions.select(*output_cols, max_probability.alias("probability")),
    )
    out.replace(
        "category_scores",
        classification_scores(forecast, "actual_doc_type", "predicted_doc_type"),
    )
    return forecast


def quarterly_loans(library: Library, cut: date) -> DataFrame:
    """Count loans per user, category and `quarter`; quarter 0 starts at `cut`."""
    loans = library.catalogued_loans.dropna(subset=["user_id", "doc_type"])
    quarter = (
        floor(-days_until(cut, "borrowed_at") / QUARTER_DAYS)
        .cast("int")
        .alias("quarter")
    )
    return materialize(loans.groupBy("user_id", "doc_type", quarter).count())


def count_past_quarters(counts: DataFrame) -> int:
    """Return how many quarters of history a `quarterly_loans` result spans, with a minimum of 1."""
    return counts.agg(greatest(-F.min("quarter"), lit(1))).first()[0]


def _build_history_features(
    counts: DataFrame, origins: list[int], category_array: Column
) -> DataFrame:
    """Build `features` and the top category before and during each `origin` quarter, for users with prior loans."""
    age = col("origin") - col("quarter")
    count = col("count")
    by_category = (
        counts.withColumn("origin", explode(lit(origins)))
        .filter(age >= 0)
        .groupBy("user_id", "origin", "doc_type")
        .agg(
            sum_if(age > 0, count).alias("earlier"),
            sum_if(age > 0, count * exponential_decay(age, 1)).alias("recent"),
            sum_if(age == 0, count).alias("later"),
        )
    )

    def top_category_by(count_col: str) -> Column:
        return min_by(
            "doc_type", when(col(count_col) > 0, struct(-col(count_col), "doc_type"))
        )

    shares = {
        f"{count_col}_share": share_of_group(count_col, "user_id", "origin")
        for count_col in ("earlier", "recent")
    }
    share_vectors = [
        vector_over(category_array, "doc_type", share_col) for share_col in shares
    ]
    features = concat(*share_vectors, array(log10(F.sum("earlier"))))
    return (
        by_category.withColumns(shares)
        .groupBy("user_id", "origin")
        .agg(
            features.alias("features"),
            top_category_by("earlier").alias("previous_doc_type"),
            top_category_by("later").alias("actual_doc_type"),
        )
        .dropna(subset="previous_doc_type")
    )
