"""Patron profiles combining gate, loan and seat activity, with group subtotals and scaled features."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
)

from carrel.functions.labels import UNKNOWN, most_frequent
from carrel.operators.scaling import min_max_scale, z_scores
from carrel.plans.portrait.totals import (
    entry_totals,
    join_patron_totals,
    patron_totals,
    seat_totals,
)
from carrel.session import materialize
from carrel.sources import Library, Output

DIMENSIONS = ("gender", "college", "identity")
FEATURE_BLOCKS = {
    "entry": ("entry_count", "active_days"),
    "loan": ("loan_count", "titles", "renewals"),
    "seat": ("sit_count", "seat_hours"),
}


def panoramic_portrait(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `portrait`: one row per patron summarising their gate, loan and seat activity.

    Preferences are null for a patron with no records of that type. Names and card numbers are excluded.
    """
    library = Library(spark, data_dir)
    gate_totals = entry_totals(
        library.gate_entries, most_frequent("gate").alias("top_gate")
    )
    portrait = join_patron_totals(
        library.patrons, gate_totals, reading_totals(library), seat_totals(library.sits)
    ).select(
        "user_id",
        *DIMENSIONS,
        "entry_count",
        "active_days",
        "usual_band",
        "top_gate",
        "loan_count",
        "top_doc_type",
        "top_language",
        "sit_count",
        "mean_sit_minutes",
        "top_room",
    )
    return Output(spark, out_dir).replace("portrait", portrait)


def reading_totals(library: Library) -> DataFrame:
    """Return each borrower's loan count and the most frequent category and language of their catalogued loans."""
    loans = library.loans.filter(col("user_id").isNotNull()).join(
        library.books, "book_id", "left"
    )
    return loans.groupBy("user_id").agg(
        count("*").alias("loan_count"),
        most_frequent("doc_type").alias("top_doc_type"),
        most_frequent("language").alias("top_language"),
    )


def patron_group_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate library usage by gender, college and identity, including all subtotals.

    A rolled-up dimension is shown as '*' and adds 4, 2 or 1 respectively to the grouping ID `rolled_up`. Inactive
    patrons count as 0 in the means.
    """
    patrons = patron_totals(Library(spark, data_dir)).fillna(UNKNOWN, DIMENSIONS)
    cube = patrons.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("patron_count"),
        count_if(greatest("entry_count", "loan_count", "sit_count") > 0).alias(
            "active_patrons"
        ),
        avg("entry_count").alias("mean_entries"),
        avg("loan_count").alias("mean_loans"),
        avg("seat_hours").alias("mean_seat_hours"),
    )
    return cube.fillna("*", DIMENSIONS).select(
        "rolled_up", *cube.drop("rolled_up").columns
    )


def portrait_feature_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each patron's seven behaviour features to a common scale.

    `fused` is the z-score divided by the square root of its block's size, so the entry, loan and seat blocks each
    contribute unit variance to a distance, regardless of how many features they contain.
    """
    features = {
        name: col(name).cast("double")
        for block in FEATURE_BLOCKS.values()
        for name in block
    }
    patrons = materialize(
        patron_totals(Library(spark, data_dir)).select("user_id", *features)
    )
    standardised = z_scores(patrons, features)
    scaled = min_max_scale(patrons, features)
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            lit(block).alias("block"),
            features[name].alias("raw_value"),
            standardised[name].alias("z_score"),
            scaled[name].alias("min_max"),
            (standardised[name] / math.sqrt(len(feature_names))).alias("fused"),
        )
        for block, feature_names in FEATURE_BLOCKS.items()
        for name in feature_names
    ]
    return patrons.select("user_id", inline(array(*feature_structs)))
