"""Mondrian k-anonymisation, which generalises values to ranges without suppressing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carrel.functions.labels import UNKNOWN
from carrel.operators.mondrian import mondrian
from carrel.plans.privacy.audits import MIN_CLASS_SIZE, PrivacyViolation
from carrel.session import materialize
from carrel.sources import Library, Output

# Maps each dimension to the prefix of its output range columns.
DIMENSIONS = {"birth_year": "birth", "enrol_year": "enrol", "college": "college"}


def multidimensional_anonymisation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Partition patrons by birth year, enrolment year and college into bounding boxes of at least `k` patrons.

    Boxes are disjoint and as small as `k` allows. Writes `box_release` with one row per patron, containing only the
    ranges. The returned DataFrame also includes user_id and is for the data owner only. Both are empty if there are
    fewer than `k` patrons.
    """
    patrons = (
        Library(spark, data_dir)
        .patrons.select("user_id", *DIMENSIONS)
        .fillna(0)
        .fillna(UNKNOWN)
    )
    cells = materialize(
        mondrian(patrons.groupBy(*DIMENSIONS).count(), list(DIMENSIONS), k)
    )
    ranges = {
        f"{prefix}_{suffix}": agg_func(dimension)
        for dimension, prefix in DIMENSIONS.items()
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    }
    boxes = cells.groupBy("box").agg(
        *[bound.alias(name) for name, bound in ranges.items()],
        F.sum("count").alias("class_size"),
    )
    cell_ranges = cells.join(boxes.filter(col("class_size") >= k), "box")
    generalised = materialize(
        patrons.join(cell_ranges, list(DIMENSIONS)).select(
            "user_id", *ranges, "class_size"
        )
    )
    if (
        undersized_count := generalised.groupBy(*ranges)
        .count()
        .filter(col("count") < k)
        .count()
    ):
        raise PrivacyViolation(f"{undersized_count} boxes hold fewer than {k} patrons")
    # Sort by box so row order does not leak user IDs; user_id is included only to spread large boxes across partitions.
    Output(spark, out_dir).replace(
        "box_release", generalised.orderBy(*ranges, "user_id").select(*ranges)
    )
    return generalised
