"""Compare activity and resource usage across rule-based behaviour groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from carrel.functions.labels import argmax_name
from carrel.functions.numbers import comparable, share_of_group, sum_if
from carrel.functions.times import HOUR
from carrel.operators.quantiles import compute_medians
from carrel.plans.forecasting.demand import get_resource_usage
from carrel.plans.portrait.totals import (
    ACTIVITY_COLUMNS,
    join_patron_totals,
    loan_totals,
    patron_activity,
)
from carrel.session import materialize
from carrel.sources import Library

# Group label for each dominant activity metric, and the fallback when no metric is above average.
GROUP_NAMES = {
    "entry_count": "frequent_visitor",
    "loan_count": "borrower",
    "seat_hours": "seat_regular",
}
LIGHT_USER = "light_user"


def assign_behaviour_groups(totals: DataFrame) -> DataFrame:
    """Add a `group_name` based on the `ACTIVITY_COLUMNS` metric that most exceeds its mean across all patrons."""
    means = totals.agg(
        *[avg(column).alias(column) for column in ACTIVITY_COLUMNS]
    ).first()
    ratios = {
        GROUP_NAMES[column]: comparable(col(column) / (means[column] or 1.0))
        for column in ACTIVITY_COLUMNS
    }
    return totals.withColumn(
        "group_name", argmax_name({LIGHT_USER: lit(1.0), **ratios})
    )


def group_behaviour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, share and `lift` over the overall mean for each behaviour group and activity metric."""
    groups = assign_behaviour_groups(patron_activity(Library(spark, data_dir)))
    keys = ["group_name", "feature"]
    unpivoted = groups.unpivot("group_name", list(ACTIVITY_COLUMNS), "feature", "value")
    group_totals = unpivoted.groupBy(*keys).agg(
        count("*").alias("patron_count"), F.sum("value").alias("sum")
    )
    share = share_of_group("sum", "feature")
    return group_totals.join(compute_medians(unpivoted, keys, "value"), keys).select(
        *keys,
        "patron_count",
        (col("sum") / col("patron_count")).alias("mean_value"),
        col("median").alias("median_value"),
        share.alias("share"),
        (share / share_of_group("patron_count", "feature")).alias("lift"),
    )


def group_resource_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each behaviour group's entries per gate, seat hours per room and loans per book category."""
    return demand_by_group(Library(spark, data_dir))


def demand_by_group(library: Library) -> DataFrame:
    """Aggregate demand and user counts by behaviour group and resource, with shares of group and resource demand."""
    usage = get_resource_usage(library, seat_unit=HOUR)
    user_usage = materialize(
        usage.groupBy("user_id", "kind", "resource").agg(F.sum("value").alias("value"))
    )
    # Derive the gate and seat totals from per-resource usage to avoid scanning those logs twice.
    log_totals = user_usage.groupBy("user_id").agg(
        sum_if(col("kind") == "gate", col("value")).alias("entry_count"),
        sum_if(col("kind") == "room", col("value")).alias("seat_hours"),
    )
    totals = materialize(
        join_patron_totals(
            library.patrons, log_totals, loan_totals(library.loans)
        ).select("user_id", *ACTIVITY_COLUMNS)
    )
    return (
        user_usage.join(assign_behaviour_groups(totals), "user_id")
        .groupBy("group_name", "kind", "resource")
        .agg(F.sum("value").alias("demand"), count("*").alias("users"))
        .withColumn("share_of_group", share_of_group("demand", "group_name", "kind"))
        .withColumn("share_of_resource", share_of_group("demand", "kind", "resource"))
    )
