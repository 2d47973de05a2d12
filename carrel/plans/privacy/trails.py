"""Re-identification risk in the pseudonymised gate log, given observations of a user (de Montjoye et al. 2013)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    struct,
    to_date,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.pseudonyms import DEMO_KEY, pseudonymize
from carrel.operators.joins import join_totals
from carrel.operators.pairs import member_pairs
from carrel.session import materialize, materialize_with_stats
from carrel.sources import Library, Output
from carrel.sources.records import valid_passages

OBSERVATION_COLUMNS = ["day", "a", "b"]


def trail_reidentification_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str,
    k: int = 5
) -> DataFrame:
    """Write `trail_risks`: each pseudonym's re-identification risk from one observed point, or two on the same day.

    A point is a gate, date and hour. An observation's anonymity set is the users who match it; they are exposed if
    the set is smaller than `k`. `trail_summary` reports the share of users exposed by at least one observation.
    Neither table contains user ids or observed points.
    """
    pseudo_id = pseudonymize("user_id", key)
    output = Output(spark, out_dir)
    observations = _build_observations(
        valid_passages(Library(spark, data_dir).raw("entry_records"))
    )
    anonymity_set_size = col("count")
    metrics = {
        "clues": count("*"),
        "unique_clues": count_if(anonymity_set_size == 1),
        "exposed_clues": count_if(anonymity_set_size < k),
        "smallest_crowd": F.min(anonymity_set_size),
        "risk": avg(1 / anonymity_set_size),
    }
    user_metrics = (
        join_totals(
            observations,
            observations.groupBy(*OBSERVATION_COLUMNS).count(),
            OBSERVATION_COLUMNS,
        )
        .groupBy(
            "user_id", when(col("a") == col("b"), 1).otherwise(2).alias("clue_size")
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    risks = output.replace(
        "trail_risks", user_metrics.select(pseudo_id, "clue_size", *metrics)
    )
    exposed_share = (count_if(col("exposed_clues") > 0) / count("*")).alias(
        "exposed_share"
    )
    output.replace(
        "trail_summary",
        risks.groupBy("clue_size").agg(count("*").alias("users"), exposed_share),
    )
    return risks


def demo_trail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trail_reidentification_audit` with the public demo key. Never use this on real data."""
    return trail_reidentification_audit(spark, data_dir, key=DEMO_KEY)


def _build_observations(passages: DataFrame) -> DataFrame:
    """Return each user's observations as a `day` and two points, `a` and `b`, which are equal for a single point."""
    point = struct(
        hour("ts").alias("hour"), coalesce("gate", lit(UNKNOWN)).alias("gate")
    )
    trail_key = struct("user_id", to_date("ts").alias("day"))
    points = materialize(
        passages.select(trail_key.alias("trail"), point.alias("sighting")).distinct()
    )
    points_with_counts = join_totals(points, points.groupBy("trail").count(), "trail")
    pairs = member_pairs(points_with_counts, "trail", "sighting", "count").select(
        "trail.*", "a", "b"
    )
    return materialize_with_stats(
        pairs.union(points.select("trail.*", "sighting", "sighting"))
    )
