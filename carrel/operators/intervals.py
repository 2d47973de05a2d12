"""Operators on half-open time intervals, defined by `start` and `end` columns in microseconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
)

from carrel.functions.times import slot_index
from carrel.operators.ordered import with_running_total


def split_into_slots(intervals: DataFrame, width: int) -> DataFrame:
    """Explode each interval into one row per overlapping `slot` of `width`, clipping `start` and `end` to the slot."""
    slot_indices = sequence(
        slot_index(col("start"), width), slot_index(col("end") - 1, width)
    )
    slot_start = col("slot") * width
    return intervals.withColumn("slot", explode(slot_indices)).withColumns(
        {
            "start": greatest("start", slot_start),
            "end": least("end", slot_start + width),
        }
    )


def fold_into_cycle(intervals: DataFrame, width: int, num_slots: int) -> DataFrame:
    """Compute each interval's `overlap` with each position in a repeating cycle, such as the 24 hours of the day.

    `slot` is the first slot in which the interval overlaps that position. Later cycles are added arithmetically, so
    an interval produces at most `num_slots` rows regardless of its length.
    """
    first_slot = slot_index(col("start"), width)
    period = width * num_slots
    slot_indices = sequence(
        first_slot, least(slot_index(col("end") - 1, width), first_slot + num_slots - 1)
    )

    def cumulative_overlap(time_col: str):
        elapsed = col(time_col) - col("slot") * width
        return slot_index(elapsed, period) * width + least(
            pmod(elapsed, lit(period)), lit(width)
        )

    overlap = (cumulative_overlap("end") - cumulative_overlap("start")).cast("double")
    return intervals.withColumn("slot", explode(slot_indices)).withColumn(
        "overlap", overlap
    )


def peak_concurrency(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `peak` number of concurrent intervals per group. A null `end` means the interval is open-ended."""
    events = intervals.select(
        *keys, stack(lit(2), "start", lit(1), "end", lit(-1)).alias("instant", "change")
    )
    deltas = (
        events.filter(col("instant").isNotNull())
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_total(deltas, keys, ["instant"], col("change"))
    return concurrency.groupBy(*keys).agg(F.max("running").alias("peak"))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most `max_gap` apart, summing `sum_cols`.

    Intervals that start in the same slot of width `max_gap` always merge, so they are pre-aggregated before the
    shuffle. The window then processes at most one row per time slot, regardless of the size of the group.
    """
    aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    per_slot = intervals.groupBy(
        *keys, slot_index(col("start"), max_gap).alias("_slot")
    ).agg(*aggs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_slot.withColumn(
            "_opens", coalesce(col("start") - previous_max_end > max_gap, lit(True))
        )
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(*aggs)
        .drop("_run")
    )
