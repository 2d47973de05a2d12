"""Reallocation of seats, opening hours and book copies based on forecast demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import clipped_ratio, comparable, share_of_group
from carrel.functions.times import HOUR, is_before, to_micros, timestamp_ntz_literal
from carrel.operators.intervals import peak_concurrency
from carrel.plans.capacity.rooms import recommend_opening_hours, seats_per_room
from carrel.plans.dates import AS_OF
from carrel.plans.forecasting.forecasts import forecast_seat_demand
from carrel.plans.forecasting.reading_need import forecast_category_demand
from carrel.plans.grouping.comparison import demand_by_group
from carrel.session import materialize, run_concurrently
from carrel.sources import Library, Output
from carrel.sources.records import copy_count, valid_sits


def resource_allocation_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = 28
) -> DataFrame:
    """Write `allocation_plan`: usable seats and weekly opening hours per room, and copies per book category.

    `predicted_demand` is a room's peak occupancy (for seats) or seat hours (for opening hours) over the `days` from
    `as_of`, or a category's loans next semester. Demand is weighted by 1 + `reliance`, where `reliance` is the
    resource's largest share of any behaviour group's usage. Total seats and copies stay constant. No room is reduced
    below its recent or predicted peak occupancy, and every title keeps at least one copy.
    """
    library = Library(spark, data_dir)
    room_demand, group_reliance = run_concurrently(
        spark,
        lambda: materialize(_forecast_room_demand(library, as_of, days)),
        lambda: materialize(_group_reliance_by_resource(library)),
    )

    def build_plan_rows(item: str, kind: str, resources: DataFrame) -> DataFrame:
        labelled = resources.withColumns(
            {"item": lit(item), "kind": lit(kind), "resource": col(kind)}
        )
        return labelled.join(group_reliance, ["kind", "resource"], "left").fillna(
            0, "reliance"
        )

    plans = (
        allocate_units(
            build_plan_rows("seats", "room", _plan_seats(library, room_demand))
        ),
        build_plan_rows(
            "opening_hours", "room", _plan_opening_hours(library, room_demand)
        ),
        allocate_units(
            build_plan_rows("copies", "doc_type", _plan_copies(library, as_of))
        ),
    )
    change = col("proposed") - col("current")
    action = when(change > 0, "increase").when(change < 0, "decrease").otherwise("keep")
    output_columns = [
        "item",
        "kind",
        "resource",
        "predicted_demand",
        "current",
        "proposed",
        change.alias("change"),
    ]
    seats, hours, copies = (
        plan.select(
            *output_columns, action.alias("action"), *group_reliance.columns[2:]
        )
        for plan in plans
    )
    return Output(spark, out_dir).replace(
        "allocation_plan", seats.union(hours).union(copies)
    )


def allocate_units(resources: DataFrame) -> DataFrame:
    """Add `proposed`: each row's `minimum` plus spare units in proportion to its shortfall from its fair share.

    Fair shares are proportional to `predicted_demand` * (1 + `reliance`), and quotas are rounded with the largest
    remainder method. `resources` has one row per room or category, so the unpartitioned windows are small. If total
    demand is zero, the current allocation is kept.
    """
    global_window = Window.partitionBy()
    fair_share = F.sum("current").over(global_window) * share_of_group("claim")
    shortfall = when(
        fair_share > col("minimum"), fair_share - col("minimum")
    ).otherwise(0)
    quotas = (
        resources.withColumn("claim", col("predicted_demand") * (1 + col("reliance")))
        .withColumns(
            {
                "spare": F.sum(col("current") - col("minimum")).over(global_window),
                "shortfall": shortfall,
            }
        )
        .withColumn("quota", comparable(col("spare") * share_of_group("shortfall")))
    )
    quota_floor = floor("quota")
    remaining_units = col("spare") - F.sum(quota_floor).over(global_window)
    remainder_rank = row_number().over(
        global_window.orderBy(quota_floor - col("quota"), "resource")
    )
    proposed = (
        col("minimum") + quota_floor + (remainder_rank <= remaining_units).cast("int")
    )
    return quotas.select(
        *resources.columns, coalesce(proposed, "current").alias("proposed")
    )


def _group_reliance_by_resource(library: Library) -> DataFrame:
    """Return each resource's top behaviour group by demand, that group's share, and the maximum group reliance."""
    sort_key = struct(-comparable("demand"), "group_name")
    aggregations = {
        "leading_group": min_by("group_name", sort_key),
        "leading_group_share": F.max("share_of_resource"),
        "reliance": comparable(F.max("share_of_group")),
    }
    return (
        demand_by_group(library)
        .groupBy("kind", "resource")
        .agg(*(x.alias(name) for name, x in aggregations.items()))
    )


def _forecast_room_demand(library: Library, as_of: date, days: int) -> DataFrame:
    """Return each room's `peak` over the last `days`, forecast `seat_hours` for the next, and seat-hour `growth`."""
    start, end = (
        to_micros(timestamp_ntz_literal(day))
        for day in (as_of - timedelta(days=days), as_of)
    )
    recent_sessions = library.sits.filter(
        is_before("sit_at", as_of) & (col("end") > start)
    )
    recent_sessions = recent_sessions.withColumns(
        {"start": greatest("start", start), "end": least("end", end)}
    )
    recent_usage = recent_sessions.groupBy("room").agg(
        F.sum((col("end") - col("start")) / HOUR).alias("recent_hours")
    )
    forecast = (
        forecast_seat_demand(library, as_of, days)
        .groupBy("room")
        .agg((F.sum("forecast") / 60).alias("seat_hours"))
    )
    rooms = library.rooms.select("room")
    for metrics in (
        peak_concurrency(recent_sessions, ["room"]),
        recent_usage,
        forecast,
    ):
        rooms = rooms.join(metrics, "room", "left")
    return rooms.fillna(0).withColumn(
        "growth", clipped_ratio(col("seat_hours"), col("recent_hours"))
    )


def _plan_seats(library: Library, room_demand: DataFrame) -> DataFrame:
    """Add predicted, current and minimum seats. Rooms missing from the inventory fall back to distinct seats used."""
    inventory_seats = library.seats.groupBy("room").agg(
        count_if("usable").alias("listed")
    )
    observed_seats = seats_per_room(valid_sits(library.raw("seat_records")))
    capacity = room_demand.join(inventory_seats, "room", "left").join(
        observed_seats, "room", "left"
    )
    current = coalesce("listed", "seats", lit(0))
    predicted = comparable(col("peak") * col("growth"))
    minimum = least(current, greatest("peak", ceil(predicted), lit(1)))
    return capacity.withColumns(
        {"predicted_demand": predicted, "current": current, "minimum": minimum}
    )


def _plan_opening_hours(library: Library, room_demand: DataFrame) -> DataFrame:
    will_open = col("is_open") == (col("advice") == "keep")
    counts = count_if("is_open").alias("current"), count_if(will_open).alias("proposed")
    advice = recommend_opening_hours(
        library.sits, library.rooms.join(room_demand, "room"), growth=col("growth")
    )
    return room_demand.withColumnRenamed("seat_hours", "predicted_demand").join(
        advice.groupBy("room").agg(*counts), "room"
    )


def _plan_copies(library: Library, as_of: date) -> DataFrame:
    books = library.books.fillna(UNKNOWN, "doc_type")
    holdings = books.groupBy("doc_type").agg(
        F.sum(copy_count()).alias("current"), count("*").alias("minimum")
    )
    demand = forecast_category_demand(library.loans.join(books, "book_id"), as_of).toDF(
        "doc_type", "predicted_demand"
    )
    return holdings.join(demand, "doc_type", "left").fillna(0)
