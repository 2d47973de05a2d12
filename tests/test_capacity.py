"""Tests for the resource allocation plan and for the accuracy of sketch-based estimates against exact values."""

from datetime import date, timedelta
from itertools import product

import pytest

from carrel.plans.capacity import (
    approx_seat_duration_quantiles,
    resource_allocation_plan,
)
from carrel.plans.capacity.allocation import allocate_units
from carrel.plans.capacity.rooms import recommend_opening_hours
from carrel.plans.homepage import approx_unique_readers
from carrel.sources import Library
from tests.support import query, rows, seat_record, table


@pytest.fixture(params=["awkward", "large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("demands", "reliance", "proposed"),
    [
        ((5.0, 3.0, 0.0), (0.0, 0.0, 0.0), [6, 3, 1]),
        ((3.0, 5.0, 0.0), (0.0, 0.0, 0.0), [3, 6, 1]),
        ((5.0, 3.0, 0.0), (0.0, 1.0, 0.0), [4, 5, 1]),
        ((0.0, 0.0, 0.0), (0.0, 0.0, 0.0), [2, 2, 6]),
    ],
)
def test_allocates_spare_units_by_demand_and_group_reliance(
    spark, demands, reliance, proposed
):
    resources = list(zip("abc", demands, reliance, (2, 2, 6), (1, 1, 1), strict=True))
    schema = "resource string, predicted_demand double, reliance double, current long, minimum long"
    assert [
        row[-1]
        for row in rows(allocate_units(spark.createDataFrame(resources, schema)))
    ] == proposed


def test_reallocates_seats_from_underused_24h_room_to_full_short_hours_room(
    spark, library
):
    daily_sessions = [("short", seat, "09:00", "11:00") for seat in range(4)]
    daily_sessions += [("night", seat, "00:00", "23:00") for seat in (4, 5)]
    days = [date(2025, 6, 1) - timedelta(days=offset) for offset in range(56)]
    data_dir = library(
        rooms=[
            {"room": "short", "opens_hour": 9, "closes_hour": 11},
            {"room": "night", "opens_hour": 0, "closes_hour": 24},
        ],
        seat_inventory=[
            {"seat_id": seat, "room": "night", "usable": seat < 9}
            for seat in range(4, 12)
        ],
        seat_records=[
            seat_record(record_id, seat, f"{day} {start}", f"{day} {end}")
            | {"room": room, "seat_id": seat}
            for record_id, (day, (room, seat, start, end)) in enumerate(
                product(days, daily_sessions)
            )
        ],
    )
    seats_df = resource_allocation_plan(spark, data_dir).filter("item = 'seats'")
    assert rows(
        seats_df.select("resource", "predicted_demand", "current", "proposed")
    ) == [
        ("night", pytest.approx(2), 5, 3),
        ("short", pytest.approx(4), 4, 6),
    ]


def test_growth_factor_changes_recommended_opening_hours(spark, library):
    records = [seat_record(1, 1, "2025-05-05 09:00", "2025-05-05 10:24")]
    tables = Library(
        spark,
        library(
            rooms=[{"room": "hall", "opens_hour": 9, "closes_hour": 11}],
            seat_records=records,
        ),
    )
    baseline_df, growth_df = (
        recommend_opening_hours(tables.sits, tables.rooms, growth=x).filter(
            "advice = 'extend'"
        )
        for x in (1, 1.5)
    )
    assert (rows(baseline_df.select("hour")), rows(growth_df.select("hour"))) == (
        [(8,)],
        [(8,), (11,)],
    )


def test_allocation_plan_preserves_total_seats_and_copies(spark, data_dir):
    plan = table(resource_allocation_plan(spark, data_dir)).set_index("item")
    rooms = sorted(query(data_dir, "FROM rooms")["room"])
    assert (
        sorted(plan["resource"]["seats"])
        == sorted(plan["resource"]["opening_hours"])
        == rooms
    )
    assert plan["change"]["seats"].sum() == plan["change"]["copies"].sum() == 0
    assert (
        plan["current"]["copies"].sum() == query(data_dir, "FROM book")["copies"].sum()
    )
    assert (plan["proposed"] >= 0).all() and {"increase", "decrease"} <= set(
        plan["action"]
    )


def test_approx_unique_readers_are_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT coalesce(column_name, 'unknown') AS column_name, grain,
            coalesce(period, min(ts))::DATE AS period_start,
            count(*) AS visits, count(DISTINCT user_id) AS exact
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([ts::DATE, date_trunc('week', ts), NULL]) AS period
            FROM visit LEFT JOIN article USING (article_id) WHERE user_id IS NOT NULL
        ) GROUP BY 1, 2, period""",
    )
    estimated = table(approx_unique_readers(spark, data_dir))
    joined = estimated.merge(exact)
    assert len(joined) == len(estimated) == len(exact)
    assert (
        (joined["readers"] - joined["exact"]).abs()
        <= (0.05 * joined["exact"]).clip(lower=2)
    ).all()


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    durations_sql = """SELECT coalesce(room, 'unknown') AS room, date_trunc('month', sit_at)::DATE AS month,
        micros / 60e6 AS m FROM sit"""
    groups = query(data_dir, durations_sql).groupby(["room", "month"])["m"]
    estimates = table(approx_seat_duration_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(groups)
    for row in estimates.itertuples():
        durations = groups.get_group((row.room, row.month_start))
        assert row.sits == len(durations)
        assert (
            100 * (durations < row.minutes).mean() - 1
            <= row.percent
            <= 100 * (durations <= row.minutes).mean() + 1
        )
