"""Utilisation metrics and resource allocation for rooms and books."""

from carrel.plans.capacity.allocation import resource_allocation_plan
from carrel.plans.capacity.collection import collection_utilisation
from carrel.plans.capacity.rooms import (
    approx_seat_duration_quantiles,
    opening_hours_advice,
    room_occupancy_hourly,
    room_utilisation,
)

__all__ = [
    "approx_seat_duration_quantiles",
    "collection_utilisation",
    "opening_hours_advice",
    "resource_allocation_plan",
    "room_occupancy_hourly",
    "room_utilisation",
]
