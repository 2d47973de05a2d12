"""User behaviour profiles built from gate entries, borrowing and seat usage, individually and combined."""

from carrel.plans.portrait.borrowing import (
    book_preferences,
    borrowing_category_mix,
    loan_time_distribution,
)
from carrel.plans.portrait.days import daily_behaviour_patterns
from carrel.plans.portrait.fusion import (
    panoramic_portrait,
    patron_group_cube,
    portrait_feature_fusion,
)
from carrel.plans.portrait.gates import entry_location_preference, entry_time_frequency
from carrel.plans.portrait.refresh import portrait_incremental_refresh
from carrel.plans.portrait.seats import room_preference, seat_usage_portrait
from carrel.plans.portrait.visits import library_visit_fusion

__all__ = [
    "book_preferences",
    "borrowing_category_mix",
    "daily_behaviour_patterns",
    "entry_location_preference",
    "entry_time_frequency",
    "library_visit_fusion",
    "loan_time_distribution",
    "panoramic_portrait",
    "patron_group_cube",
    "portrait_feature_fusion",
    "portrait_incremental_refresh",
    "room_preference",
    "seat_usage_portrait",
]
