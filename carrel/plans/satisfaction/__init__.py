"""Proxy metrics for satisfaction: renewals, book shortages and seat usage."""

from carrel.plans.satisfaction.lending import (
    book_shortage,
    renewal_satisfaction,
    unreturned_loans,
)
from carrel.plans.satisfaction.scores import satisfaction_scores
from carrel.plans.satisfaction.seats import seat_environment_issues

__all__ = [
    "book_shortage",
    "renewal_satisfaction",
    "satisfaction_scores",
    "seat_environment_issues",
    "unreturned_loans",
]
