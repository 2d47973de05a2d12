"""Forecasts of each patron's entries, loans, seat time and most borrowed category."""

from carrel.plans.prediction.category import borrow_category_prediction
from carrel.plans.prediction.quarters import lstm_category_forecast
from carrel.plans.prediction.sequences import lstm_behaviour_forecast

__all__ = [
    "borrow_category_prediction",
    "lstm_behaviour_forecast",
    "lstm_category_forecast",
]
