"""Demand time series and forecasts for gates, rooms and book categories."""

from carrel.plans.forecasting.backtest import forecast_backtest, forecast_model_accuracy
from carrel.plans.forecasting.demand import daily_demand_series, resource_demand_trends
from carrel.plans.forecasting.forecasts import (
    additive_seat_forecast,
    arima_entry_forecast,
    college_study_forecast,
)
from carrel.plans.forecasting.reading_need import reading_need_forecast
from carrel.plans.forecasting.semesters import semester_demand_forecast

__all__ = [
    "additive_seat_forecast",
    "arima_entry_forecast",
    "college_study_forecast",
    "daily_demand_series",
    "forecast_backtest",
    "forecast_model_accuracy",
    "reading_need_forecast",
    "resource_demand_trends",
    "semester_demand_forecast",
]
