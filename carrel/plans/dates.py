"""Default job dates. Every job takes its date as an argument; 'before' a date means before 00:00 on that date."""

from datetime import date, timedelta

# End date of the dataset (a Monday).
AS_OF = date(2025, 6, 2)

# Train/test cutoffs (all Mondays): models train on records before the cutoff and are evaluated on the rest.
FORECAST_CUTOFF = AS_OF - timedelta(weeks=2)
PREDICTION_CUTOFF = AS_OF - timedelta(weeks=4)
BACKTEST_CUTOFF = AS_OF - timedelta(weeks=8)
BORROWING_CUTOFF = AS_OF - timedelta(weeks=13)
SEMESTER_CUTOFF = AS_OF - timedelta(weeks=26)

# Last publication year included in the training data for collaboration models.
LAST_TRAINING_YEAR = 2022


def semester_start(day: date) -> date:
    """Return the start date of the semester containing `day`: 1 February or 1 August."""
    starts = [date(day.year - 1, 8, 1), date(day.year, 2, 1), date(day.year, 8, 1)]
    return max(start for start in starts if start <= day)


def next_semester_start(day: date) -> date:
    """Return the start date of the semester after the one containing `day`."""
    return semester_start(semester_start(day) + timedelta(weeks=30))


def year_before(first_of_month: date) -> date:
    """Return the first day of the same month in the previous year."""
    return first_of_month.replace(year=first_of_month.year - 1)
