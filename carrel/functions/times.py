"""Calendar fields and exact durations for timezone-naive timestamps.

Source timestamps have no time zone. `timestampdiff`, `date_trunc` and `date_format` would convert them through
the session time zone and shift any that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    date_format,
    date_sub,
    datediff,
    format_string,
    hour,
    lit,
    lpad,
    month,
    pmod,
    size,
    timestamp_add,
    to_date,
    trunc,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a naive datetime, or a date at midnight, to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_before(time_col: str, day: date) -> Column:
    """Check whether `time_col` is before the start of `day`. Supports Parquet predicate pushdown."""
    return col(time_col) < timestamp_ntz_literal(day)


def between(time_col: str, start: date, end: date) -> Column:
    """Check whether `time_col` is in the date range from `start` (inclusive) to `end` (exclusive)."""
    return ~is_before(time_col, start) & is_before(time_col, end)


def to_micros(time_col: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    time_col = col(time_col) if isinstance(time_col, str) else time_col
    return call_function(
        "div", time_col - timestamp_ntz_literal(EPOCH), lit(timedelta(microseconds=1))
    )


def from_micros(value: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return timestamp_add("MICROSECOND", value, timestamp_ntz_literal(EPOCH))


def slot_index(epoch_micros: Column, width: int) -> Column:
    """Return the index of the time slot containing `epoch_micros`, for slots of `width` microseconds."""
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(width)), lit(width)
    )


def weekday(time_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time_col) + 1


def week_start(time_col: Column | str) -> Column:
    """Return the Monday on or before `time_col`."""
    return date_sub(to_date(time_col), F.weekday(time_col))


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month containing `time_col`."""
    return trunc(to_date(time_col), "month")


def is_autumn(time_col: Column | str) -> Column:
    """Check whether `time_col` is in the autumn semester (August to January). All other months are spring."""
    return ~month(time_col).between(2, 7)


def semester(time_col: Column | str) -> Column:
    """Return a label such as '2024-spring' or '2024-autumn'. January belongs to the previous year's autumn."""
    year = F.year(time_col) - (month(time_col) == 1).cast("int")
    return concat(
        format_string("%04d", year),
        when(is_autumn(time_col), "-autumn").otherwise("-spring"),
    )


def calendar_buckets(time_col: str, *grains: str) -> dict[str, Column]:
    """Return the bucket label of `time_col` for each requested grain: hour, weekday, week, month or semester."""
    buckets = {
        "hour": lpad(hour(time_col).cast("string"), 2, "0"),
        "weekday": weekday(time_col).cast("string"),
        "week": week_start(time_col).cast("string"),
        "month": date_format(month_start(time_col), "yyyy-MM"),
        "semester": semester(time_col),
    }
    return {grain: buckets[grain] for grain in grains}


def count_distinct_days(time_col: Column | str) -> Column:
    """Aggregate: count distinct dates without an extra shuffle. State size is bounded by the date range."""
    return size(collect_set(to_date(time_col))).cast("long")


def days_until(day: date, time_col: Column | str) -> Column:
    """Return the number of calendar days from `time_col` to `day`."""
    return datediff(lit(day), to_date(time_col))


def exponential_decay(age: Column, half_life: float) -> Column:
    """Return a weight that is 1 at age 0 and halves every `half_life`."""
    return F.pow(lit(0.5), age / half_life)
