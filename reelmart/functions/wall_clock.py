"""Date and time expressions for timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``timestamp_ntz`` using the session
time zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    trunc,
    weekday,
    when,
    year,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# English weekday and month labels, in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def date_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _column(timestamp).cast("date")


def year_of(timestamp: Column | str) -> Column:
    """Return the calendar year as a bigint."""
    return year(date_of(timestamp)).cast("long")


def hour_of(timestamp: Column | str) -> Column:
    """Return the hour of day (0 to 23) as a bigint."""
    return F.hour(timestamp).cast("long")


def _days_and_micros(timestamp: Column | str) -> tuple[Column, Column]:
    """Split epoch time into whole days and remaining microseconds, both negative before 1970."""
    elapsed = _column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")
    days = elapsed.cast("interval day")
    # Casting an interval truncates to whole seconds, so scale it first to keep the microseconds.
    return days.cast("long"), ((elapsed - days) * SECOND).cast("long")


def time_of_day(timestamp: Column | str) -> Column:
    """Return microseconds since midnight."""
    _, micros = _days_and_micros(timestamp)
    return pmod(micros, lit(DAY))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    days, micros = _days_and_micros(timestamp)
    return days * DAY + micros


def floor_divide(micros: Column | str, unit: int) -> Column:
    """Floor-divide ``micros`` by ``unit`` using exact integer arithmetic."""
    micros = _column(micros)
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def timestamp_from_date(date: Column | str, micros: Column | str) -> Column:
    """Return the timestamp ``micros`` microseconds after midnight on ``date``."""
    one_microsecond = expr("INTERVAL '0.000001' SECOND")
    return _column(date).cast("timestamp_ntz") + one_microsecond * _column(micros)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_from_date(date_of(timestamp), hour_of(timestamp) * HOUR)


def week_start(timestamp: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(date_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(timestamp), "month")


def label_at(labels: Sequence[str], index: Column) -> Column:
    """Look up a label by 1-based index; null if the index is null."""
    return get(lit(list(labels)), (index - 1).cast("int"))


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number (1 to 12)."""
    return label_at(MONTHS, _column(month))


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the actual calendar weekday."""
    return label_at(WEEKDAYS, weekday(date_of(timestamp)) + 1)


def am_pm(hour: Column) -> Column:
    """Return ``AM`` before noon and ``PM`` otherwise, including for a null hour."""
    return when(hour < 12, "AM").otherwise("PM")
