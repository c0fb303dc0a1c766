"""Calendar arithmetic. Times are local clock times, and no result depends on the session's time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    getbit,
    lit,
    substring,
    trunc,
    weekday,
)

_MICROSECOND = timedelta(microseconds=1)

# A Monday before any real time, so that period numbers are never negative and weeks start on Mondays.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def month_start(day: Column) -> Column:
    """The first day of the month."""
    return trunc(day, "month")


def format_month(day: Column) -> Column:
    """The month as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return date_sub(day, weekday(day))


def format_short_date(day: Column) -> Column:
    """The day like ``2/01/2024``."""
    return date_format(day, "d/MM/yyyy")


def day_bit(day: Column) -> Column:
    """The day as one bit of its month's calendar. ``bit_or`` merges calendars and ignores repeats."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def has_day(calendar: Column, number: Column) -> Column:
    """True if day ``number`` is in a calendar made of :func:`day_bit` values."""
    return getbit(calendar, number - 1) == 1


def period_number(time: Column, length: timedelta) -> Column:
    """The number of the fixed-length period that holds a date or time."""
    return call_function(
        "div", time.cast("timestamp_ntz") - expr(_EPOCH), interval_literal(length)
    )


def period_start(number: Column, length: timedelta) -> Column:
    """The time at which a period numbered by :func:`period_number` starts."""
    return expr(_EPOCH) + interval_literal(length) * number


def interval_literal(length: timedelta) -> Column:
    """The length of time as a literal."""
    return expr(f"INTERVAL {length // _MICROSECOND} MICROSECONDS")


def send_time_columns(run_time: datetime) -> list[Column]:
    """The hour, time and date columns with which written campaigns are stamped."""
    formats = {"hora_envio": "%H", "hora_real": "%H:%M", "fecha_envio": "%d/%m/%Y"}
    return [
        lit(run_time.strftime(pattern)).alias(name) for name, pattern in formats.items()
    ]
