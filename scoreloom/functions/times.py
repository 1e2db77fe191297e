"""Epoch-millisecond arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    make_date,
    pmod,
    timestamp_add,
    translate,
    weekday,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_TIME_TEXT = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_week(epoch_ms: Column) -> Column:
    """Return the Monday of the UTC week that contains the timestamp."""
    day = utc_day(epoch_ms)
    return date_sub(day, weekday(day))


def cohort_date(cohort: Column) -> Column:
    """Parse a ``yyyyMMdd`` string into a date."""
    parts = (cohort.substr(1, 4), cohort.substr(5, 2), cohort.substr(7, 2))
    return make_date(*(part.cast("int") for part in parts))


def format_epoch_ms(epoch_ms: Column, time_zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``, truncated to the second."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = timestamp_add("SECOND", floor_div(epoch_ms, SECOND_MS), epoch)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("string")


def stamp(timestamp_str: Column) -> Column:
    """Convert ``yyyy-MM-dd HH:mm:ss`` to ``yyyyMMddHHmmss``; return null for any other format."""
    return when(timestamp_str.rlike(_TIME_TEXT), translate(timestamp_str, "-: ", ""))


def truncate_stamp_to_day(compact_timestamp: Column) -> Column:
    """Truncate a ``yyyyMMddHHmmss`` timestamp to midnight."""
    return concat(compact_timestamp.substr(1, 8), lit("000000"))


def range_stamps(start_time: Column, end_time: Column) -> tuple[Column, Column]:
    """Return a time range's bounds as ``yyyyMMddHHmmss``, with the start truncated to midnight."""
    return truncate_stamp_to_day(stamp(start_time)), stamp(end_time)
