"""Conversions between epoch milliseconds, wall-clock times and calendar periods.

Nothing here depends on the session time zone. The supported date range is that of Spark timestamps, about
292,000 years either side of the epoch. Out-of-range instants produce a null date instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    to_utc_timestamp,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_millis,
    when,
)

from tickloom.functions.numbers import as_column, integer_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EARLIEST_MS = -(2**63)
LATEST_MS = 2**63 - 1

NEW_YORK = "America/New_York"

# Bar granularities, as stored in the period_type column.
DAILY = "DAILY"
WEEKLY = "WEEKLY"
MONTHLY = "MONTHLY"
PERIOD_TYPES = (DAILY, WEEKLY, MONTHLY)

# Timestamps are stored as bigint microseconds. Leave a margin so that every calendar period fits in full.
_MAX_TIMESTAMP_MS = LATEST_MS // 1000
MAX_CALENDAR_MS = _MAX_TIMESTAMP_MS - 40 * DAY_MS

# 0001-01-02 and 9999-12-31 in UTC, which leaves room for any zone's offset.
_FOUR_DIGIT_YEARS_MS = (-62_135_510_400_000, 253_402_214_400_000)

# UTC offsets are within +/-18 hours. Quantising them to this step lets them fit in a bigint sort key.
_OFFSET_STEP_MS = 135_000
_OFFSET_SLOTS = 1000


def floor_to(time: Column | str, interval_ms: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_ms``, returning the minimum bigint on underflow."""
    time = as_column(time)
    min_multiple = EARLIEST_MS + -EARLIEST_MS % interval_ms
    return when(time < min_multiple, EARLIEST_MS).otherwise(
        time - pmod(time, lit(interval_ms))
    )


def ceil_to(time: Column | str, interval_ms: int) -> Column:
    """Round ``time`` up to a multiple of ``interval_ms``."""
    time = as_column(time)
    return try_add(time, (interval_ms - pmod(time, lit(interval_ms))) % interval_ms)


def in_calendar_range(time: Column | str) -> Column:
    return as_column(time).between(-MAX_CALENDAR_MS, MAX_CALENDAR_MS)


def in_four_digit_years(time: Column | str) -> Column:
    """Check whether ``time`` is in Python's date range. This bounds the distinct days and months held in memory."""
    return as_column(time).between(*_FOUR_DIGIT_YEARS_MS)


def wall_clock_ms(time: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as milliseconds since local 1970-01-01 00:00.

    Instants outside the calendar range use the UTC offset at the nearest boundary.
    """
    time = as_column(time)
    clamped = greatest(least(time, lit(MAX_CALENDAR_MS)), lit(-MAX_CALENDAR_MS))
    return try_add(
        unix_millis(from_utc_timestamp(timestamp_millis(clamped), zone)), time - clamped
    )


def wall_clock_date(local_ms: Column | str) -> Column:
    """Convert a :func:`wall_clock_ms` value to a date."""
    local_ms = as_column(local_ms)
    return date_from_unix_date(
        integer_divide(local_ms - pmod(local_ms, lit(DAY_MS)), DAY_MS).cast("int")
    )


def wall_clock_sort_key(local_ms: Column | str, time: Column | str) -> Column:
    """Build a bigint sort key equivalent to ordering by (wall-clock time, instant).

    Two instants share a wall-clock time only if their UTC offsets differ, so the offset breaks the tie.
    Unlike a struct, a bigint lets ``min_by`` and ``max_by`` use hash aggregation.
    """
    local_ms = as_column(local_ms)
    return local_ms * _OFFSET_SLOTS + integer_divide(
        as_column(time) - local_ms, _OFFSET_STEP_MS
    )


def local_time(time: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as a millisecond-precision TIMESTAMP_NTZ, or null if out of range."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return epoch + try_multiply(wall_clock_ms(time, zone), lit(1000)) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_date(time: Column | str, zone: str) -> Column:
    return wall_clock_date(
        wall_clock_ms(when(in_calendar_range(time), as_column(time)), zone)
    )


def local_month(time: Column | str, zone: str) -> Column:
    return trunc(local_date(time, zone), "month")


def day_start_ms(day: Column | str, zone: str) -> Column:
    """Return the start of ``day`` in ``zone`` as epoch milliseconds."""
    midnight = timestamp_millis(unix_date(day).cast("bigint") * DAY_MS)
    return unix_millis(to_utc_timestamp(midnight, zone))


def period_start(day: Column | str, period_type: str) -> Column:
    """Truncate ``day`` to the start of its daily, weekly or monthly period. Weeks start on Monday."""
    if period_type not in PERIOD_TYPES:
        raise ValueError(
            f"period type must be one of {PERIOD_TYPES}, not {period_type!r}"
        )
    if period_type == DAILY:
        return as_column(day)
    return trunc(day, "week" if period_type == WEEKLY else "month")


def previous_period_start(
    period_date: Column | str, period_type: Column | str
) -> Column:
    period_type = as_column(period_type)
    return (
        when(period_type == DAILY, date_sub(period_date, 1))
        .when(period_type == WEEKLY, date_sub(period_date, 7))
        .when(period_type == MONTHLY, add_months(period_date, -1))
    )
