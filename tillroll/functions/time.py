"""Wall-clock time arithmetic.

Every timestamp is ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format``, ``unix_timestamp`` and
datetime literals convert through the session time zone and shift times that fall in a DST gap, so the
library uses these expressions instead.
"""

from calendar import SATURDAY
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    next_day,
    sequence,
    substring_index,
    timestamp_add,
    transform,
    when,
)

from tillroll.functions.logic import to_column

SECONDS_PER_DAY = 86_400


def timestamp_lit(value: date | datetime) -> Column:
    """Create a timestamp literal. A date is converted to midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(timestamp: Column | str) -> Column:
    return to_column(timestamp).cast("date")


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return cast_to_date(timestamp).cast("timestamp_ntz")


def ceil_to_date(timestamp: Column | str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add(
        cast_to_date(timestamp),
        (to_column(timestamp) > start_of_day(timestamp)).cast("int"),
    )


def shift_timestamp(timestamp: Column | str, amount: int, unit: str) -> Column:
    """Shift a timestamp by whole units. Unlike ``date_add``, this preserves the time of day."""
    return timestamp_add(unit, lit(amount), timestamp)


def is_in_effect(
    timestamp: Column, start_col: str = "valid_from", end_col: str = "valid_to"
) -> Column:
    """Check whether the timestamp is within an interval. Both bounds are inclusive; a null bound never matches."""
    return timestamp.between(col(start_col), col(end_col))


def sales_week(timestamp: Column | str = "week_end") -> Column:
    """Return the Saturday on or after the date, to align retail chains whose weeks end on other days."""
    return next_day(date_sub(cast_to_date(timestamp), 1), "SAT")


def sales_week_lit(week: date) -> Column:
    """Create a sales week literal. Reject any day but Saturday, as it would silently match no week."""
    if week.weekday() != SATURDAY:
        raise ValueError(
            f"A sales week is named by its Saturday, but {week} is a {week:%A}"
        )
    return lit(week)


def weeks_between(end: Column | str, start: Column | str) -> Column:
    return floor(datediff(end, start) / 7)


def dates_between(start: Column | str, end: Column | str, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    start, end = to_column(start), to_column(end)
    offsets = sequence(lit(0), datediff(end, start), lit(step_days))
    return when(
        start <= end, transform(offsets, lambda offset: date_add(start, offset))
    )


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (to_column(end) - to_column(start)).cast("long")


def hours_between(end: Column | str, start: Column | str) -> Column:
    return (to_column(end) - to_column(start)).cast("decimal(18, 6)").cast(
        "double"
    ) / 3600


def to_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 0001-01-01, so the result is never negative."""
    return seconds_between(timestamp, timestamp_lit(date.min))


def to_microseconds(timestamp: Column | str) -> Column:
    """Return microseconds since 0001-01-01."""
    return (
        (to_column(timestamp) - timestamp_lit(date.min)).cast("decimal(18, 6)")
        * 1_000_000
    ).cast("long")


def from_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. The inverse of ``to_seconds``."""
    return timestamp_add("SECOND", to_column(seconds), timestamp_lit(date.min))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Open-ended bounds are output as strings as pandas cannot hold year 9999."""
    return substring_index(to_column(timestamp).cast("string"), ".", 1)
