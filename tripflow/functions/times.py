"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers are
independent of the session time zone, and epoch conversions treat wall-clock time as UTC.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from tripflow.functions.text import matches_fully
from tripflow.services import TIMESTAMP_TYPE

TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_EPOCH = date(1970, 1, 1)


def time_literal(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(str(value)).cast(TIMESTAMP_TYPE)


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if the input is invalid."""
    return when(matches_fully(text, TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_TYPE))


def format_time(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(time.cast("string"), ".", 1)


def date_of(time: Column) -> Column:
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(date_of(time), "month")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # Measure from year 1 so the interval is never negative and the truncating cast rounds down.
    since_year_one = (time - time_literal(date.min)).cast("bigint")
    return since_year_one - int((_EPOCH - date.min).total_seconds())


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, time_literal(_EPOCH))


def floor_time(time: Column, seconds: int) -> Column:
    """Round down to a multiple of ``seconds`` since the epoch; 3600 truncates to the hour."""
    epoch = epoch_seconds(time)
    return from_epoch_seconds(epoch - pmod(epoch, lit(seconds)))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` after truncating both timestamps to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def within_days(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return (time >= time_literal(start_date)) & (
        time < time_literal(end_date + timedelta(days=1))
    )


def to_instant(time: Column, offset_seconds: int = 0) -> Column:
    """Convert a wall-clock time plus an offset to the zoned timestamp that watermarks require."""
    return timestamp_seconds(
        seconds_between(time_literal(_EPOCH), time) + offset_seconds
    )


def to_wall_clock(instant: Column, offset_seconds: int = 0) -> Column:
    """Convert a zoned timestamp back to wall-clock time, reversing :func:`to_instant`."""
    micros = unix_micros(instant) - offset_seconds * 10**6
    return timestamp_add("MICROSECOND", micros, time_literal(_EPOCH))
