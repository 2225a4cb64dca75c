"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone.

``timestamp_diff`` and ``date_trunc`` convert these values through the session time zone, which shifts
trips near DST transitions. These functions use the stored microsecond value instead, which is also
several times cheaper per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# With an explicit format, Spark converts between its two timestamp types without a time zone adjustment.
_TIMESTAMP_FORMAT = "'yyyy-MM-dd HH:mm:ss'"


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return F.expr(_micros_sql(timestamp))


def from_micros(micros: str) -> Column:
    """Convert microseconds to a wall-clock timestamp. Inverse of :func:`to_micros`."""
    return F.expr(f"to_timestamp_ntz(timestamp_micros({micros}), {_TIMESTAMP_FORMAT})")


def floor_micros(micros: str, interval: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval`` microseconds."""
    return F.expr(_floor_sql(micros, interval))


def floor_time(timestamp: str, interval: int) -> Column:
    """Truncate a timestamp to the minute, hour or other period of ``interval`` microseconds."""
    return from_micros(_floor_sql(_micros_sql(timestamp), interval))


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"({_micros_sql(end)} - {_micros_sql(start)}) DIV {SECOND}")


def date_of(timestamp: str) -> Column:
    """Extract the calendar date from a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST({_floor_sql(_micros_sql(timestamp), DAY)} DIV {DAY} AS INT))"
    )


def hour_of(timestamp: str) -> Column:
    """Extract the hour of the day, 0 to 23."""
    return F.expr(f"pmod({_micros_sql(timestamp)}, {DAY}) DIV {HOUR}")


def hour_of_week(timestamp: str) -> Column:
    """Return the number of whole hours since Monday 00:00, 0 to 167."""
    monday_before_epoch = -3 * DAY
    return F.expr(
        f"pmod({_micros_sql(timestamp)} - ({monday_before_epoch}), {7 * DAY}) DIV {HOUR}"
    )


def weekday_name(days_since_monday: str) -> Column:
    """Return the English name of weekday 0 (Monday) to 6 (Sunday)."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return F.expr(f"get(array({names}), CAST({days_since_monday} AS INT))")


def _micros_sql(timestamp: str) -> str:
    return f"unix_micros(to_timestamp_ltz({timestamp}, {_TIMESTAMP_FORMAT}))"


def _floor_sql(micros: str, interval: int) -> str:
    return f"(({micros}) - pmod({micros}, {interval}))"
