"""Helpers for ``YYYY-MM`` months in job parameters and column expressions."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
PUBLICATION_LAG_MONTHS = 2


class InvalidMonthError(ValueError):
    """Raised when a month or month range is not valid for loading."""


def today() -> date:
    """Return the current date in UTC, the scheduler's time zone."""
    return datetime.now(timezone.utc).date()


def month_of(day: date) -> str:
    """Format ``day`` as ``YYYY-MM``."""
    return f"{day.year:04d}-{day.month:02d}"


def first_day(month: str) -> date:
    """Return the first day of the month."""
    return date.fromisoformat(f"{month}-01")


def add_months(month: str, offset: int) -> str:
    """Add ``offset`` months to ``month``. The offset may be negative."""
    year, index = divmod(_month_ordinal(month) + offset, 12)
    return f"{year:04d}-{index + 1:02d}"


def validate_month_format(month: str | None) -> str:
    """Return ``month`` after checking that it exactly matches ``YYYY-MM``, which makes it safe in paths."""
    if month is None or not re.fullmatch(MONTH_PATTERN, month):
        raise InvalidMonthError(f"{month!r} is not a month of the form YYYY-MM")
    return month


def validate_month(month: str, run_date: date | None = None) -> str:
    """Return ``month`` if it is well-formed and has begun by ``run_date`` (default: today)."""
    if validate_month_format(month) > month_of(run_date or today()):
        raise InvalidMonthError(f"{month} has not begun yet")
    return month


def target_month(run_date: date, override: str | None = None) -> str:
    """Return the month to load: the override if given, otherwise the latest published month."""
    return validate_month(
        override or add_months(month_of(run_date), -PUBLICATION_LAG_MONTHS), run_date
    )


def month_range(start: str, end: str) -> list[str]:
    """Validate both bounds and return all months from ``start`` to ``end`` inclusive."""
    if validate_month(start) > validate_month(end):
        raise InvalidMonthError(f"the range starts at {start}, after its end {end}")
    return [
        add_months(start, offset)
        for offset in range(_month_ordinal(end) - _month_ordinal(start) + 1)
    ]


def is_month(column: str) -> Column:
    """Check whether the entire value matches ``YYYY-MM``. A trailing newline is rejected."""
    return F.col(column).rlike(rf"\A{MONTH_PATTERN}\z")


def month_label(day: str) -> Column:
    """Format a date column as ``YYYY-MM``."""
    return F.expr(f"date_format({day}, 'yyyy-MM')")


def month_number(month: str) -> Column:
    """Convert a month to an ordinal that increases by one each month."""
    return F.expr(
        f"CAST(substring_index({month}, '-', 1) AS BIGINT) * 12 + CAST(right({month}, 2) AS BIGINT) - 1"
    )


def falls_in_month(day: str, month: str) -> Column:
    """Check whether a date falls in the given month."""
    return F.expr(f"trunc({day}, 'MM') = try_cast({month} AS DATE)")


def _month_ordinal(month: str) -> int:
    year, month_of_year = month.split("-")
    return int(year) * 12 + int(month_of_year) - 1
