"""Exact fixed-point arithmetic on amounts with two decimal places.

Amounts are converted to integer cents before summing, so totals do not depend on partitioning.
Ratios are rounded with integer arithmetic, so 1.005 rounds to 1.01 although no double equals 1.005.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors from ratios of stored units (cents, hundredths of a mile, seconds) to reporting units.
FROM_TENTHS = Fraction(1, 10)
FROM_HUNDREDTHS = Fraction(1, 100)
TO_PERCENT = Fraction(100)
TO_MINUTES = Fraction(1, 60)
TO_HOURS = Fraction(1, 3600)
TO_DOLLARS_PER_HOUR = FROM_HUNDREDTHS / TO_HOURS


def to_hundredths(amount: str) -> Column:
    """Convert dollars to integer cents, or miles to integer hundredths. NaN becomes null."""
    return F.expr(f"CAST(rint(nanvl({amount}, NULL) * 100) AS BIGINT)")


def dollars(cents: str) -> Column:
    """Convert cents to dollars, treating null (such as an empty sum) as 0."""
    return F.expr(f"coalesce({cents}, 0) / 100")


def hourly_rate(cents: str = "total_cents", seconds: str = "seconds") -> Column:
    """Return unrounded dollars per hour, or null if the duration is zero."""
    return F.expr(f"({cents}) * {TO_DOLLARS_PER_HOUR}D / nullif({seconds}, 0)")


def rounded_divide(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    The denominator must be non-negative; zero returns null.
    """
    return F.expr(_rounded_divide_sql(numerator, denominator))


def rounded_ratio(
    numerator: str, denominator: str, factor: Fraction, decimals: int
) -> Column:
    """Compute ``factor * numerator / denominator`` for two integer sums, rounded exactly to ``decimals`` places.

    The sums are widened to decimals first, because scaling a sum over trillions of trips would
    overflow 64 bits.
    """
    scale = factor * 10**decimals
    scaled_ratio_sql = _rounded_divide_sql(
        f"CAST({numerator} AS DECIMAL(20, 0)) * {scale.numerator}",
        f"CAST({denominator} AS DECIMAL(20, 0)) * {scale.denominator}",
    )
    return F.expr(f"({scaled_ratio_sql}) / {10**decimals}")


def rounded_hourly_rate(cents: str = "total_cents", seconds: str = "seconds") -> Column:
    """Return dollars per hour, rounded exactly to the cent."""
    return rounded_ratio(cents, seconds, TO_DOLLARS_PER_HOUR, 2)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def _rounded_divide_sql(numerator: str, denominator: str) -> str:
    rounding_offset = f"IF(({numerator}) < 0, -1, 1) * ({denominator})"
    return f"(2 * ({numerator}) + {rounding_offset}) DIV IF(({denominator}) = 0, NULL, 2 * ({denominator}))"
