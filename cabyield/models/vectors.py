"""Helpers for array columns with one element per hour of the day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabyield.functions.wall_clock import HOURS_PER_DAY


def literal_vector(numbers: Iterable[float]) -> Column:
    """Return ``numbers`` as a literal array of doubles."""
    return _array(f"{float(number)!r}D" for number in numbers)


def sum_by_hour(value_expr: str) -> Column:
    """Aggregate ``value_expr`` into an array of sums by ``pickup_hour``, with zero for hours that have no rows."""
    return _array(
        f"sum(IF(pickup_hour = {hour}, {value_expr}, 0))"
        for hour in range(HOURS_PER_DAY)
    )


def vector_sum(vector_expr: str) -> Column:
    """Sum an array element-wise across rows. ``vector_expr`` may start with scalar factors, as in ``a * b * arr``."""
    return _array(f"sum({vector_expr}[{hour}])" for hour in range(HOURS_PER_DAY))


def _array(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
