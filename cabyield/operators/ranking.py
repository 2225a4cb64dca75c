"""Helpers for selecting the top-ranked rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.wall_clock import HOURS_PER_DAY


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each task before the shuffle, so full groups are not sent to one task.
    """
    ranked = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    )
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.expr("CAST(position AS BIGINT)")
    )


def busiest_hour() -> Column:
    """Aggregate hourly counts to the ``pickup_hour`` with the most trips, breaking ties by earliest hour."""
    return F.expr(f"max_by(pickup_hour, trip_count * {HOURS_PER_DAY} - pickup_hour)")
