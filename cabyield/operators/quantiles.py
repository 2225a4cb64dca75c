"""Exact order statistics from histograms.

Spark's built-in ``percentile`` collects a group's values in one task's memory. This module counts rows
by value in parallel and sorts only the resulting histogram. For high-cardinality values, a first pass
counts coarse bins and a second refines only the bins that contain the required ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    count_col: str = "trip_count",
) -> DataFrame:
    """Add each value's rank range, ``rank_before`` (exclusive) to ``last_rank`` (inclusive), and ``group_size``."""
    group_window = Window.partitionBy(*group_keys)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "last_rank": F.sum(count_col).over(running_window),
            "group_size": F.sum(count_col).over(full_window),
        }
    )
    return ranked.withColumn("rank_before", F.expr(f"last_rank - {count_col}"))


def spans(rank: str) -> Column:
    """Build a predicate matching the ranked histogram row that contains the given 1-based rank."""
    return F.expr(f"({rank}) > rank_before AND ({rank}) <= last_rank")


def value_at_rank(value_col: str, rank: str) -> Column:
    """Return an aggregate expression for the value at ``rank`` in a ranked histogram."""
    return F.max(F.when(spans(rank), F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for a linearly interpolated percentile of a ranked histogram."""
    lower, upper = (
        value_at_rank(value_col, rank) for rank in _neighbour_ranks(percent)
    )
    return lower + (upper - lower) * F.expr(
        f"({percent} * (max(group_size) - 1)) % 100 / 100"
    )


def contains_percentile(percents: Sequence[int]) -> Column:
    """Build a predicate matching the ranked histogram rows needed for any of the given percentiles."""
    return F.greatest(
        *(spans(rank) for percent in percents for rank in _neighbour_ranks(percent))
    )


def refine_bins(
    df: DataFrame, bins: DataFrame, bin_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a ranked histogram of ``value_col`` within selected bins of a coarser ranked histogram.

    ``bin_keys`` are the grouping keys plus the bin column, which must be non-decreasing in ``value_col``.
    """
    binned_rows = df.join(
        bins.select(*bin_keys, "rank_before", "group_size"), list(bin_keys)
    )
    counts = binned_rows.groupBy(
        *bin_keys, "rank_before", "group_size", value_col
    ).count()
    rank_within_bin = F.sum("count").over(
        Window.partitionBy(*bin_keys).orderBy(value_col)
    )
    ranked = counts.withColumn("last_rank", F.col("rank_before") + rank_within_bin)
    return ranked.withColumn("rank_before", F.expr("last_rank - count"))


def _neighbour_ranks(percent: int) -> tuple[str, str]:
    lower = f"1 + ({percent} * (group_size - 1)) DIV 100"
    return lower, f"least({lower} + 1, group_size)"
