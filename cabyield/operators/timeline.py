"""Order-dependent event operations, partitioned into time blocks to avoid skew from hot keys.

Events store their timestamp in microseconds as ``at``. Each block is processed independently, and one
summary row per block carries state across blocks. Callers pre-aggregate events with the same
timestamp, so duplicate rows cannot inflate a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabyield.functions.exact import sum_columns
from cabyield.functions.wall_clock import DAY, HOUR, MINUTE, floor_micros
from cabyield.session import core_count, estimated_bytes

# Block width by maximum input size in bytes. Larger inputs use one-minute blocks.
_BLOCK_WIDTH_BY_MAX_BYTES = {32 * 2**20: DAY, 32 * 2**30: HOUR}

# About 200,000 stored trips, whose events expand to roughly 40x this size during aggregation.
_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS = 2**15
# Estimates this large mean that Spark does not know the size.
_UNKNOWN_BYTES = 2**50


def choose_block_width(trips: DataFrame) -> int:
    """Choose a width that gives small blocks, but far fewer blocks than events. Affects performance only."""
    size_bytes = estimated_bytes(trips)
    return next(
        (
            width
            for max_bytes, width in _BLOCK_WIDTH_BY_MAX_BYTES.items()
            if size_bytes <= max_bytes
        ),
        MINUTE,
    )


def task_count(trips: DataFrame) -> int:
    """Return the number of tasks needed to aggregate and sort events in memory. Affects performance only."""
    spark = trips.sparkSession
    size_bytes = estimated_bytes(trips)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = (
        ceil(size_bytes / _BYTES_PER_TASK)
        if size_bytes < _UNKNOWN_BYTES
        else shuffle_partitions
    )
    return max(
        core_count(spark), min(target_tasks, max(shuffle_partitions, _MAX_TASKS))
    )


def floor_to_block(width: int) -> Column:
    """Return the start of the block containing ``at``.

    The column is made non-nullable. Otherwise a join on it would add a null filter to only one side,
    preventing the two sides from reusing their upstream shuffles.
    """
    return F.coalesce(floor_micros("at", width), F.lit(0)).alias("block")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_next_marker(
    timeline: DataFrame,
    key: str,
    tolerance: int,
    width: int,
    totals: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Add ``next_at``, the first strictly later marker with the same key, using a single-pass forward as-of join.

    ``timeline`` contains events and markers, distinguished by ``is_marker``. Events that differ only in the
    ``totals`` columns are summed. ``next_at`` is null unless it is less than ``tolerance`` microseconds
    after the event. Events and markers are sorted together rather than joined pairwise. To match across
    block boundaries, markers are replicated to earlier blocks within the tolerance, where the replicas are
    reduced to the earliest one before sorting.

    Most events are distinct, so map-side aggregation would hold an entire input split in memory. They are
    first repartitioned across ``num_tasks`` tasks, salted by input partition ID. Duplicates of a row are
    therefore pre-aggregated in parallel before their block is shuffled to a single task.
    """
    num_tasks = num_tasks or task_count(timeline)
    start = F.when(
        F.col("is_marker"), floor_micros(f"at - {tolerance}", width)
    ).otherwise(floor_micros("at", width))
    replicated = timeline.filter(
        ~F.col("is_marker") | F.col(key).isNotNull()
    ).withColumn(
        "block", F.explode(F.sequence(start, floor_micros("at", width), F.lit(width)))
    )
    group_cols = [name for name in timeline.columns if name not in ("at", *totals)]

    def aggregate_events(events: DataFrame, *salt: str) -> DataFrame:
        clamped_at = F.expr(f"least(at, block + {width}) AS place")
        grouped = events.repartition(num_tasks, key, "block", *salt).groupBy(
            *group_cols, "block", clamped_at, *salt
        )
        return grouped.agg(F.expr("min(at) AS at"), *sum_columns(*totals)).drop("place")

    aggregated = aggregate_events(
        aggregate_events(
            replicated.withColumn("reader", F.spark_partition_id()), "reader"
        )
    )
    # Events sort before markers with the same timestamp, so only strictly later markers are in the frame.
    desc_window = Window.partitionBy(key, "block").orderBy(F.desc("at"), "is_marker")
    return (
        aggregated.withColumn(
            "next_at",
            F.expr("min(IF(is_marker, at, NULL))").over(cumulative_window(desc_window)),
        )
        .filter("NOT is_marker")
        .selectExpr(
            *timeline.columns,
            f"IF(next_at - at < {tolerance}, next_at, NULL) AS next_at",
        )
        .drop("is_marker")
    )
