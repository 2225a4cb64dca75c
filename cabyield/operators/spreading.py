"""Skew-aware repartitioning for writes partitioned by pickup date.

Writing without a shuffle would create a small file for every task and day, while repartitioning by
day alone would send a skewed day to a single task. Days are therefore assigned to tasks by row
count: small days share a task, and large days are split across tasks in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.operators.joins import broadcast_if_within_limit, join_null_safe
from cabyield.session import core_count
from cabyield.sources.schemas import BIGINT, DATE, columns
from cabyield.sources.tables import values

# Row count per pickup date; the None key represents an unknown date.
DaySizes = Mapping[date | None, int]

# Each task sorts all its rows before writing, at up to 300 bytes per row, and keeping days intact can
# double its load. Within these bounds, the task count equals the core count.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 500_000

# Creating a file takes about as long as writing this many rows.
_FILE_COST_IN_ROWS = 10_000
_TASK_ASSIGNMENT_SCHEMA = columns(
    pickup_date=DATE, first_task=BIGINT, task_count=BIGINT
)


def rows_per_day(rows: DataFrame) -> DaySizes:
    """Collect row counts per ``pickup_date``. The result size is bounded by the number of distinct dates."""
    return dict(rows.groupBy("pickup_date").count().collect())


def day_counts(max_days: int) -> Column:
    """Aggregate to (``pickup_date``, row count) pairs. Exact for up to ``max_days`` days, as each has its own counter."""
    num_counters = max(max_days, 1)
    return F.expr(f"approx_top_k(pickup_date, {num_counters}, {num_counters})")


def weighted_median_day_size(sizes: Collection[int]) -> int:
    """Return the row-weighted median day size, which is robust to many sparse days or one unusually large day."""
    sorted_sizes, total = sorted(sizes), sum(sizes)
    return next(
        (
            size
            for size, cumulative in zip(sorted_sizes, accumulate(sorted_sizes))
            if 2 * cumulative >= total
        ),
        0,
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed when each task must hold its rows in memory."""
    usable_cores = min(core_count(spark), 1 + row_count // MIN_ROWS_PER_TASK)
    return max(usable_cores, ceil(row_count / MAX_ROWS_PER_TASK))


def repartition_by_day(
    rows: DataFrame, sizes: DaySizes, pickup_time_col: str
) -> DataFrame:
    """Shuffle ``rows`` into balanced partitions that hold whole days or parts of one large day.

    ``sizes`` may be approximate or incomplete; they affect only the balance. Large days are salted with a hash
    of ``pickup_time_col`` and the input partition id, which also spreads duplicate rows. Both are stable
    across task retries, so a retry cannot drop or duplicate rows.
    """
    costs = {day: sizes[day] + _FILE_COST_IN_ROWS for day in sorted(sizes, key=str)}
    total_cost = sum(costs.values())
    num_tasks = estimate_task_count(rows.sparkSession, total_cost)
    assignments = [
        (day, offset * num_tasks // total_cost, ceil(cost * num_tasks / total_cost))
        for (day, cost), offset in zip(
            costs.items(), accumulate(costs.values(), initial=0)
        )
    ]
    assignments_df = broadcast_if_within_limit(
        values(rows.sparkSession, assignments, _TASK_ASSIGNMENT_SCHEMA),
        len(assignments),
    )
    salt_sql = f"pmod(xxhash64({pickup_time_col}, spark_partition_id()), task_count)"
    task_id = F.expr(
        f"CAST(coalesce(first_task + {salt_sql}, spark_partition_id()) AS INT)"
    )
    assigned_rows = join_null_safe(
        rows, assignments_df, ["pickup_date"], "left"
    ).withColumn("task", task_id)
    return assigned_rows.repartitionById(num_tasks, "task").drop(
        "task", "first_task", "task_count"
    )
