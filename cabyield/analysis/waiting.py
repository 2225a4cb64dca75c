"""Estimate idle time between fares, which meters do not record, from the order of pickups and dropoffs.

``width`` is the length of the time blocks used to partition the data (``operators.timeline``). It is
chosen automatically unless specified, and does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, sum_columns
from cabyield.functions.wall_clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    date_of,
    floor_micros,
    from_micros,
    to_micros,
)
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.operators.enrichment import EARNINGS_TOTALS, trip_ends
from cabyield.operators.timeline import (
    before,
    floor_to_block,
    choose_block_width,
    cumulative_window,
    task_count,
    with_next_marker,
)

# A cab is assumed to have left if no pickup occurs within this time.
MAX_WAIT_SECONDS = 3600


def next_pickup_wait(trips: DataFrame, width: int | None = None) -> DataFrame:
    """Summarize the wait until any cab's next pickup at the same location, by dropoff location and hour."""
    return (
        _compute_dropoff_waits(trips, width)
        .filter("location_id IS NOT NULL")
        .groupBy(
            F.expr("location_id AS do_location_id"),
            F.expr(f"pmod(at, {DAY}) DIV {HOUR} AS dropoff_hour"),
        )
        .agg(
            F.expr("sum(trip_count) AS dropoffs"),
            F.expr("sum(IF(wait IS NULL, trip_count, 0)) AS stranded"),
            F.expr(
                "sum(wait * trip_count) / 60 / sum(IF(wait IS NULL, NULL, trip_count)) AS avg_wait_min"
            ),
            F.expr("max(wait) / 60 AS max_wait_min"),
        )
    )


def wait_adjusted_earnings(
    trips: DataFrame, min_trips: int = MIN_TRIPS, width: int | None = None
) -> DataFrame:
    """Compute hourly rates by pickup location and hour, adjusted for the wait at each trip's dropoff location."""
    location_hour_totals = (
        _compute_dropoff_waits(trips, width, "pu_location_id", "pickup_hour")
        .filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            *sum_columns(*EARNINGS_TOTALS),
            F.expr(f"sum(coalesce(wait, {MAX_WAIT_SECONDS}) * trip_count) AS waited"),
        )
    )
    return location_hour_totals.filter(F.col("trip_count") >= min_trips).select(
        "pu_location_id",
        "pickup_hour",
        "trip_count",
        F.expr("waited / 60 / trip_count AS avg_wait_min"),
        hourly_rate().alias("earnings_per_hour"),
        hourly_rate(seconds="seconds + waited").alias("adjusted_per_hour"),
    )


def zone_queue_wait(trips: DataFrame, width: int | None = None) -> DataFrame:
    """Model each location as a FIFO queue of cabs that starts empty every day.

    No simulation is needed. The running balance (dropoffs minus pickups) reaches a new minimum exactly when
    a pickup finds the queue empty, so queue length is the balance minus its running minimum. The cabs served
    are the day's earliest arrivals, and their total wait is their summed departure times minus arrival times.
    """
    day_keys = ["location_id", "queue_date"]
    event_counts = (
        trip_ends(trips)
        .filter("location_id IS NOT NULL")
        .groupBy(
            "location_id",
            date_of("at").alias("queue_date"),
            F.pmod(to_micros("at"), F.lit(DAY)).alias("at"),
        )
        .agg(
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
            F.expr("count_if(is_pickup) AS pickups"),
        )
        .select("*", floor_to_block(width or choose_block_width(trips)))
    )
    block_window = Window.partitionBy(*day_keys, "block").orderBy("at")
    running_totals = event_counts.withColumns(
        {
            "balance": F.expr("sum(dropoffs - pickups)").over(
                cumulative_window(block_window)
            ),
            "arrived": F.sum("dropoffs").over(cumulative_window(block_window)),
        }
    )
    events = (
        running_totals.withColumn("lowest", F.min("balance").over(before(block_window)))
        .join(_queue_at_block_start(running_totals, day_keys), [*day_keys, "block"])
        .selectExpr(
            "*",
            "start_balance + balance + pickups - least(start_lowest, start_balance + lowest) AS waiting",
            "least(pickups, waiting) AS leaving",
            "greatest(0, least(dropoffs, left_to_serve - (arrived - dropoffs))) AS will_be_served",
        )
    )
    total_wait = "sum(double(at) * (leaving - will_be_served))"
    return events.groupBy(*day_keys).agg(
        *sum_columns("dropoffs", "pickups"),
        F.expr("sum(leaving) AS served"),
        F.expr("max(waiting) AS longest_queue"),
        F.expr(f"{total_wait} / {MINUTE} / nullif(sum(leaving), 0) AS avg_wait_min"),
    )


def trips_in_progress(trips: DataFrame, width: int | None = None) -> DataFrame:
    """Compute started and active trip counts, peak concurrency and total trip time for each clock hour.

    Each trip is split at hour boundaries, at most thirteen times, so hours can be processed independently.
    """
    hours = F.sequence(
        floor_micros("start", HOUR), floor_micros("end - 1", HOUR), F.lit(HOUR)
    )
    boundary_events = f"stack(2, greatest(start - hour, 0), 1, least(end - hour, {HOUR}), -1) AS (at, step)"
    event_counts = (
        trips.select(
            to_micros("pickup_at").alias("start"), to_micros("dropoff_at").alias("end")
        )
        .withColumn("hour", F.explode(hours))
        .selectExpr("hour", "start >= hour AS is_first_hour", boundary_events)
        .groupBy("hour", "at")
        .agg(
            F.expr("sum(step) AS change"),
            F.expr("count_if(step > 0 AND is_first_hour) AS trips_started"),
            F.expr("count_if(step > 0) AS trips_active"),
        )
        .select("*", floor_to_block(width or choose_block_width(trips)))
    )
    block_totals = (
        event_counts.withColumn(
            "level",
            F.sum("change").over(
                cumulative_window(Window.partitionBy("hour", "block").orderBy("at"))
            ),
        )
        .groupBy("hour", "block")
        .agg(
            *sum_columns("change", "trips_started", "trips_active"),
            F.expr("max(level) AS highest"),
            F.expr("sum(double(at) * -change) AS busy"),
        )
    )
    concurrency_at_block_end = F.sum("change").over(
        cumulative_window(Window.partitionBy("hour").orderBy("block"))
    )
    return (
        block_totals.withColumn(
            "peak", concurrency_at_block_end + F.expr("highest - change")
        )
        .groupBy("hour")
        .agg(
            *sum_columns("trips_started", "trips_active"),
            F.expr("max(peak) AS peak_trips"),
            F.expr(f"sum(busy) / {HOUR} AS busy_hours"),
        )
        .select(
            from_micros("hour").alias("hour_start"),
            "trips_started",
            "trips_active",
            "peak_trips",
            "busy_hours",
        )
    )


def _compute_dropoff_waits(
    trips: DataFrame, width: int | None, *keys: str
) -> DataFrame:
    """Aggregate earnings by dropoff location, timestamp and ``keys``, adding the ``wait`` until the next pickup there.

    The wait is truncated to whole seconds, and is null if no pickup occurs within ``MAX_WAIT_SECONDS``.
    """
    timeline = trip_ends(trips, "total_cents", "seconds", *keys).select(
        F.col("is_pickup").alias("is_marker"),
        "location_id",
        to_micros("at").alias("at"),
        *(F.when(~F.col("is_pickup"), F.col(key)).alias(key) for key in keys),
        F.lit(1).alias("trip_count"),
        "total_cents",
        "seconds",
    )
    lookahead = (MAX_WAIT_SECONDS + 1) * SECOND
    # When the block width equals the lookahead, each pickup is replicated only once.
    dropoffs = with_next_marker(
        timeline,
        "location_id",
        lookahead,
        width or lookahead,
        EARNINGS_TOTALS,
        task_count(trips),
    )
    return dropoffs.withColumn("wait", F.expr(f"(next_at - at) DIV {SECOND}"))


def _queue_at_block_start(events: DataFrame, day: list[str]) -> DataFrame:
    """Compute each block's initial state: the day's balance, its minimum so far, and the later arrivals to be served."""
    block_totals = events.groupBy(*day, "block").agg(
        *sum_columns("dropoffs", "pickups"), F.expr("min(balance) AS dip")
    )
    day_window = Window.partitionBy(*day).orderBy("block")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_balance = F.expr("min(start_balance + dip)")
    zero = F.lit(0)
    total_served = F.sum("pickups").over(full_day_window) + F.least(
        zero, min_balance.over(full_day_window)
    )
    start_balance = F.coalesce(
        F.expr("sum(dropoffs - pickups)").over(before(day_window)), zero
    )
    return block_totals.withColumn("start_balance", start_balance).select(
        *day,
        "block",
        "start_balance",
        F.least(zero, min_balance.over(before(day_window))).alias("start_lowest"),
        (
            total_served - F.coalesce(F.sum("dropoffs").over(before(day_window)), zero)
        ).alias("left_to_serve"),
    )
