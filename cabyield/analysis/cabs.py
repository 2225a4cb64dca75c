"""Per-cab earnings, accounting for idle time, based on the cab ids in the meter feed.

Spare meters share one id, so a single ``cab_id`` can have any number of overlapping fares. To handle this skew,
each cab is partitioned into time blocks of ``width`` (``operators.timeline``). The width does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import dollars, hourly_rate, sum_columns
from cabyield.functions.validity import MIN_SECONDS
from cabyield.functions.wall_clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_micros,
    from_micros,
    to_micros,
)
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.operators.timeline import (
    before,
    floor_to_block,
    choose_block_width,
    cumulative_window,
)

# An idle gap longer than this starts a new shift.
MAX_SHIFT_GAP = 6 * HOUR

_BLOCK_KEYS = ["cab_id", "block"]
# Fixed-point scale: fares accrue an integer number of these units per microsecond, so sums are exact.
_UNITS_PER_CENT = "1E18D"


def cab_shifts(feed: DataFrame, width: int | None = None) -> DataFrame:
    """Sessionize each cab's fares into shifts, with fare counts, idle time and earnings per paid and on-duty hour."""
    fares = _get_latest_fares(feed).select(
        "*", floor_to_block(width or choose_block_width(feed))
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("at")
    cab_window = Window.partitionBy("cab_id").orderBy("block")
    block_state = fares.groupBy(*_BLOCK_KEYS).agg(F.expr("max(fare.end) AS end"))
    block_state = block_state.select(
        *_BLOCK_KEYS, F.max("end").over(before(cab_window)).alias("busy_before_block")
    )
    gap = F.col("at") - F.greatest(
        F.max("fare.end").over(before(block_window)), "busy_before_block"
    )
    shift_segments = (
        fares.join(block_state, _BLOCK_KEYS)
        .withColumn("gap", gap)
        .withColumn("starts_shift", F.expr(f"coalesce(gap > {MAX_SHIFT_GAP}, true)"))
        .withColumn(
            "stretch", F.count_if("starts_shift").over(cumulative_window(block_window))
        )
        .groupBy(*_BLOCK_KEYS, "stretch")
        .agg(
            F.expr("min(at) AS start"),
            F.expr("max(fare.end) AS end"),
            F.expr("count(*) AS fare_count"),
            F.expr("count_if(gap < 0) AS overlapping_fares"),
            F.expr("sum(IF(starts_shift, 0, greatest(gap, 0))) AS idle"),
            F.expr("sum(fare.total_cents) AS total_cents"),
            F.expr("sum(fare.seconds) AS seconds"),
        )
    )
    # Only segment 0 of a block continues an earlier shift; every other segment starts a new one.
    shift_id = F.count_if(F.col("stretch") > 0).over(
        cumulative_window(Window.partitionBy("cab_id").orderBy("start"))
    )
    totals = sum_columns(
        "fare_count", "overlapping_fares", "idle", "total_cents", "seconds"
    )
    shifts = shift_segments.withColumn("shift", shift_id).groupBy("cab_id", "shift")
    return shifts.agg(
        F.expr("min(start) AS start"), F.expr("max(end) AS end"), *totals
    ).select(
        "cab_id",
        from_micros("start").alias("shift_start"),
        from_micros("end").alias("shift_end"),
        "fare_count",
        "overlapping_fares",
        F.expr(f"idle / {MINUTE} AS idle_min"),
        dollars("total_cents").alias("total_earnings"),
        hourly_rate().alias("earnings_per_hour"),
        hourly_rate(seconds=f"(end - start) / {SECOND}").alias(
            "earnings_per_shift_hour"
        ),
    )


def next_hour_earnings(feed: DataFrame, width: int | None = None) -> DataFrame:
    """Compute the average wait for a cab's next fare and its next-hour earnings, by dropoff location and hour.

    Only dropoffs that leave the cab empty mid-shift are included. These are at least a minute apart, which
    bounds join fan-out to sixty dropoff times in the hour before a fare, even for a skewed ``cab_id``.
    """
    fares = _get_latest_fares(feed)
    dropoffs = (
        _with_idle_intervals(_build_fare_events(fares))
        .filter(
            f"end = idle_since AND idle_until - end <= {MAX_SHIFT_GAP} AND do_location_id IS NOT NULL"
        )
        .selectExpr(
            "cab_id",
            "end AS dropoff",
            "idle_until - end AS wait",
            "do_location_id",
            "fares",
        )
    )
    # Blocks shorter than the one-hour lookahead would only replicate each dropoff more times.
    pairs = _with_following_fares(
        dropoffs, fares, width or max(choose_block_width(feed), HOUR)
    )
    accrual_rate = f"CAST(total_cents * {_UNITS_PER_CENT} / (end - at) AS DECIMAL(28))"
    # Count each dropoff once, on the row of the cab's next fare.
    prorated_fares = pairs.withColumn(
        "dropoffs", F.expr("IF(at = dropoff + wait, fares, 0)")
    ).selectExpr(
        "do_location_id",
        f"pmod(dropoff, {DAY}) DIV {HOUR} AS dropoff_hour",
        "dropoffs",
        "IF(pu_location_id = do_location_id, dropoffs, 0) AS stayed",
        f"wait / {MINUTE} * dropoffs AS wait_min",
        f"{accrual_rate} * (greatest(least(end, dropoff + {HOUR}) - at, 0) * fares) AS earned",
    )
    totals = prorated_fares.groupBy("do_location_id", "dropoff_hour").agg(
        *sum_columns("dropoffs", "stayed", "wait_min", "earned")
    )
    return totals.selectExpr(
        "do_location_id",
        "dropoff_hour",
        "dropoffs",
        "stayed",
        "wait_min / dropoffs AS avg_wait_min",
        f"earned / {_UNITS_PER_CENT} / 100 / dropoffs AS avg_next_hour_earnings",
    )


def _get_latest_fares(feed: DataFrame) -> DataFrame:
    """Return the latest valid record for each cab and pickup time ``at``, as the struct ``fare``."""
    trips = with_measures(
        clean(feed.filter("cab_id IS NOT NULL"), keep=["cab_id", "message_id"])
    )
    fare = F.struct(
        to_micros("dropoff_at").alias("end"),
        "seconds",
        "total_cents",
        "pu_location_id",
        "do_location_id",
    )
    return trips.groupBy("cab_id", to_micros("pickup_at").alias("at")).agg(
        F.max_by(fare, "message_id").alias("fare")
    )


def _build_fare_events(fares: DataFrame) -> DataFrame:
    """Reduce the fares of each cab and pickup minute to the earliest pickup ``at`` and the latest ``end``.

    The ``fares`` column counts the fares with that ``end`` per dropoff location. Valid fares last at least
    a minute, so those starting in the same minute overlap: only the last dropoff can start an idle interval
    and only the first pickup can end one. A skewed cab's event count is thus bounded by the time range.
    """
    minute_window = Window.partitionBy(*_BLOCK_KEYS)
    return (
        fares.select(
            "cab_id",
            "at",
            "fare.end",
            "fare.do_location_id",
            floor_to_block(MIN_SECONDS * SECOND),
        )
        .withColumns(
            {
                "at": F.min("at").over(minute_window),
                "last_end": F.max("end").over(minute_window),
            }
        )
        .filter("end = last_end")
        .groupBy(*_BLOCK_KEYS, "at", "end", "do_location_id")
        .agg(F.expr("count(*) AS fares"))
    )


def _with_idle_intervals(events: DataFrame) -> DataFrame:
    """Add the cab's next idle interval to each event, from ``idle_since`` (a dropoff) to ``idle_until`` (a pickup)."""
    cab_window = Window.partitionBy("cab_id")
    asc_window = cab_window.orderBy("at", "do_location_id")
    desc_window = cab_window.orderBy(F.desc("at"), F.desc("do_location_id"))
    state_columns = {
        "busy_until": F.max("end").over(cumulative_window(asc_window)),
        "next_at": F.min("at").over(before(desc_window)),
    }
    is_idle_start = F.col("busy_until") <= F.col("next_at")
    return events.withColumns(state_columns).select(
        *events.columns,
        F.min(F.when(is_idle_start, F.col("busy_until")))
        .over(cumulative_window(desc_window))
        .alias("idle_since"),
        F.min(F.when(is_idle_start, F.col("next_at")))
        .over(cumulative_window(desc_window))
        .alias("idle_until"),
    )


def _with_following_fares(
    dropoffs: DataFrame, fares: DataFrame, width: int
) -> DataFrame:
    """Range join each dropoff to the cab's next fare and any later fares starting within an hour of the dropoff."""
    lookahead = f"greatest(wait, {HOUR})"
    blocks = F.sequence(
        floor_micros("dropoff + wait", width),
        floor_micros(f"dropoff + {lookahead}", width),
        F.lit(width),
    )
    pickups = fares.select(
        "cab_id",
        "at",
        "fare.end",
        "fare.total_cents",
        "fare.pu_location_id",
        floor_to_block(width),
    )
    pairs = pickups.join(dropoffs.withColumn("block", F.explode(blocks)), _BLOCK_KEYS)
    return pairs.filter(f"at - dropoff BETWEEN wait AND {lookahead}")
