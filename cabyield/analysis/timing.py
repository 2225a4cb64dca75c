"""Time-based analyses: weekday patterns, shifts, rolling trends and demand surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, rounded_hourly_rate, sum_columns
from cabyield.functions.months import falls_in_month
from cabyield.functions.wall_clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    WEEKDAYS,
    hour_of_week,
    weekday_name,
)
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.totals import roll_up
from cabyield.operators.enrichment import (
    aggregate_earnings,
    earnings_totals,
    with_zone_names,
)
from cabyield.operators.joins import broadcast_if_within_limit
from cabyield.operators.ranking import busiest_hour, top_per_group
from cabyield.session import checkpoint


def weekday_hour_earnings(trips: DataFrame) -> DataFrame:
    """Compute earnings, speed and airport share per hour of the week, with a rate index relative to the whole week."""
    hourly_totals = trips.groupBy(hour_of_week("pickup_at").alias("week_hour")).agg(
        *earnings_totals(),
        *sum_columns("centimiles"),
        F.expr("count_if(is_airport_trip) AS airport_trips"),
    )
    # Unpartitioned windows are safe here: there are at most 168 rows, one per hour of the week.
    overall_rate = hourly_rate("sum(total_cents) OVER ()", "sum(seconds) OVER ()")
    return hourly_totals.withColumns(
        {"earnings_per_hour": hourly_rate(), "overall_rate": overall_rate}
    ).select(
        weekday_name(f"week_hour DIV {HOURS_PER_DAY}").alias("pickup_weekday"),
        F.expr(f"week_hour % {HOURS_PER_DAY} AS pickup_hour"),
        "trip_count",
        "earnings_per_hour",
        hourly_rate("centimiles").alias("miles_per_hour"),
        F.expr("airport_trips / trip_count AS airport_share"),
        F.expr("earnings_per_hour / nullif(overall_rate, 0) AS rate_index"),
    )


def best_shift_windows(
    trips: DataFrame,
    zones: DataFrame,
    shift_hours: int = 8,
    count: int = 3,
    min_trips: int = MIN_TRIPS,
) -> DataFrame:
    """Return each borough's best-paying shifts of the week. Shifts may wrap from Sunday into Monday."""
    hourly_totals = aggregate_earnings(
        trips, "pu_location_id", hour_of_week("pickup_at").alias("week_hour")
    )
    hours_by_shift = (
        with_zone_names(hourly_totals, zones)
        .filter("pu_borough IS NOT NULL")
        .withColumn("hours_in", F.expr(f"explode(sequence(0, {shift_hours - 1}))"))
        .withColumn("start", F.expr(f"pmod(week_hour - hours_in, {HOURS_PER_WEEK})"))
    )
    shifts = (
        roll_up(hours_by_shift, "pu_borough", "start")
        .filter(F.col("trip_count") >= min_trips)
        .withColumn("earnings_per_hour", rounded_hourly_rate())
    )
    return top_per_group(
        shifts, ["pu_borough"], [F.desc("earnings_per_hour"), "start"], count
    ).select(
        "pu_borough",
        "position",
        weekday_name(f"start DIV {HOURS_PER_DAY}").alias("start_weekday"),
        F.expr(f"start % {HOURS_PER_DAY} AS start_hour"),
        "trip_count",
        "earnings_per_hour",
    )


def rolling_zone_earnings(trips: DataFrame) -> DataFrame:
    """Compute each location's hourly rate over a rolling seven calendar days and over the preceding seven."""
    daily_totals = aggregate_earnings(
        trips.filter("pu_location_id IS NOT NULL"), "pu_location_id", "pickup_date"
    )
    window_spec = "PARTITION BY pu_location_id ORDER BY unix_date(pickup_date)"
    current_week = f"OVER ({window_spec} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    previous_week = f"OVER ({window_spec} RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)"
    return daily_totals.select(
        "pu_location_id",
        "pickup_date",
        "trip_count",
        F.expr(f"sum(trip_count) {current_week} AS trips_7d"),
        hourly_rate(
            f"sum(total_cents) {current_week}", f"sum(seconds) {current_week}"
        ).alias("rate_7d"),
        hourly_rate(
            f"sum(total_cents) {previous_week}", f"sum(seconds) {previous_week}"
        ).alias("previous_rate_7d"),
    )


def event_surge_days(
    trips: DataFrame, min_trips: int = 5, factor: int = 3
) -> DataFrame:
    """Find days on which a location had at least ``factor`` times its median pickups for that weekday.

    Trips outside their source month are excluded, as bad timestamps would add near-empty days to the baseline.
    """
    in_month_trips = trips.filter("pu_location_id IS NOT NULL").filter(
        falls_in_month("pickup_date", "source_month")
    )
    daily_totals = (
        aggregate_earnings(
            in_month_trips, "pu_location_id", "pickup_date", "pickup_hour"
        )
        .groupBy("pu_location_id", "pickup_date")
        .agg(
            *sum_columns("trip_count", "total_cents"), busiest_hour().alias("peak_hour")
        )
    )
    return (
        _with_weekday_median_trips(daily_totals)
        .filter(f"trip_count >= greatest({min_trips}, {factor} * usual_trips)")
        .selectExpr(
            "pu_location_id",
            "pickup_date",
            "trip_count",
            "usual_trips",
            "total_cents / 100 AS total_earnings",
            "peak_hour",
        )
    )


def _with_weekday_median_trips(daily_totals: DataFrame) -> DataFrame:
    """Add the median trip count per location and weekday, treating a location's missing dates as zero.

    Zeros would sort last in descending order, so the median is found by rank without materializing them.
    """
    daily_totals = checkpoint(
        daily_totals.withColumn("weekday", F.weekday("pickup_date"))
    )
    date_counts = daily_totals.groupBy("weekday").agg(
        F.count_distinct("pickup_date").alias("dates")
    )
    weekday_window = Window.partitionBy("weekday", "pu_location_id")
    ranked = daily_totals.join(
        broadcast_if_within_limit(date_counts, len(WEEKDAYS)), "weekday"
    )
    ranked = ranked.withColumn(
        "rank", F.row_number().over(weekday_window.orderBy(F.desc("trip_count")))
    )
    median_terms = "IF(rank = (dates + 1) DIV 2, trip_count, 0) + IF(rank = dates DIV 2 + 1, trip_count, 0)"
    return ranked.withColumn(
        "usual_trips", F.expr(f"sum({median_terms})").over(weekday_window) / 2
    )
