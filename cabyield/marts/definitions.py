"""Mart definitions: the columns derived from additive totals, and each mart's display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import (
    FROM_HUNDREDTHS,
    FROM_TENTHS,
    TO_HOURS,
    TO_MINUTES,
    TO_PERCENT,
    dollars,
    rounded_hourly_rate,
    rounded_ratio,
)
from cabyield.functions.labels import bucket_sort_key
from cabyield.marts.totals import ZONE_HOUR, roll_up_by_zone_hour, roll_up

MART_NAMES = (
    "earnings_by_zone_hour",
    "tipping_by_payment",
    "airport_runs",
    "trip_efficiency",
)

# Below this many trips, one large fare can put a zone-hour at the top of the ranking.
MIN_TRIPS = 50


def earnings_by_zone_hour(
    totals: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Compute earnings per occupied hour by pickup zone and hour. Time between fares is excluded."""
    zone_hour_totals = roll_up_by_zone_hour(totals, zones).filter(
        F.col("trip_count") >= min_trips
    )
    return zone_hour_totals.select(
        *ZONE_HOUR,
        "trip_count",
        dollars("total_cents").alias("total_earnings"),
        rounded_ratio("seconds", "1", TO_HOURS, 1).alias("hours_worked"),
        rounded_hourly_rate().alias("earnings_per_hour"),
        _mean("total_cents").alias("avg_fare_per_trip"),
        _mean("centimiles").alias("avg_distance_miles"),
    )


def tipping_by_payment(totals: DataFrame) -> DataFrame:
    """Aggregate tips by payment method. Meters do not record cash tips, as ``pct_trips_with_recorded_tip`` shows."""
    return roll_up(totals, "payment_method").select(
        "payment_method",
        "trip_count",
        _mean("fare_cents").alias("avg_fare"),
        _mean("tip_cents", "known_tips").alias("avg_tip"),
        _mean_tip_percent(),
        rounded_ratio("tipped_trips", "trip_count", TO_PERCENT, 1).alias(
            "pct_trips_with_recorded_tip"
        ),
    )


def airport_runs(totals: DataFrame) -> DataFrame:
    """Compare airport and non-airport trips. Both rate columns are averages of rounded per-trip rates."""
    return roll_up(totals, "is_airport_trip").select(
        "is_airport_trip",
        "trip_count",
        _mean("total_cents").alias("avg_total_per_trip"),
        _mean("centimiles").alias("avg_distance_miles"),
        _mean_minutes(),
        _mean("cents_per_minute").alias("avg_dollars_per_minute"),
        _mean("cents_per_mile").alias("avg_dollars_per_mile"),
    )


def trip_efficiency(totals: DataFrame) -> DataFrame:
    """Compute earnings per minute by distance bucket."""
    return roll_up(totals, "distance_bucket").select(
        "distance_bucket",
        "trip_count",
        _mean("total_cents").alias("avg_total"),
        _mean_minutes(),
        _mean("cents_per_minute").alias("avg_dollars_per_minute"),
        _mean_tip_percent(),
    )


def build_all_marts(totals: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Return all marts, keyed by name."""
    return {
        "earnings_by_zone_hour": earnings_by_zone_hour(totals, zones),
        "tipping_by_payment": tipping_by_payment(totals),
        "airport_runs": airport_runs(totals),
        "trip_efficiency": trip_efficiency(totals),
    }


def sort_for_display(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart for display. Stored tables are unordered, so this is applied on read."""
    sort_keys = {
        "earnings_by_zone_hour": F.desc("earnings_per_hour"),
        "tipping_by_payment": F.desc("trip_count"),
        "airport_runs": F.desc("is_airport_trip"),
        "trip_efficiency": bucket_sort_key(),
    }
    return mart.orderBy(sort_keys[name])


def _mean(total_in_hundredths: str, count_col: str = "trip_count") -> Column:
    return rounded_ratio(total_in_hundredths, count_col, FROM_HUNDREDTHS, 2)


def _mean_minutes() -> Column:
    return rounded_ratio("seconds", "trip_count", TO_MINUTES, 1).alias(
        "avg_duration_min"
    )


def _mean_tip_percent() -> Column:
    return rounded_ratio("tip_permille", "known_tip_rates", FROM_TENTHS, 1).alias(
        "avg_tip_pct"
    )
