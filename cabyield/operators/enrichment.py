"""Enrich clean trips with exact measures, categories, rates and zone names for earnings analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import to_hundredths, rounded_divide, sum_columns
from cabyield.functions.labels import (
    AIRPORT_IDS,
    distance_bucket,
    payment_method,
    is_airport_trip,
)
from cabyield.functions.wall_clock import hour_of, weekday_name
from cabyield.operators.joins import broadcast_if_small_on_disk

# Additive measures from which all earnings rates are derived.
EARNINGS_TOTALS = ("trip_count", "total_cents", "seconds")


def with_measures(
    clean_trips: DataFrame, airport_ids: Sequence[int] = AIRPORT_IDS
) -> DataFrame:
    """Add integer measures and categories, producing the "measured trips" that analyses take as input.

    Spark prunes any of these columns that a query does not use.
    """
    return clean_trips.withColumns(
        {
            "seconds": F.expr("CAST(rint(trip_duration_min * 60) AS BIGINT)"),
            "total_cents": to_hundredths("total_amount"),
            "fare_cents": to_hundredths("fare_amount"),
            "tip_cents": to_hundredths("tip_amount"),
            "centimiles": to_hundredths("trip_distance_miles"),
            "pickup_hour": hour_of("pickup_at"),
            "is_airport_trip": is_airport_trip(airport_ids),
            "payment_method": payment_method(),
            "distance_bucket": distance_bucket(),
        }
    )


def with_rates(trips: DataFrame) -> DataFrame:
    """Add integer rates to each measured trip; a rate is null when its divisor is zero."""
    return trips.withColumns(
        {
            "cents_per_mile": rounded_divide("total_cents * 100", "centimiles"),
            "cents_per_minute": rounded_divide("total_cents * 60", "seconds"),
            "tip_permille": rounded_divide("tip_cents * 1000", "fare_cents"),
        }
    )


def with_zone_names(df: DataFrame, zones: DataFrame, prefix: str = "pu") -> DataFrame:
    """Add the pickup (``pu``) or dropoff (``do``) borough and zone; both are null for an unknown location."""
    zone_names = zones.selectExpr(
        f"locationid AS {prefix}_location_id",
        f"borough AS {prefix}_borough",
        f"zone AS {prefix}_zone",
    )
    return df.join(
        broadcast_if_small_on_disk(zone_names), f"{prefix}_location_id", "left"
    )


def enrich(
    clean_trips: DataFrame, zones: DataFrame, airport_ids: Sequence[int] = AIRPORT_IDS
) -> DataFrame:
    """Add zone names, time parts, rates and categories to every clean trip, without a shuffle."""
    trips = with_rates(with_measures(clean_trips, airport_ids))
    trips_with_zones = with_zone_names(with_zone_names(trips, zones, "pu"), zones, "do")
    return trips_with_zones.withColumn(
        "pickup_weekday", weekday_name("weekday(pickup_date)")
    ).selectExpr(
        *clean_trips.columns,
        "pu_borough",
        "pu_zone",
        "do_borough",
        "do_zone",
        "pickup_hour",
        "pickup_weekday",
        "cents_per_mile / 100 AS dollars_per_mile",
        "cents_per_minute / 100 AS dollars_per_minute",
        "tip_permille / 10 AS tip_pct",
        "is_airport_trip",
        "payment_method",
    )


def earnings_totals() -> list[Column]:
    """Return the aggregate expressions that compute :data:`EARNINGS_TOTALS` from measured trips."""
    return [F.expr("count(*) AS trip_count"), *sum_columns("total_cents", "seconds")]


def aggregate_earnings(trips: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Sum trips, cents and seconds per group. Map-side aggregation prevents skew from hot keys."""
    return trips.groupBy(*group_keys).agg(*earnings_totals())


def trip_ends(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each clean trip into pickup and dropoff rows with ``is_pickup``, ``location_id`` and ``at``."""
    endpoints_sql = (
        "stack(2, true, pu_location_id, pickup_at, false, do_location_id, dropoff_at)"
    )
    return trips.selectExpr(
        f"{endpoints_sql} AS (is_pickup, location_id, at)", *extra_columns
    )
