"""Additive aggregates from which every mart can be computed without rescanning the trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import sum_columns
from cabyield.operators.enrichment import with_rates, with_zone_names
from cabyield.sources.schemas import BIGINT, BOOLEAN, STRING, columns

ZONE_HOUR = ("pu_borough", "pu_zone", "pickup_hour")

# The union of the grouping keys of all marts.
GRAIN = columns(
    pu_location_id=BIGINT,
    pickup_hour=BIGINT,
    payment_method=STRING,
    is_airport_trip=BOOLEAN,
    distance_bucket=STRING,
)

# Every measure is an additive integer, so partial aggregates can be merged exactly by summing.
TOTALS = {
    "trip_count": "count(*)",
    "total_cents": "sum(total_cents)",
    "fare_cents": "sum(fare_cents)",
    "seconds": "sum(seconds)",
    "centimiles": "sum(centimiles)",
    "cents_per_minute": "sum(cents_per_minute)",
    "cents_per_mile": "sum(cents_per_mile)",
    "tip_cents": "sum(tip_cents)",
    "known_tips": "count(tip_cents)",
    "tip_permille": "sum(tip_permille)",
    "known_tip_rates": "count(tip_permille)",
    "tipped_trips": "count_if(tip_cents > 0)",
}


def aggregate_totals(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the trips' measure columns by ``keys``. Spark prunes aggregates that are unused downstream."""
    return (
        with_rates(trips)
        .groupBy(*keys)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in TOTALS.items()))
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll totals up to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *sum_columns(*(name for name in totals.columns if name in TOTALS))
    )


def roll_up_by_zone_hour(totals: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Roll location-hour totals up to borough, zone name and hour.

    Zone names are joined after aggregation to avoid shuffling strings for every trip.
    Locations without a zone name are dropped, and those with the same borough and zone name are merged.
    """
    return roll_up(
        with_zone_names(totals, zones).filter("pu_zone IS NOT NULL"), *keys, *ZONE_HOUR
    )
