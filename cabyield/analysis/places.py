"""Location analyses: earnings by area and route, and the balance of pickups and dropoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, sum_columns
from cabyield.functions.wall_clock import HOURS_PER_DAY, hour_of
from cabyield.operators.enrichment import (
    EARNINGS_TOTALS,
    aggregate_earnings,
    trip_ends,
    with_zone_names,
)
from cabyield.operators.quantiles import percentile, with_ranks
from cabyield.sources.schemas import ROUTE


def earnings_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up earnings to city, borough and zone level, by hour and for the whole day (null hour)."""
    hourly_totals = with_zone_names(
        aggregate_earnings(trips, "pu_location_id", "pickup_date", "pickup_hour"), zones
    )
    area_groupings = ([], ["pu_borough"], ["pu_borough", "pu_zone"])
    # Every grouping set includes the date, so active days need a row count rather than a distinct count.
    grouping_sets = [
        ["pickup_date", *area_keys, *hour_keys]
        for area_keys in area_groupings
        for hour_keys in ([], ["pickup_hour"])
    ]
    area_level = "decode(grouping(pu_borough) + grouping(pu_zone), 2, 'city', 1, 'borough', 'zone')"
    daily_totals = hourly_totals.groupingSets(
        grouping_sets, "pickup_date", "pu_borough", "pu_zone", "pickup_hour"
    ).agg(F.expr(f"{area_level} AS area_level"), *sum_columns(*EARNINGS_TOTALS))
    return daily_totals.groupBy(
        "area_level", "pu_borough", "pu_zone", "pickup_hour"
    ).agg(
        *sum_columns("trip_count"),
        F.expr("count(*) AS active_days"),
        F.expr("sum(total_cents) / 100 AS total_earnings"),
        hourly_rate("sum(total_cents)", "sum(seconds)").alias("earnings_per_hour"),
    )


def earnings_by_zone_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate earnings by borough and zone name, using a point-in-time join on the pickup date."""
    daily_totals = aggregate_earnings(trips, "pu_location_id", "pickup_date")
    as_of_condition = F.expr(
        "pu_location_id = locationid AND pickup_date >= valid_from AND (valid_to IS NULL OR pickup_date < valid_to)"
    )
    return (
        daily_totals.join(versions, as_of_condition, "left")
        .groupBy(F.expr("borough AS pu_borough"), F.expr("zone AS pu_zone"))
        .agg(
            *sum_columns("trip_count"),
            F.expr("sum(total_cents) / 100 AS total_earnings"),
            hourly_rate("sum(total_cents)", "sum(seconds)").alias("earnings_per_hour"),
            F.expr("min(pickup_date) AS first_date"),
            F.expr("max(pickup_date) AS last_date"),
        )
    )


def route_totals(trips: DataFrame) -> DataFrame:
    """Compute earnings totals and the exact ``median_seconds`` for each route with non-null endpoints.

    Each route's histogram size is bounded by the maximum valid duration in seconds, regardless of trip volume.
    """
    duration_histogram = aggregate_earnings(
        trips.dropna(subset=list(ROUTE)), *ROUTE, F.expr("seconds AS duration")
    )
    ranked = with_ranks(duration_histogram, ROUTE, "duration")
    return ranked.groupBy(*ROUTE).agg(
        *sum_columns(*EARNINGS_TOTALS),
        percentile("duration", 50).alias("median_seconds"),
    )


def route_earnings(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute earnings, duration and trip count per route, along with the reverse route's trip count."""
    routes = with_zone_names(
        with_zone_names(route_totals(trips), zones, "pu"), zones, "do"
    )
    origin_trip_count = F.sum("trip_count").over(Window.partitionBy("pu_location_id"))
    two_way_trip_count = F.sum("trip_count").over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    return routes.select(
        *ROUTE,
        "pu_zone",
        "do_zone",
        "trip_count",
        (F.col("trip_count") / origin_trip_count).alias("share_of_origin"),
        F.expr("total_cents / 100 / trip_count AS avg_total"),
        F.expr("median_seconds / 60 AS median_duration_min"),
        hourly_rate().alias("earnings_per_hour"),
        (
            two_way_trip_count
            - F.expr("IF(pu_location_id = do_location_id, 0, trip_count)")
        ).alias("return_trips"),
    )


def zone_flow_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare pickup and dropoff counts for every zone and hour of the day, including those with no trips."""
    flows = (
        trip_ends(trips)
        .groupBy(
            F.expr("location_id AS locationid"), hour_of("at").alias("hour_of_day")
        )
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    zone_hour_grid = zones.selectExpr(
        "locationid",
        f"explode(sequence(0L, {HOURS_PER_DAY - 1})) AS hour_of_day",
        "zone",
    )
    return (
        zone_hour_grid.join(flows, ["locationid", "hour_of_day"], "left")
        .fillna(0, ["pickups", "dropoffs"])
        .selectExpr(
            "*",
            "dropoffs - pickups AS surplus_cabs",
            "pickups / nullif(dropoffs, 0) AS pickups_per_dropoff",
        )
    )
