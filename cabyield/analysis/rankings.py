"""Breakdowns and robustness checks for the zone-hour ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, to_hundredths, rounded_hourly_rate
from cabyield.functions.months import month_number
from cabyield.functions.validity import MAX_SECONDS
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.reports import LEADERBOARD_SIZE, leaderboard_order
from cabyield.marts.totals import ZONE_HOUR, roll_up_by_zone_hour
from cabyield.operators.enrichment import (
    aggregate_earnings,
    earnings_totals,
    with_zone_names,
)
from cabyield.operators.joins import broadcast_if_few_rows, broadcast_if_small_on_disk
from cabyield.operators.quantiles import (
    contains_percentile,
    percentile,
    refine_bins,
    with_ranks,
)
from cabyield.operators.ranking import top_per_group

MIN_TRIPS_THRESHOLDS = (1, 5, 10, 25, 50, 100, 500)
SPREAD_PERCENTILES = (10, 50, 90)


def top_zones_per_hour(
    trips: DataFrame, zones: DataFrame, count: int = 3, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return the top pickup zones for each hour of the day, with each zone's gap to that hour's highest rate."""
    zone_hour_rates = _compute_zone_hour_rates(trips, zones).filter(
        F.col("trip_count") >= min_trips
    )
    rate_cents = to_hundredths("earnings_per_hour")
    gap_to_best = (
        F.max(rate_cents).over(Window.partitionBy("pickup_hour")) - rate_cents
    ) / 100
    return top_per_group(
        zone_hour_rates, ["pickup_hour"], leaderboard_order(), count
    ).select(
        "pickup_hour",
        "position",
        "pu_borough",
        "pu_zone",
        "trip_count",
        "earnings_per_hour",
        gap_to_best.alias("behind_best"),
    )


def monthly_zone_hour_ranks(
    trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Rank the mart's zone-hours within each source month to show how stable the ranking is."""
    zone_hour_window = Window.partitionBy(*ZONE_HOUR)
    previous_month_window = zone_hour_window.orderBy(
        month_number("source_month")
    ).rangeBetween(-1, -1)
    rank_window = Window.partitionBy("source_month").orderBy(
        F.desc("earnings_per_hour")
    )
    return (
        _compute_zone_hour_rates(trips, zones, "source_month")
        .withColumn("all_trips", F.sum("trip_count").over(zone_hour_window))
        .filter(F.col("all_trips") >= min_trips)
        .withColumn("month_rank", F.rank().over(rank_window).cast("long"))
        .select(
            "source_month",
            *ZONE_HOUR,
            "trip_count",
            "earnings_per_hour",
            "month_rank",
            F.max("month_rank").over(previous_month_window).alias("previous_rank"),
            F.count_if(F.col("month_rank") <= LEADERBOARD_SIZE)
            .over(zone_hour_window)
            .alias("months_in_top_15"),
        )
    )


def min_trips_sensitivity(
    trips: DataFrame, zones: DataFrame, limits: Sequence[int] = MIN_TRIPS_THRESHOLDS
) -> DataFrame:
    """Compute coverage and overlap with the mart's leaderboard for each minimum trip count threshold."""
    threshold_column = F.explode(
        F.lit(sorted({*limits, MIN_TRIPS})).cast("array<bigint>")
    ).alias("min_trips")
    position = F.row_number().over(
        Window.partitionBy("min_trips").orderBy(*leaderboard_order())
    )
    in_mart_leaderboard = F.expr(f"bool_or(leads AND min_trips = {MIN_TRIPS})").over(
        Window.partitionBy(*ZONE_HOUR)
    )
    threshold_metrics = (
        _compute_zone_hour_rates(trips, zones)
        .select("*", threshold_column)
        .filter("trip_count >= min_trips")
        .withColumn("leads", position <= LEADERBOARD_SIZE)
        .withColumn("leads_the_mart", in_mart_leaderboard)
        .groupBy("min_trips")
        .agg(
            F.expr("count(*) AS groups_kept"),
            F.expr("sum(trip_count) AS trips_covered"),
            F.expr("max(earnings_per_hour) AS best_rate"),
            F.expr("count_if(leads AND leads_the_mart) AS top_15_shared"),
        )
    )
    all_thresholds = trips.sparkSession.range(1).select(threshold_column)
    return all_thresholds.join(threshold_metrics, "min_trips", "left").fillna(
        0, ["groups_kept", "trips_covered", "top_15_shared"]
    )


def zone_hour_rate_spread(
    trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Compute each zone-hour's exact earnings-per-minute percentiles and hourly rate excluding its largest fare.

    The first scan builds a histogram by whole cents per minute. The second filters to the few
    bins that contain a percentile, which avoids shuffling or sorting the trips.
    """
    keys = ["pu_location_id", "pickup_hour"]
    binned_trips = _merge_duplicate_zones(trips, zones).withColumns(
        {
            "rate": F.expr("3 * total_cents / (5 * seconds)"),
            "bin": F.expr("60 * total_cents DIV seconds"),
        }
    )
    # Pack total and duration into one integer so max() picks the highest total, then the shortest trip, without a sort.
    radix = MAX_SECONDS + 1
    top_fare = F.expr(f"max(total_cents * {radix} + {MAX_SECONDS} - seconds) AS top")
    zone_hour_window = Window.partitionBy(*keys)
    percentile_bins = broadcast_if_few_rows(
        with_ranks(
            binned_trips.groupBy(*keys, "bin").agg(*earnings_totals(), top_fare),
            keys,
            "bin",
        )
        .withColumns(
            {
                "total_cents": F.sum("total_cents").over(zone_hour_window),
                "seconds": F.sum("seconds").over(zone_hour_window),
                "top": F.max("top").over(zone_hour_window),
            }
        )
        .filter(
            (F.col("group_size") >= min_trips) & contains_percentile(SPREAD_PERCENTILES)
        )
    )
    percentiles = (
        refine_bins(binned_trips, percentile_bins, [*keys, "bin"], "rate")
        .groupBy(*keys)
        .agg(
            *(
                percentile("rate", percent).alias(f"p{percent}")
                for percent in SPREAD_PERCENTILES
            )
        )
    )
    totals = percentile_bins.select(
        *keys, "group_size", "total_cents", "seconds", "top"
    ).distinct()
    rate_without_top = hourly_rate(
        f"total_cents - top DIV {radix}", f"seconds - ({MAX_SECONDS} - top % {radix})"
    )
    return with_zone_names(percentiles.join(totals, keys), zones).select(
        *ZONE_HOUR,
        F.col("group_size").alias("trip_count"),
        *(f"p{percent}" for percent in SPREAD_PERCENTILES),
        hourly_rate().alias("earnings_per_hour"),
        rate_without_top.alias("rate_without_top"),
    )


def _compute_zone_hour_rates(
    trips: DataFrame, zones: DataFrame, *keys: str
) -> DataFrame:
    zone_hour_totals = roll_up_by_zone_hour(
        aggregate_earnings(trips, *keys, "pu_location_id", "pickup_hour"), zones, *keys
    )
    return zone_hour_totals.withColumn("earnings_per_hour", rounded_hourly_rate())


def _merge_duplicate_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips from named zones and map each pickup to the smallest location id with the same borough and zone."""
    canonical_id = F.min("locationid").over(Window.partitionBy("borough", "zone"))
    id_mapping = zones.filter("zone IS NOT NULL").select(
        F.expr("locationid AS pu_location_id"), canonical_id.alias("first_id")
    )
    return trips.join(
        broadcast_if_small_on_disk(id_mapping), "pu_location_id"
    ).withColumn("pu_location_id", F.col("first_id"))
