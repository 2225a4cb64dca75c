"""Fare analyses: airport break-even waits, earnings by distance, take-home pay and tips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import (
    hourly_rate,
    to_hundredths,
    rounded_hourly_rate,
    sum_columns,
)
from cabyield.functions.labels import AIRPORT_IDS, CARD, CASH
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.totals import ZONE_HOUR, roll_up
from cabyield.operators.enrichment import (
    aggregate_earnings,
    earnings_totals,
    with_rates,
    with_zone_names,
)
from cabyield.operators.quantiles import with_ranks

AIRPORT_QUEUE_MINUTES = 40
TIP_BAND_PERCENT = 5
LAST_TIP_BAND = 50

# Raw columns for pass-through taxes and surcharges. Like tolls, they are included in the total.
SURCHARGE_COLUMNS = (
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "district_fee",
)


def airport_break_even_wait(
    trips: DataFrame,
    airport_ids: Sequence[int] = AIRPORT_IDS,
    queue_minutes: int = AIRPORT_QUEUE_MINUTES,
) -> DataFrame:
    """Compute the unpaid wait at which airport trips break even with city trips, per airport and direction."""
    origin, destination = (
        F.when(F.col(column).isin(list(airport_ids)), F.col(column))
        for column in ("pu_location_id", "do_location_id")
    )
    # One row per origin and destination, with all non-airport locations grouped as null.
    routes = aggregate_earnings(
        trips, origin.alias("origin"), destination.alias("destination")
    )
    city_rate = "max(IF(coalesce(origin, destination) IS NULL, 0.6D * total_cents / seconds, NULL)) OVER ()"
    directions = (
        routes.withColumn("city_per_minute", F.expr(city_rate))
        .selectExpr(
            "*",
            "stack(2, origin, 'from', destination, 'to') AS (airport_id, direction)",
        )
        .filter("airport_id IS NOT NULL")
    )
    return roll_up(directions, "airport_id", "direction", "city_per_minute").selectExpr(
        "airport_id",
        "direction",
        "trip_count",
        "total_cents / 100 / trip_count AS avg_total",
        "seconds / 60 / trip_count AS avg_duration_min",
        "avg_total / avg_duration_min AS dollars_per_minute",
        f"avg_total / (avg_duration_min + {queue_minutes}) AS with_queue_per_minute",
        "city_per_minute",
        "avg_total / nullif(city_per_minute, 0) - avg_duration_min AS break_even_wait_min",
    )


def distance_decile_efficiency(trips: DataFrame) -> DataFrame:
    """Compute earnings per minute and per mile by distance decile. Equal distances share a decile.

    There are fewer than 20,000 distinct valid distances, so their histogram is sorted instead of the trips.
    """
    distance_histogram = with_ranks(
        aggregate_earnings(trips, "centimiles"), [], "centimiles"
    )
    return distance_histogram.groupBy(
        F.expr("1 + 10 * rank_before DIV group_size AS decile")
    ).agg(
        *sum_columns("trip_count"),
        F.expr("min(centimiles) / 100 AS min_miles"),
        F.expr("max(centimiles) / 100 AS max_miles"),
        F.expr("sum(total_cents) / 100 / sum(trip_count) AS avg_total"),
        F.expr("0.6D * sum(total_cents) / sum(seconds) AS dollars_per_minute"),
        F.expr(
            "sum(total_cents) / nullif(sum(centimiles * trip_count), 0) AS dollars_per_mile"
        ),
    )


def take_home_by_zone_hour(
    trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Compute each zone-hour's hourly rate gross and net of tolls and surcharges, and rank both within the hour.

    ``trips`` must include ``SURCHARGE_COLUMNS``. Each trip's net earnings are floored at zero.
    """
    pass_through_cents = sum(
        F.coalesce(to_hundredths(charge), F.lit(0))
        for charge in ("tolls_amount", *SURCHARGE_COLUMNS)
    )
    net_cents = F.sum(
        F.greatest(F.col("total_cents") - pass_through_cents, F.lit(0))
    ).alias("kept_cents")
    location_hour_totals = trips.groupBy("pu_location_id", "pickup_hour").agg(
        *earnings_totals(), net_cents
    )
    zone_hour_rates = (
        with_zone_names(location_hour_totals, zones)
        .filter("pu_zone IS NOT NULL")
        .groupBy(*ZONE_HOUR)
        .agg(
            *sum_columns("trip_count"),
            rounded_hourly_rate("sum(total_cents)", "sum(seconds)").alias(
                "earnings_per_hour"
            ),
            rounded_hourly_rate("sum(kept_cents)", "sum(seconds)").alias(
                "take_home_per_hour"
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    hour_window = Window.partitionBy("pickup_hour")
    return zone_hour_rates.withColumns(
        {
            f"{measure}_rank": F.rank()
            .over(hour_window.orderBy(F.desc(f"{measure}_per_hour")))
            .cast("long")
            for measure in ("earnings", "take_home")
        }
    )


def cash_tip_gap(trips: DataFrame) -> DataFrame:
    """Estimate unrecorded cash tips per location, assuming cash riders tip at the same rate as card riders."""
    card_with_known_tip = f"payment_type = {CARD} AND tip_cents IS NOT NULL"
    cash_without_tip = f"payment_type = {CASH} AND coalesce(tip_cents, 0) <= 0"
    location_totals = (
        trips.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id")
        .agg(
            *earnings_totals(),
            F.expr(f"count_if(payment_type = {CARD}) AS card_trips"),
            F.expr(f"count_if(payment_type = {CASH}) AS cash_trips"),
            F.expr(f"sum(IF({card_with_known_tip}, tip_cents, 0)) AS card_tips"),
            F.expr(f"sum(IF({card_with_known_tip}, fare_cents, 0)) AS card_fares"),
            F.expr(f"sum(IF({cash_without_tip}, fare_cents, 0)) AS cash_fares"),
        )
        .withColumn("card_tip_rate", F.expr("card_tips / nullif(card_fares, 0)"))
    )
    return location_totals.select(
        "pu_location_id",
        "card_trips",
        "cash_trips",
        "card_tip_rate",
        F.expr("card_tip_rate * cash_fares / 100 AS unseen_tips"),
        hourly_rate().alias("recorded_per_hour"),
        hourly_rate("total_cents + card_tip_rate * cash_fares").alias(
            "adjusted_per_hour"
        ),
    )


def card_tip_distribution(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a histogram of card tips as a percentage of the fare for each pickup borough."""
    card_trips = with_rates(trips).filter(
        f"payment_type = {CARD} AND fare_cents > 0 AND tip_cents >= 0"
    )
    band_expr = f"least(tip_permille DIV {10 * TIP_BAND_PERCENT} * {TIP_BAND_PERCENT}, {LAST_TIP_BAND}) AS band_start"
    location_bands = aggregate_earnings(card_trips, "pu_location_id", F.expr(band_expr))
    borough_bands = roll_up(
        with_zone_names(location_bands, zones), "pu_borough", "band_start"
    )
    return with_ranks(borough_bands, ["pu_borough"], "band_start").selectExpr(
        "pu_borough",
        "band_start",
        "trip_count",
        "trip_count / group_size AS share",
        "last_rank / group_size AS cumulative_share",
    )
