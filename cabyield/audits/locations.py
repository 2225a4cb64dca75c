"""Referential integrity audit of location ids against the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.operators.enrichment import trip_ends
from cabyield.operators.joins import broadcast_if_small_on_disk


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff ids that are null or not in the lookup, with the affected trips and earnings."""
    location_totals = (
        trip_ends(trips, "total_cents", "pickup_date")
        .groupBy("is_pickup", "location_id")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(total_cents) / 100 AS total_earnings"),
            F.expr("min(pickup_date) AS first_date"),
            F.expr("max(pickup_date) AS last_date"),
        )
    )
    unmatched = location_totals.join(
        broadcast_if_small_on_disk(zones.selectExpr("locationid AS location_id")),
        "location_id",
        "anti",
    )
    return unmatched.selectExpr(
        "IF(is_pickup, 'pickup', 'dropoff') AS trip_end", "*"
    ).drop("is_pickup")
