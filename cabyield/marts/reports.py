"""Driver-facing reports, computed from the marts only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import to_hundredths, rounded_hourly_rate
from cabyield.marts.totals import ZONE_HOUR

LEADERBOARD_SIZE = 15


def leaderboard_order() -> list[Column]:
    """Return the sort keys: hourly earnings descending, then borough, zone and hour as deterministic tie-breakers."""
    return [F.desc("earnings_per_hour"), *map(F.asc_nulls_first, ZONE_HOUR)]


def top_zone_hours(zone_hours: DataFrame, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``count`` zone-hours with the highest hourly earnings."""
    top_rows = zone_hours.orderBy(*leaderboard_order()).limit(count)
    return top_rows.select(
        *ZONE_HOUR, "trip_count", "earnings_per_hour", "avg_fare_per_trip"
    )


def best_hours(zone_hours: DataFrame) -> DataFrame:
    """Rank pickup hours by hourly earnings across all zones.

    Aggregates the mart's published, rounded values, so the result can be reconciled with the mart by hand.
    Excludes zone-hours below the mart's minimum trip count.
    """
    hourly_totals = zone_hours.groupBy("pickup_hour").agg(
        F.expr("sum(trip_count) AS trips"),
        F.sum(to_hundredths("total_earnings")).alias("total_cents"),
        F.expr("sum(CAST(rint(hours_worked * 3600) AS BIGINT)) AS seconds"),
    )
    hourly_rates = hourly_totals.select(
        "pickup_hour", "trips", rounded_hourly_rate().alias("earnings_per_hour")
    )
    return hourly_rates.orderBy(F.desc("earnings_per_hour"), "pickup_hour")


def tipping_report(tipping: DataFrame) -> DataFrame:
    """Return tip statistics by payment method, ordered by trip count. Cash tips may be unrecorded."""
    return tipping.orderBy(F.desc("trip_count"), "payment_method")


def airport_report(airport_runs: DataFrame) -> DataFrame:
    """Compare fares and per-minute earnings for airport and non-airport trips."""
    return airport_runs.drop("avg_distance_miles", "avg_dollars_per_mile").orderBy(
        F.desc("is_airport_trip")
    )


def trip_length_report(efficiency: DataFrame) -> DataFrame:
    """Rank distance buckets by average earnings per minute."""
    return efficiency.drop("avg_tip_pct").orderBy(
        F.desc("avg_dollars_per_minute"), "distance_bucket"
    )


def advice(
    tipping: DataFrame, airport_runs: DataFrame, efficiency: DataFrame
) -> DataFrame:
    """Combine the tipping, airport and trip length results into one report, each ranked by its own sort key."""
    airport_label = "IF(is_airport_trip, 'airport', 'other')"
    rate_col = "avg_dollars_per_minute"
    candidates = (
        _select_answer_candidates(
            tipping,
            "tipping",
            "payment_method",
            "pct_trips_with_recorded_tip",
            rank_by="trip_count",
        )
        .union(
            _select_answer_candidates(
                airport_runs,
                "airport",
                airport_label,
                rate_col,
                rank_by="is_airport_trip",
            )
        )
        .union(
            _select_answer_candidates(
                efficiency, "distance", "distance_bucket", rate_col, rank_by=rate_col
            )
        )
    )
    position = F.row_number().over(
        Window.partitionBy("question").orderBy(F.desc("merit"), "label")
    )
    report = candidates.select(
        "question",
        "label",
        position.cast("long").alias("position"),
        "trip_count",
        "value",
    )
    return report.orderBy("question", "position")


def _select_answer_candidates(
    mart: DataFrame, question: str, label_expr: str, value_expr: str, rank_by: str
) -> DataFrame:
    return mart.selectExpr(
        f"'{question}' AS question",
        f"{label_expr} AS label",
        "trip_count",
        f"{value_expr} AS value",
        f"CAST({rank_by} AS DOUBLE) AS merit",
    )
