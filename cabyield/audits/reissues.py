"""Pre-load audits of re-issued files: row differences, completeness and impact on the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import rounded_hourly_rate
from cabyield.functions.fingerprints import row_hashes
from cabyield.functions.validity import is_valid
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.totals import ZONE_HOUR
from cabyield.operators.cleaning import clean, with_pickup_date
from cabyield.operators.enrichment import (
    EARNINGS_TOTALS,
    aggregate_earnings,
    with_measures,
    with_zone_names,
)
from cabyield.sources.trip_files import filter_source_months, list_source_months

_FILE_KEYS = ["source_month", "reissued"]


def reissue_diff(first_issues: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per re-issued file and day, including duplicates."""
    both_versions = _union_file_versions(
        filter_source_months(first_issues, *list_source_months(reissues)), reissues
    )
    return (
        with_pickup_date(both_versions)
        .groupBy(
            "source_month",
            "pickup_date",
            *row_hashes(
                [name for name in both_versions.columns if name not in _FILE_KEYS]
            ),
        )
        .agg(
            F.expr("count_if(NOT reissued) AS before"),
            F.expr("count_if(reissued) AS after"),
        )
        .groupBy("source_month", "pickup_date")
        .agg(
            F.expr("sum(least(before, after)) AS unchanged_rows"),
            F.expr("sum(greatest(before - after, 0)) AS removed_rows"),
            F.expr("sum(greatest(after - before, 0)) AS added_rows"),
            F.expr("bool_or(before != after) AS changed"),
        )
    )


def incomplete_days(first_issues: DataFrame, reissues: DataFrame) -> DataFrame:
    """Find the days in each file's month that have incomplete data.

    A day is ``missing`` if it has no rows, ``rejected`` if cleaning drops most of its rows, and ``thin``
    if its valid trip count is less than half the file's daily median.
    """
    daily_counts = (
        with_pickup_date(_union_file_versions(first_issues, reissues))
        .groupBy(*_FILE_KEYS, "pickup_date")
        .agg(
            F.expr("count(*) AS row_count"), F.count_if(is_valid()).alias("valid_trips")
        )
    )
    # Explode each count across every date in the file's month so that days without rows are included.
    date_spine_expr = "explode(sequence(CAST(source_month AS DATE), last_day(CAST(source_month AS DATE)))) AS day"
    all_days = (
        daily_counts.selectExpr("*", date_spine_expr)
        .groupBy(*_FILE_KEYS, "day")
        .agg(
            *(
                F.expr(f"sum(IF(pickup_date = day, {name}, 0)) AS {name}")
                for name in ("row_count", "valid_trips")
            )
        )
        .withColumnRenamed("day", "pickup_date")
        .withColumn(
            "usual_trips", F.median("valid_trips").over(Window.partitionBy(*_FILE_KEYS))
        )
    )
    problem_expr = """CASE WHEN row_count = 0 THEN 'missing'
                      WHEN 2 * valid_trips < row_count THEN 'rejected'
                      WHEN 2 * valid_trips < usual_trips THEN 'thin' END"""
    return all_days.withColumn("problem", F.expr(problem_expr)).filter(
        "problem IS NOT NULL"
    )


def mart_impact(
    first_issues: DataFrame,
    reissues: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_TRIPS,
) -> DataFrame:
    """Return the zone-hours that loading the re-issued files would add, remove or update in the mart."""
    trips = with_measures(
        clean(_union_file_versions(first_issues, reissues), keep=_FILE_KEYS)
    )
    is_latest_version = F.col("reissued") | ~F.col("source_month").isin(
        list_source_months(reissues)
    )
    location_hour_totals = aggregate_earnings(
        trips,
        "pu_location_id",
        "pickup_hour",
        F.expr("NOT reissued AS before"),
        is_latest_version.alias("after"),
    )
    states = ("before", "after")
    agg_exprs = (
        F.expr(f"sum(IF({state}, {name}, 0)) AS {name}_{state}")
        for state in states
        for name in EARNINGS_TOTALS
    )
    zone_hour_totals = (
        with_zone_names(location_hour_totals, zones)
        .filter("pu_zone IS NOT NULL")
        .groupBy(*ZONE_HOUR)
        .agg(*agg_exprs)
    )
    metrics = zone_hour_totals.select(
        *ZONE_HOUR,
        *(F.col(f"trip_count_{state}").alias(f"trips_{state}") for state in states),
        *(
            rounded_hourly_rate(f"total_cents_{state}", f"seconds_{state}").alias(
                f"rate_{state}"
            )
            for state in states
        ),
    )
    change_expr = f"""CASE WHEN greatest(trips_before, trips_after) < {min_trips} THEN NULL
                      WHEN trips_before < {min_trips} THEN 'enters'
                      WHEN trips_after < {min_trips} THEN 'leaves'
                      WHEN trips_before != trips_after OR rate_before != rate_after THEN 'changes' END"""
    return metrics.withColumn("change", F.expr(change_expr)).filter(
        "change IS NOT NULL"
    )


def _union_file_versions(first_issues: DataFrame, reissues: DataFrame) -> DataFrame:
    return first_issues.withColumn("reissued", F.lit(False)).unionByName(
        reissues.withColumn("reissued", F.lit(True)), allowMissingColumns=True
    )
