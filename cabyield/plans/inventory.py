"""Read-only views of warehouse contents, used to verify job results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import dollars, to_hundredths
from cabyield.marts.definitions import MART_NAMES
from cabyield.plans.building import read_clean_days
from cabyield.sources.warehouse import Warehouse

# Per-mart expressions for pu_borough, label, pickup_hour and avg_amount in the common listing schema.
_LISTING_COLUMNS = {
    "earnings_by_zone_hour": (
        "pu_borough",
        "pu_zone",
        "pickup_hour",
        "avg_fare_per_trip",
    ),
    "tipping_by_payment": ("NULL", "payment_method", "NULL", "avg_fare"),
    "airport_runs": (
        "NULL",
        "CAST(is_airport_trip AS STRING)",
        "NULL",
        "avg_total_per_trip",
    ),
    "trip_efficiency": ("NULL", "distance_bucket", "NULL", "avg_total"),
}


def aggregate_count_and_amount(
    df: DataFrame, *keys: str, names: tuple[str, str]
) -> DataFrame:
    """Return the row count and exact sum of ``total_amount`` per group, aliased as ``names``."""
    totals = df.groupBy(*keys).agg(
        F.expr("count(*) AS rows"), F.sum(to_hundredths("total_amount")).alias("cents")
    )
    return totals.select(*keys, "rows", dollars("cents")).toDF(*keys, *names)


def summarize_raw_by_file_and_day(warehouse: Warehouse) -> DataFrame:
    """Return the raw row count and total amount in dollars per source file and pickup date."""
    raw = warehouse.raw_trips.read()
    return aggregate_count_and_amount(
        raw, "source_month", "pickup_date", names=("row_count", "total_amount")
    )


def with_clean_totals(groups: DataFrame, warehouse: Warehouse, key: str) -> DataFrame:
    """Left join the clean table's row counts and earnings on ``key``, filling unmatched rows with zero."""
    names = ("clean_rows", "clean_earnings")
    return groups.join(
        aggregate_count_and_amount(warehouse.clean_trips.read(), key, names=names),
        key,
        "left",
    ).fillna(0, names)


def summarize_layers_by_day(warehouse: Warehouse) -> DataFrame:
    """Return raw and clean row counts and clean earnings for each pickup date in the raw table."""
    raw_counts = (
        warehouse.raw_trips.read()
        .groupBy("pickup_date")
        .agg(F.expr("count(*) AS raw_rows"))
    )
    return with_clean_totals(raw_counts, warehouse, "pickup_date")


def summarize_boroughs(warehouse: Warehouse) -> DataFrame:
    """Return the zone count and the zone-hour mart's rows, trips and earnings for each borough in the zone table."""
    zones = warehouse.zones.read().select("borough")
    mart = warehouse.mart("earnings_by_zone_hour")
    mart_rows = mart.select(
        F.expr("pu_borough AS borough"),
        "trip_count",
        to_hundredths("total_earnings").alias("cents"),
    )
    summary = (
        zones.unionByName(mart_rows, allowMissingColumns=True)
        .groupBy("borough")
        .agg(
            F.expr("count_if(trip_count IS NULL) AS zone_rows"),
            F.expr("count(trip_count) AS mart_rows"),
            F.expr("coalesce(sum(trip_count), 0) AS mart_trips"),
            dollars("sum(cents)").alias("mart_earnings"),
        )
    )
    return summary.filter("zone_rows > 0")


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table, plus the total trip count for each mart."""
    counts = [
        _summarize_table(name, table.read(), "CAST(NULL AS BIGINT)")
        for name, table in warehouse.layers.items()
    ]
    counts += [
        _summarize_table(name, warehouse.mart(name), "coalesce(sum(trip_count), 0)")
        for name in MART_NAMES
    ]
    return reduce(DataFrame.union, counts)


def list_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Union all marts into a common schema of grouping columns, trip count and average amount."""
    mart_dfs = (
        warehouse.mart(name).selectExpr(
            f"'{name}'", borough, label, hour, "trip_count", amount
        )
        for name, (borough, label, hour, amount) in _LISTING_COLUMNS.items()
    )
    combined = reduce(DataFrame.union, mart_dfs)
    return combined.toDF(
        "mart", "pu_borough", "label", "pickup_hour", "trip_count", "avg_amount"
    )


def read_location_trips(
    warehouse: Warehouse, location_id: int, start_date: date, end_date: date
) -> DataFrame:
    """Read a pickup location's clean trips for an inclusive date range, listing and scanning only those partitions."""
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return read_clean_days(warehouse, days).filter(
        F.col("pu_location_id") == location_id
    )


def _summarize_table(name: str, df: DataFrame, trip_count_expr: str) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"{trip_count_expr} AS trip_count",
    )
