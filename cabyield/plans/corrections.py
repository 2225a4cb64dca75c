"""Upsert corrections into a table with one row per trip. Trips are never deleted.

``previous_total`` stores a trip's total before its last change. It equals the current total if that
never changed, and is null if a correction inserted the trip. This makes merges idempotent.

The table cannot be rebuilt from the latest files, so merged partitions are fully written to a staging
table before any target partition is overwritten. An interrupted overwrite resumes from staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.operators.cleaning import clean, with_pickup_date
from cabyield.operators.spreading import (
    DaySizes,
    day_counts,
    rows_per_day,
    repartition_by_day,
)
from cabyield.session import write_with_metrics
from cabyield.sources.schemas import (
    BIGINT,
    CLEAN_TRIPS,
    DOUBLE,
    ROUTE,
    TRIP_KEY,
    columns,
)
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

# Key columns are determined by the trip key; detail columns can differ between records of the same trip.
# Spark uses sort-based aggregation here, which is much faster with the highest-cardinality column first.
_KEY_COLUMNS = [
    "pickup_at",
    "dropoff_at",
    "vendorid",
    *ROUTE,
    "pickup_date",
    "trip_duration_min",
]
_DETAIL_COLUMNS = [
    name for name in CLEAN_TRIPS.names if name not in (*_KEY_COLUMNS, "total_amount")
]
_KEYED_TRIPS = columns(CLEAN_TRIPS, vendorid=BIGINT, previous_total=DOUBLE)


def keyed_trips(warehouse: Warehouse) -> Table:
    """Return the deduplicated table with one row per trip."""
    return warehouse.trip_table("keyed_trips", _KEYED_TRIPS)


def load_keyed_trips(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the table with the valid trips in ``raw``, keeping the record with the highest total per trip."""
    if _staging_table(warehouse).exists():
        _staging_table(warehouse).truncate()
    deduplicated = (
        clean(raw, ["vendorid"]).groupBy(*_KEY_COLUMNS).agg(_highest_total_record())
    )
    trips = deduplicated.selectExpr(
        *_KEY_COLUMNS, "best.*", "best.total_amount AS previous_total"
    )
    keyed_trips(warehouse).overwrite(
        repartition_by_day(trips, rows_per_day(with_pickup_date(raw)), "pickup_at")
    )


def merge_corrections(warehouse: Warehouse, raw_corrections: DataFrame) -> None:
    """Upsert the valid trips in ``raw_corrections``, reading and writing only the affected partitions."""
    _apply_staged_days(warehouse)
    corrections = clean(raw_corrections, ["vendorid"])
    days = rows_per_day(corrections)
    merged = _merge_corrections(
        keyed_trips(warehouse).read_partitions((str(day),) for day in days), corrections
    )
    metrics = write_with_metrics(
        _staging_table(warehouse).overwrite, merged, sizes=day_counts(len(days))
    )
    _apply_staged_days(warehouse, dict(metrics["sizes"]))


def read_merge_results(warehouse: Warehouse) -> DataFrame:
    """Return every stored trip with its previous total and merge action: inserted, updated or kept."""
    action = """CASE WHEN previous_total IS NULL THEN 'inserted'
                     WHEN previous_total != total_amount THEN 'updated'
                     ELSE 'kept' END AS action"""
    return (
        keyed_trips(warehouse)
        .read()
        .selectExpr(*TRIP_KEY.names, "total_amount", "previous_total", action)
    )


def _merge_corrections(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge to one row per trip in a single aggregation, preferring corrections and then the highest total."""
    records = existing.selectExpr("*", "false AS is_correction").unionByName(
        corrections.selectExpr("*", "true AS is_correction"), allowMissingColumns=True
    )
    trips = records.groupBy(*_KEY_COLUMNS).agg(
        _highest_total_record("is_correction"),
        F.expr("max(IF(is_correction, NULL, total_amount)) AS stored_total"),
        F.expr("max(previous_total) AS previous_total"),
    )
    previous_total = "IF(best.total_amount = stored_total, previous_total, stored_total) AS previous_total"
    return trips.selectExpr(*_KEY_COLUMNS, "best.*", previous_total).drop(
        "is_correction"
    )


def _highest_total_record(*priority_cols: str) -> Column:
    """Select the top record by ``priority_cols``, then total. Detail columns break ties deterministically."""
    return F.max(F.struct(*priority_cols, "total_amount", *_DETAIL_COLUMNS)).alias(
        "best"
    )


def _apply_staged_days(
    warehouse: Warehouse, row_counts: DaySizes | None = None
) -> None:
    """Overwrite target partitions from staging. Computes ``row_counts`` if omitted, as when resuming a merge."""
    staging = _staging_table(warehouse)
    if not staging.is_committed():
        return
    staged = staging.read()
    row_counts = rows_per_day(staged) if row_counts is None else row_counts
    if row_counts:
        keyed_trips(warehouse).overwrite_partitions(
            repartition_by_day(staged, row_counts, "pickup_at")
        )
        staging.truncate()


def _staging_table(warehouse: Warehouse) -> Table:
    return warehouse.table("keyed_trips_staged", _KEYED_TRIPS)
