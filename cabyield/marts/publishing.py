"""Incremental mart refresh, with cost proportional to the changed data rather than the full history.

Totals are partitioned by source file and pickup month. A new or corrected file overwrites its own
partitions, and changed days overwrite those of their months. The marts are then rebuilt from the totals.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.months import first_day
from cabyield.marts.definitions import build_all_marts
from cabyield.marts.totals import GRAIN, TOTALS, aggregate_totals
from cabyield.operators.enrichment import with_measures
from cabyield.operators.quality import (
    Check,
    CheckResult,
    check_unique,
    not_null,
    require,
    run_checks,
)
from cabyield.session import core_count, run_concurrently
from cabyield.sources.schemas import BIGINT, DATE, STRING, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

TESTED_MART = "earnings_by_zone_hour"

_PARTITION_COLUMNS = ("source_month", "pickup_month")


def mart_checks() -> list[Check]:
    """Return the data quality checks for the zone-hour mart."""
    return [not_null("earnings_per_hour")]


def validate_zone_hour_mart(zone_hours: DataFrame) -> list[CheckResult]:
    """Run the zone-hour mart's data quality checks and raise if any fails."""
    results = run_checks(TESTED_MART, zone_hours, mart_checks())
    require(results)
    return results


def totals_table(warehouse: Warehouse) -> Table:
    """Return the totals table. Its row count scales with zones and months, not with the number of trips."""
    schema = columns(
        GRAIN, **dict.fromkeys(TOTALS, BIGINT), source_month=STRING, pickup_month=DATE
    )
    return warehouse.table("mart_totals", schema, *_PARTITION_COLUMNS)


def has_totals(warehouse: Warehouse) -> bool:
    """Return whether the totals table is committed and non-empty, as an incremental refresh requires."""
    table = totals_table(warehouse)
    return table.is_committed() and bool(table.partitions("*"))


def has_file_totals(warehouse: Warehouse, source_months: Collection[str]) -> bool:
    """Return whether the totals table has partitions for any of ``source_months``."""
    return any(map(totals_table(warehouse).partitions, source_months))


def replace_all_totals(warehouse: Warehouse, clean_trips: DataFrame) -> None:
    """Overwrite the totals table with totals aggregated from ``clean_trips``."""
    totals_table(warehouse).overwrite(_build_stored_totals(clean_trips))


def replace_month_totals(
    warehouse: Warehouse, clean_trips: DataFrame, pickup_months: Collection[str]
) -> None:
    """Recompute totals for the given pickup months. ``clean_trips`` must contain all of their trips."""
    table = totals_table(warehouse)
    stale_partitions = [
        partition
        for month in pickup_months
        for partition in table.partitions("*", str(first_day(month)))
    ]
    table.overwrite_partitions(
        _build_stored_totals(clean_trips), covering=stale_partitions
    )


def replace_file_totals(
    warehouse: Warehouse, clean_trips: DataFrame, source_months: Collection[str]
) -> None:
    """Recompute totals for the given source files. ``clean_trips`` must contain all of their trips."""
    table = totals_table(warehouse)
    stale_partitions = [
        partition
        for month in source_months
        for partition in table.partitions(month, "*")
    ]
    table.overwrite_partitions(
        _build_stored_totals(clean_trips), covering=stale_partitions
    )


def publish_marts(warehouse: Warehouse) -> list[CheckResult]:
    """Rebuild the four marts from the stored totals and validate the zone-hour mart.

    Fails before writing if a location id is duplicated, since the join would double-count its trips.
    """
    zones = warehouse.zones.require().read()
    uniqueness_result, marts = run_concurrently(
        warehouse.spark,
        partial(check_unique, "zones", zones, "locationid"),
        lambda: build_all_marts(totals_table(warehouse).read(), zones),
    )
    require([uniqueness_result])
    write_tasks = (
        partial(warehouse.store_mart, name, mart) for name, mart in marts.items()
    )
    stored_marts = dict(zip(marts, run_concurrently(warehouse.spark, *write_tasks)))
    return validate_zone_hour_mart(stored_marts[TESTED_MART])


def _build_stored_totals(clean_trips: DataFrame) -> DataFrame:
    pickup_month = F.expr("trunc(pickup_date, 'MM') AS pickup_month")
    totals = aggregate_totals(
        with_measures(clean_trips), "source_month", pickup_month, *GRAIN.names
    )
    return totals.repartition(core_count(clean_trips.sparkSession), *_PARTITION_COLUMNS)
