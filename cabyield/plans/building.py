"""Build the clean table and, once its quality checks pass, the marts.

Builds read the warehouse's raw table unless an external ``raw`` DataFrame is provided.
The raw table is already partitioned by pickup date, so cleaning it requires no shuffle.

Days are marked as pending before they are rewritten and remain pending until the marts are refreshed.
This tells the next run which days to reprocess after an interruption. The watermark alone is not
enough, because a partial write already advances it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame

from cabyield.functions.labels import ACCEPTED_PAYMENT_CODES
from cabyield.functions.months import month_of
from cabyield.marts import publishing
from cabyield.marts.definitions import MART_NAMES
from cabyield.operators.cleaning import (
    EMPTY_WATERMARK,
    clean,
    pickup_date_in,
    with_pickup_date,
)
from cabyield.operators.enrichment import enrich
from cabyield.operators.quality import (
    Check,
    CheckResult,
    accepted_values,
    not_null,
    require,
    run_checks,
    skip_checks,
)
from cabyield.operators.spreading import rows_per_day, repartition_by_day
from cabyield.plans.loading import read_raw_days
from cabyield.session import write_with_metrics
from cabyield.sources.raw_index import RawIndex
from cabyield.sources.schemas import CLEAN_TRIPS, DATE, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENRICHED_VIEW = "enriched_trips"


def clean_checks() -> list[Check]:
    """Return the data quality checks for the clean table."""
    required_cols = ("pickup_date", "pickup_at", "trip_duration_min", "fare_amount")
    return [
        *map(not_null, required_cols),
        accepted_values("payment_type", ACCEPTED_PAYMENT_CODES),
    ]


def full_build(
    warehouse: Warehouse, raw: DataFrame | None = None, skip_rules: Collection[str] = ()
) -> list[CheckResult]:
    """Rebuild the clean table and the marts from scratch."""
    replace_clean(warehouse, raw, skip_rules)
    return build_marts(warehouse)


def incremental_build(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> list[CheckResult]:
    """Add the days after the watermark to the clean table and refresh the marts.

    Skips all checks and writes if the raw table and zones are unchanged since the last build.
    """
    if raw is None and is_up_to_date(warehouse):
        log.info("the marts are up to date")
        return []
    build_clean_incremental(warehouse, raw)
    results = build_marts(warehouse)
    if raw is None:
        mark_up_to_date(warehouse)
    return results


def is_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the raw, zone and mart versions match the last build, with no interrupted job since."""
    is_unchanged = warehouse.note("last_build").read() == _get_table_versions(warehouse)
    is_complete = warehouse.clean_trips.is_committed() and publishing.has_totals(
        warehouse
    )
    return is_unchanged and is_complete and not pending_days(warehouse)


def mark_up_to_date(warehouse: Warehouse) -> None:
    """Record that the marts are up to date with the current raw table and zones."""
    checkpoint = warehouse.note("last_build")
    versions = _get_table_versions(warehouse)
    if checkpoint.read() != versions:
        checkpoint.write(versions)


def replace_clean(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    skip_rules: Collection[str] = (),
    **aggregates: Column,
) -> dict[str, Any]:
    """Overwrite the clean table with all valid raw rows and return their ``aggregates``. Clears existing totals."""
    trips = prepare_clean_trips(warehouse, raw, skip_rules=skip_rules)
    totals = publishing.totals_table(warehouse)
    if totals.exists():
        totals.truncate()
    return write_with_metrics(warehouse.clean_trips.overwrite, trips, **aggregates)


def build_clean_incremental(warehouse: Warehouse, raw: DataFrame | None = None) -> None:
    """Write the days after the watermark, or all days if there is no committed clean table.

    Late-arriving rows for earlier days are ignored here; ``plans.reissues`` and ``plans.repair`` handle them.
    """
    if not warehouse.clean_trips.is_committed():
        replace_clean(warehouse, raw)
        return
    watermark_date = watermark(warehouse)
    days = (
        RawIndex(warehouse).days()
        if raw is None
        else rows_per_day(with_pickup_date(raw))
    )
    mark_pending(warehouse, [day for day in days if day and day > watermark_date])
    rebuild_pending_days(warehouse, raw)


def rebuild_pending_days(
    warehouse: Warehouse, raw: DataFrame | None = None, **aggregates: Column
) -> dict[str, Any]:
    """Overwrite the clean table's pending partitions. Days with no valid trips are left empty.

    Returns the ``aggregates`` of the written trips, or an empty dict if there were no days to write.
    """
    if not warehouse.clean_trips.is_committed():
        return replace_clean(warehouse, raw, **aggregates)
    days = pending_days(warehouse)
    if not days:
        return {}
    log.info("rebuilding %d days of the clean table", len(days))
    write = partial(
        warehouse.clean_trips.overwrite_partitions,
        covering=[(str(day),) for day in days],
    )
    return write_with_metrics(
        write, prepare_clean_trips(warehouse, raw, days), **aggregates
    )


def build_marts(
    warehouse: Warehouse, failures: Sequence[int] | None = None
) -> list[CheckResult]:
    """Validate and aggregate the clean trips not yet reflected in the marts, then publish the marts.

    Raises ``QualityError`` before modifying any marts or totals if those trips fail a check.
    Pass ``failures`` to skip the validation scan if the counts were collected while writing all of those trips.
    """
    if publishing.has_totals(warehouse):
        months = {month_of(day) for day in pending_days(warehouse)}
        trips = warehouse.clean_trips.read_partitions(
            (f"{month}-*",) for month in months
        )
        results = validate_clean_trips(trips, failures)
        publishing.replace_month_totals(warehouse, trips, months)
    else:
        trips = warehouse.clean_trips.read()
        results = validate_clean_trips(trips, failures)
        publishing.replace_all_totals(warehouse, trips)
    results += publishing.publish_marts(warehouse)
    clear_pending(warehouse)
    return results


def validate_clean_trips(
    trips: DataFrame, failures: Sequence[int] | None = None
) -> list[CheckResult]:
    """Run the clean table's checks, or use precomputed ``failures``. On failure, report mart checks as skipped."""
    results = run_checks("clean_trips", trips, clean_checks(), failures)
    require(results + skip_checks(publishing.TESTED_MART, publishing.mart_checks()))
    return results


def register_enriched_view(
    warehouse: Warehouse, name: str = ENRICHED_VIEW
) -> DataFrame:
    """Enrich the stored clean trips and register them as a temporary view."""
    enriched = enrich(
        warehouse.clean_trips.read().selectExpr(*CLEAN_TRIPS.names),
        warehouse.zones.read(),
    )
    enriched.createOrReplaceTempView(name)
    return enriched


def read_clean_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read the clean trips for the given pickup dates, listing only those partitions."""
    return warehouse.clean_trips.read_partitions((str(day),) for day in days)


def watermark(warehouse: Warehouse) -> date:
    """Return the pickup date of the clean table's latest non-empty partition."""
    days = (
        date.fromisoformat(day)
        for (day,) in reversed(warehouse.clean_trips.partitions("[0-9]*"))
    )
    return next(
        (day for day in days if not read_clean_days(warehouse, [day]).isEmpty()),
        EMPTY_WATERMARK,
    )


def pending_days(warehouse: Warehouse) -> set[date]:
    """Return the days with changes not yet propagated to the marts."""
    return {row.pickup_date for row in _pending_table(warehouse).read().collect()}


def mark_pending(warehouse: Warehouse, days: Collection[date]) -> None:
    """Record ``days`` in the pending table before they are modified."""
    if days:
        _pending_table(warehouse).append_values([(day,) for day in days])


def clear_pending(warehouse: Warehouse) -> None:
    """Clear the pending days once the marts reflect all changes."""
    table = _pending_table(warehouse)
    if table.exists():
        table.truncate()


def prepare_clean_trips(
    warehouse: Warehouse,
    raw: DataFrame | None,
    days: Collection[date] = (),
    skip_rules: Collection[str] = (),
) -> DataFrame:
    """Return the clean trips for ``days`` (all days by default), partitioned for writing."""
    if raw is None:
        raw_trips = read_raw_days(warehouse, days) if days else warehouse.raw_rows()
        return clean(raw_trips, ["source_month"], skip_rules)
    dated_trips = (
        with_pickup_date(raw).filter(pickup_date_in(days))
        if days
        else with_pickup_date(raw)
    )
    return repartition_by_day(
        clean(dated_trips, ["source_month"], skip_rules),
        rows_per_day(dated_trips),
        "pickup_at",
    )


def _get_table_versions(warehouse: Warehouse) -> list[str | None]:
    return [
        RawIndex(warehouse).digest(),
        warehouse.zones.version(),
        *map(warehouse.mart_version, MART_NAMES),
    ]


def _pending_table(warehouse: Warehouse) -> Table:
    return warehouse.table("pending_days", columns(pickup_date=DATE))
