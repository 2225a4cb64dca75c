"""Propagate new files, reissued files and added rows to the marts, regardless of pickup date.

Unlike a watermark-based build, this handles late-arriving rows and older months, and an incorrect future
timestamp does not block later loads. Trips are validated during the write to the clean table to avoid a second scan.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabyield.functions.fingerprints import fingerprint_where, fingerprints
from cabyield.marts import publishing
from cabyield.operators.cleaning import clean
from cabyield.operators.quality import CheckResult, failure_counts
from cabyield.plans import building, loading
from cabyield.session import write_with_metrics, run_concurrently
from cabyield.sources.manifests import Manifests, read_manifests
from cabyield.sources.raw_index import RawIndex
from cabyield.sources.warehouse import Warehouse

RawChange = Callable[[Warehouse, DataFrame, Manifests], int]


def rebuild_changed_days(warehouse: Warehouse, files: DataFrame) -> set[date]:
    """Replace raw files, rebuild the clean partitions that their old or new versions cover, and return those dates."""
    manifests = read_manifests(files)
    days = _affected_days(warehouse, manifests)
    _apply_change_and_rebuild(warehouse, files, manifests, days, loading.replace_files)
    return days


def apply_files(
    warehouse: Warehouse, files: DataFrame, manifests: Manifests | None = None
) -> list[CheckResult]:
    """Update the raw table, the clean table and the marts with new or reissued ``files``."""
    manifests = read_manifests(files) if manifests is None else manifests
    return _propagate_change(warehouse, files, manifests, loading.replace_files)


def add_rows(warehouse: Warehouse, df: DataFrame) -> list[CheckResult]:
    """Idempotently append raw rows and propagate them to all tables, retaining any stored file for their month."""
    return _propagate_change(warehouse, df, read_manifests(df), loading.add_to_files)


def _propagate_change(
    warehouse: Warehouse, df: DataFrame, manifests: Manifests, update_raw: RawChange
) -> list[CheckResult]:
    """Apply a raw change downstream. Marts are refreshed from only the changed files, unless an earlier job is incomplete."""
    days = _affected_days(warehouse, manifests)
    if not warehouse.clean_trips.is_committed():
        metrics = _apply_change_and_rebuild(
            warehouse, df, manifests, days, update_raw, failures=_clean_failure_counts()
        )
        return building.build_marts(warehouse, metrics["failures"])
    if not publishing.has_totals(warehouse) or building.pending_days(warehouse):
        _apply_change_and_rebuild(warehouse, df, manifests, days, update_raw)
        return building.build_marts(warehouse)

    building.mark_pending(warehouse, days)
    if publishing.has_file_totals(warehouse, manifests):
        results = _replace_trips(
            warehouse, manifests, days, partial(update_raw, warehouse, df, manifests)
        )
    else:
        update_raw(warehouse, df, manifests)
        results = _append_trips(warehouse, manifests)
    building.clear_pending(warehouse)
    return results


def _append_trips(warehouse: Warehouse, months: Collection[str]) -> list[CheckResult]:
    """Append trips from files not yet in the clean table. Existing trips are not read, even for out-of-month dates."""
    trips = _read_valid_file_trips(warehouse, months)
    metrics = write_with_metrics(
        warehouse.clean_trips.append, trips, failures=_clean_failure_counts()
    )
    return _refresh_marts(warehouse, trips, months, metrics["failures"])


def _replace_trips(
    warehouse: Warehouse,
    months: Collection[str],
    days: set[date],
    update_raw: Callable[[], int],
) -> list[CheckResult]:
    """Rebuild the clean partitions of previously loaded files, then refresh the marts.

    Rebuilding a partition also picks up trips from other files that an incremental build skipped,
    in which case the whole month is re-aggregated.
    """
    old_fingerprint, _ = run_concurrently(
        warehouse.spark,
        partial(_fingerprint_other_files, warehouse, days, months),
        update_raw,
    )
    fingerprint_expr = fingerprint_where(
        _is_from_other_file(months), warehouse.clean_trips.schema.names
    )
    metrics = building.rebuild_pending_days(
        warehouse, failures=_clean_failure_counts(), others=fingerprint_expr
    )
    results = _refresh_marts(
        warehouse,
        _read_valid_file_trips(warehouse, months),
        months,
        metrics.get("failures"),
    )
    return (
        results
        if metrics.get("others", old_fingerprint) == old_fingerprint
        else building.build_marts(warehouse)
    )


def _read_valid_file_trips(warehouse: Warehouse, months: Collection[str]) -> DataFrame:
    """Return the valid trips from the raw partitions for ``months``. No other partition is read."""
    return clean(
        warehouse.raw_trips.read_partitions((month,) for month in months),
        keep=["source_month"],
    )


def _clean_failure_counts() -> Column:
    return failure_counts(building.clean_checks())


def _refresh_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    months: Collection[str],
    failures: Sequence[int] | None,
) -> list[CheckResult]:
    """Validate and aggregate the ``trips`` from the files for ``months``, then publish the marts."""
    results = building.validate_clean_trips(trips, failures)
    publishing.replace_file_totals(warehouse, trips, months)
    return results + publishing.publish_marts(warehouse)


def _apply_change_and_rebuild(
    warehouse: Warehouse,
    df: DataFrame,
    manifests: Manifests,
    days: set[date],
    update_raw: RawChange,
    **aggregates: Column,
) -> dict[str, Any]:
    building.mark_pending(warehouse, days)
    update_raw(warehouse, df, manifests)
    return building.rebuild_pending_days(warehouse, **aggregates)


def _affected_days(warehouse: Warehouse, manifests: Manifests) -> set[date]:
    incoming_days = {
        day for manifest in manifests.values() for day in manifest.rows_per_day if day
    }
    return incoming_days.union(*map(RawIndex(warehouse).days, manifests))


def _fingerprint_other_files(
    warehouse: Warehouse, days: Collection[date], months: Collection[str]
) -> Row:
    trips = building.read_clean_days(warehouse, days)
    return fingerprints(trips.filter(_is_from_other_file(months))).first()


def _is_from_other_file(months: Collection[str]) -> Column:
    return ~F.col("source_month").isin(list(months))
