"""Recover data skipped by watermark-based incremental builds, without a full rebuild."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabyield.functions.fingerprints import fingerprints
from cabyield.operators.cleaning import clean
from cabyield.plans import building
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StaleDay(NamedTuple):
    """A day on which the clean table differs from the valid raw rows, even if the row counts match."""

    pickup_date: date
    stored_trips: int
    valid_trips: int


def find_stale_days(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> list[StaleDay]:
    """Reconcile the clean table against the valid raw rows. Only one fingerprint per day is shuffled."""
    valid_trips = clean(
        warehouse.raw_rows() if raw is None else raw, keep=["source_month"]
    )
    stored, expected = (
        fingerprints(trips, "pickup_date").selectExpr(
            "pickup_date", f"struct(*) AS {alias}"
        )
        for alias, trips in (
            ("stored", warehouse.clean_trips.read()),
            ("expected", valid_trips),
        )
    )
    mismatches = stored.join(expected, "pickup_date", "full").filter(
        "stored IS DISTINCT FROM expected"
    )
    daily_counts = mismatches.selectExpr(
        "pickup_date",
        "coalesce(stored.row_count, 0)",
        "coalesce(expected.row_count, 0)",
    )
    return sorted(StaleDay(*row) for row in daily_counts.collect())


def repair_clean(warehouse: Warehouse, raw: DataFrame | None = None) -> list[StaleDay]:
    """Rebuild the stale days and return them. They stay pending until the next mart build."""
    stale_days = find_stale_days(warehouse, raw)
    log.info("%d days of the clean table differ from the raw rows", len(stale_days))
    building.mark_pending(warehouse, [day.pickup_date for day in stale_days])
    building.rebuild_pending_days(warehouse, raw)
    return stale_days
