"""Split raw rows into the clean and quarantine tables and reconcile the row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabyield.operators.cleaning import rejected
from cabyield.operators.quality import CheckResult, require
from cabyield.plans.building import replace_clean
from cabyield.session import run_concurrently
from cabyield.sources.trip_files import conform
from cabyield.sources.warehouse import Warehouse


def split_valid_and_rejected(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> tuple[int, int]:
    """Overwrite both tables and return their row counts, which must sum to the count of the raw table or ``raw``."""
    trips = warehouse.raw_rows() if raw is None else conform(raw)

    def write_clean() -> int:
        replace_clean(warehouse, raw)
        return warehouse.clean_trips.read().count()

    def write_quarantine() -> int:
        warehouse.quarantine.overwrite(rejected(trips))
        return warehouse.quarantine.read().count()

    clean_rows, rejected_rows, raw_rows = run_concurrently(
        warehouse.spark, write_clean, write_quarantine, trips.count
    )
    require(
        [
            CheckResult(
                "quarantine",
                "*",
                "completes_clean_trips",
                abs(raw_rows - clean_rows - rejected_rows),
            )
        ]
    )
    return clean_rows, rejected_rows
