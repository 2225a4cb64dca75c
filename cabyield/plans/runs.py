"""End-to-end jobs: bootstrap, scheduled run and backfill. Each fails fast on the first error."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from cabyield.functions.months import (
    add_months,
    month_of,
    month_range,
    validate_month,
    target_month,
)
from cabyield.operators.cleaning import clean
from cabyield.operators.quality import CheckResult
from cabyield.plans.building import (
    full_build,
    incremental_build,
    read_clean_days,
    watermark,
)
from cabyield.plans.loading import MonthLoader, ingest_months, read_raw_days
from cabyield.sources.raw_index import RawIndex
from cabyield.sources.trip_files import filter_source_months
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_MONTH = "2023-01"


class MonthBehindWatermarkError(RuntimeError):
    """An entire file is behind the watermark, so incremental builds will never process it."""


def bootstrap_warehouse(
    warehouse: Warehouse, files: DataFrame, zones: DataFrame, month: str = FIRST_MONTH
) -> list[CheckResult]:
    """Write the zones, ingest one month and build all downstream tables. Directories are created as needed."""
    validate_month(month)
    warehouse.zones.overwrite(zones)
    return load_and_build(warehouse, files, month)


def run_scheduled(
    warehouse: Warehouse,
    files: DataFrame,
    run_date: date,
    month_override: str | None = None,
) -> list[CheckResult]:
    """Ingest the target month for ``run_date``, add its new days and refresh the marts."""
    month = target_month(run_date, month_override)
    log.info("the run of %s loads %s", run_date, month)
    return load_and_build(warehouse, files, month, run_date)


def load_and_build(
    warehouse: Warehouse, files: DataFrame, month: str, run_date: date | None = None
) -> list[CheckResult]:
    """Ingest one month, incrementally build and validate the clean table, and refresh the marts."""
    ingest_months(warehouse, files, [month], run_date)
    results = incremental_build(warehouse)
    watermark_date = watermark(warehouse)
    if month_of(watermark_date) > add_months(month, 1):
        log.warning(
            "the clean table reaches to %s, well past %s; trips before that day need `apply` or `repair`",
            watermark_date,
            month,
        )
    return results


def validate_month_built(warehouse: Warehouse, month: str) -> None:
    """Raise if a stored file has valid trips in its own month but none of them are in the clean table."""
    days = [day for day in RawIndex(warehouse).days(month) if month_of(day) == month]
    if not filter_source_months(read_clean_days(warehouse, days), month).isEmpty():
        return
    if not clean(filter_source_months(read_raw_days(warehouse, days), month)).isEmpty():
        raise MonthBehindWatermarkError(
            f"all of {month} lies behind the watermark {watermark(warehouse)}; use `apply` or `repair`"
        )


def backfill(
    warehouse: Warehouse,
    files: DataFrame,
    first_month: str,
    last_month: str,
    loader: MonthLoader = ingest_months,
) -> list[CheckResult]:
    """Load a range of months, then build once.

    Uses a full build, since historical data is usually behind the clean table's watermark.
    """
    loader(warehouse, files, month_range(first_month, last_month))
    return full_build(warehouse)
