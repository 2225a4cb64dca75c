"""A resumable backfill that records its progress, for ranges too long to restart after a failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.plans.building import replace_clean
from cabyield.plans.inventory import with_clean_totals
from cabyield.plans.loading import MonthLoader, replace_months
from cabyield.sources.schemas import BIGINT, STRING, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_pending_months(
    warehouse: Warehouse,
    files: DataFrame,
    months: Sequence[str],
    loader: MonthLoader = replace_months,
) -> list[str]:
    """Start a new attempt, load the months not yet completed, and return them.

    A month is recorded only after its write has committed, and a load overwrites any partial output
    from an interrupted attempt on the same file.
    """
    warehouse.raw_trips.create()
    journal = _journal_table(warehouse)
    entries = journal.read().collect()
    attempt = 1 + max((entry.attempt for entry in entries), default=0)
    pending_months = sorted(set(months) - {entry.source_month for entry in entries})
    journal.append_values([(attempt, None)])
    for month in pending_months:
        loader(warehouse, files, [month])
        journal.append_values([(attempt, month)])
        log.info("attempt %d finished %s", attempt, month)
    return pending_months


def resume_backfill(
    warehouse: Warehouse,
    files: DataFrame,
    months: Sequence[str],
    loader: MonthLoader = replace_months,
) -> None:
    """Load the remaining ``months``, then write the clean table once."""
    load_pending_months(warehouse, files, months, loader)
    replace_clean(warehouse)


def backfill_progress(warehouse: Warehouse) -> DataFrame:
    """Return each completed month with the attempt that completed it and its raw and clean row counts."""
    entries = _journal_table(warehouse).read().filter("source_month IS NOT NULL")
    completed_months = entries.groupBy("source_month").agg(
        F.expr("min(attempt) AS attempt")
    )
    raw_counts = (
        warehouse.raw_trips.read()
        .groupBy("source_month")
        .agg(F.expr("count(*) AS raw_rows"))
    )
    return completed_months.join(raw_counts, "source_month", "left").transform(
        with_clean_totals, warehouse, "source_month"
    )


def _journal_table(warehouse: Warehouse) -> Table:
    """Return the journal table: one row per completed month, plus a null-month row marking each attempt's start."""
    return warehouse.table(
        "backfill_journal", columns(attempt=BIGINT, source_month=STRING)
    )
