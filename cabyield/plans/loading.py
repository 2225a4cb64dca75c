"""Load monthly files into the raw table and read its partitions.

The two load modes differ only for out-of-month rows, whose pickup date is outside their file's month:

* :func:`ingest_months` overwrites by *pickup month*: a file replaces all rows picked up in its month,
  regardless of their source file.
* :func:`replace_files` overwrites by *source file*: a file replaces its own previous version (``issue``),
  leaving rows from other files untouched.

Both use the raw index instead of listing the table's files, so cost does not grow with table history.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.months import (
    first_day,
    month_of,
    validate_month,
    validate_month_format,
)
from cabyield.operators.cleaning import pickup_date_in, with_pickup_date
from cabyield.operators.spreading import repartition_by_day
from cabyield.sources.landing import land_months, read_landed
from cabyield.sources.manifests import Manifest, Manifests, read_manifests
from cabyield.sources.raw_index import RawFolder, RawIndex
from cabyield.sources.trip_files import conform, filter_source_months
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A function that lands and loads the files for the given months: ingest_months or replace_months.
MonthLoader = Callable[[Warehouse, DataFrame, Sequence[str]], int]


def ingest_months(
    warehouse: Warehouse,
    files: DataFrame,
    months: Sequence[str],
    run_date: date | None = None,
) -> int:
    """Land the files for ``months``, clear those pickup months and append the files.

    Equivalent to ingesting the files one at a time, oldest first, but uses a single write.
    Re-ingesting a file targets the same partitions, so even its out-of-month rows are not duplicated.
    A month with no rows in ``files`` is still cleared, with a warning.
    Returns the raw table's row count.
    """
    months = [validate_month(month, run_date) for month in months]
    manifests = land_months(warehouse, files, months)
    for month in sorted(set(months) - set(manifests)):
        log.warning(
            "THE FILE OF %s HAS NO ROWS; every raw trip picked up in that month is being removed",
            month,
        )

    index = RawIndex(warehouse)
    existing = {
        folder.month_partition
        for folder in index.folders
        if folder.day and month_of(folder.day) in months
    }
    incoming = (
        folder
        for month, manifest in manifests.items()
        for folder in get_raw_folder_counts(month, manifest, months)
    )
    index.empty(
        existing - {folder.month_partition for folder in incoming if folder.day}
    )
    _store_files(
        warehouse,
        index,
        read_landed(warehouse, list(manifests), like=files),
        manifests,
        months,
    )
    return _report_row_count(index)


def replace_months(
    warehouse: Warehouse, files: DataFrame, months: Sequence[str]
) -> int:
    """Land the files for ``months`` and load them with :func:`replace_files`."""
    manifests = land_months(
        warehouse, files, [validate_month_format(month) for month in months]
    )
    return replace_files(
        warehouse, read_landed(warehouse, list(manifests), like=files), manifests
    )


def replace_files(
    warehouse: Warehouse, files: DataFrame, manifests: Manifests | None = None
) -> int:
    """Load each file, removing its previous versions only after the write succeeds.

    Passing precomputed ``manifests`` avoids a scan and limits the load to their months.
    Returns the raw table's row count.
    """
    manifests = read_manifests(files) if manifests is None else manifests
    index = RawIndex(warehouse)
    _store_files(warehouse, index, files, manifests)
    stored_versions = {
        folder.issue_partition
        for folder in index.folders
        if folder.source_month in manifests
    }
    index.empty(
        stored_versions
        - {(month, manifest.issue) for month, manifest in manifests.items()}
    )
    return _report_row_count(index)


def add_to_files(warehouse: Warehouse, rows: DataFrame, manifests: Manifests) -> int:
    """Idempotently append ``rows`` to their source months. They are retained until those files are replaced."""
    index = RawIndex(warehouse)
    additions = {
        month: manifest._replace(issue=f"added-{manifest.issue}")
        for month, manifest in manifests.items()
    }
    _store_files(warehouse, index, rows, additions)
    return _report_row_count(index)


def read_raw_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read raw rows for the given pickup dates across all source files, without listing other months' partitions."""
    raw_table = warehouse.raw_trips.require()
    target_days = set(days)
    partitions = {
        folder.month_partition
        for folder in RawIndex(warehouse).folders
        if folder.day in target_days
    }
    return raw_table.read_partitions(partitions).filter(pickup_date_in(days))


def get_raw_folder_counts(
    month: str, manifest: Manifest, cleared_months: Sequence[str] = ()
) -> dict[RawFolder, int]:
    """Return a file's row count per raw folder, excluding rows picked up in later ``cleared_months``."""
    excluded = {cleared for cleared in cleared_months if cleared > month}
    counts = manifest.rows_per_day.items()
    return {
        RawFolder(month, manifest.issue, day): n
        for day, n in counts
        if not (day and month_of(day) in excluded)
    }


def _report_row_count(index: RawIndex) -> int:
    log.info("the raw table holds %d rows", index.total_rows())
    return index.total_rows()


def _store_files(
    warehouse: Warehouse,
    index: RawIndex,
    files: DataFrame,
    manifests: Manifests,
    cleared_months: Sequence[str] = (),
) -> None:
    """Write files that are not yet fully loaded, excluding rows picked up in later ``cleared_months``.

    The scheduled job sees the same file every day for a month, but only needs to write it once.
    """
    warehouse.raw_trips.create()
    expected = {
        month: get_raw_folder_counts(month, manifest, cleared_months)
        for month, manifest in manifests.items()
    }
    missing_months = [
        month
        for month, folders in expected.items()
        if not _is_stored(warehouse, index, folders)
    ]
    log.info(
        "writing %d of %d files to the raw table", len(missing_months), len(manifests)
    )
    if not missing_months:
        return
    trips = with_pickup_date(conform(filter_source_months(files, *missing_months)))
    pickup_month = F.trunc("pickup_date", "MM")
    if len(cleared_months) > 1:
        is_cleared = pickup_month.isin([first_day(month) for month in cleared_months])
        trips = trips.filter(
            ~(is_cleared & (pickup_month > F.to_date("source_month"))).eqNullSafe(True)
        )
    row_counts = sum(
        (Counter(manifests[month].rows_per_day) for month in missing_months), Counter()
    )
    decode_args = ", ".join(
        f"'{month}', '{manifests[month].issue}'" for month in missing_months
    )
    partition_cols = {
        "issue": F.expr(f"decode(source_month, {decode_args})"),
        "pickup_month": pickup_month,
    }
    folders = {
        folder: count
        for month in missing_months
        for folder, count in expected[month].items()
    }
    index.store(
        repartition_by_day(trips, row_counts, "tpep_pickup_datetime").withColumns(
            partition_cols
        ),
        folders,
    )


def _is_stored(
    warehouse: Warehouse, index: RawIndex, folder_counts: dict[RawFolder, int]
) -> bool:
    """Return whether all folders of a file version are indexed and the row count in its Parquet footers matches."""
    if not folder_counts.items() <= index.folders.items():
        return False
    stored = warehouse.raw_trips.read_partitions(
        {folder.issue_partition for folder in folder_counts}
    )
    return stored.count() == sum(folder_counts.values())
