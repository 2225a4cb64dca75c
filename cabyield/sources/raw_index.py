"""Partition index for the raw table, which avoids listing the table's files.

A JSON cache stores the row count of each daily partition. Source months are flagged as ``unsettled`` during
a write, so only those are recounted after a crash. If the cache is missing, the whole table is counted once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabyield.sources.tables import Partition
from cabyield.sources.warehouse import Warehouse


class RawFolder(NamedTuple):
    """Key of a leaf partition: source month, file version (``issue``) and pickup date, which may be null."""

    source_month: str
    issue: str
    day: date | None

    @property
    def issue_partition(self) -> Partition:
        """The parent partition for the whole file version."""
        return self.source_month, self.issue

    @property
    def month_partition(self) -> Partition:
        """The parent partition for this file version and pickup month."""
        return self.source_month, self.issue, str(self.day.replace(day=1))


class RawIndex:
    """Row counts for each partition of the raw table. All writes to the table go through this index."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.raw_trips
        self._note = warehouse.note("raw_trips")
        self.folders: dict[RawFolder, int] = {}
        cached = self._note.read()
        if cached is None:
            self._recount([()] if self._table.exists() else [])
            return
        for month, issue, day, row_count in cached["folders"]:
            if month not in cached["unsettled"]:
                self.folders[
                    RawFolder(month, issue, day and date.fromisoformat(day))
                ] = row_count
        self._recount([(month,) for month in cached["unsettled"]])

    def total_rows(self) -> int:
        """Return the total row count of the raw table."""
        return sum(self.folders.values())

    def of_file(self, source_month: str) -> dict[RawFolder, int]:
        """Return the partition row counts for all stored versions of one source file."""
        return {
            folder: count
            for folder, count in self.folders.items()
            if folder.source_month == source_month
        }

    def days(self, source_month: str | None = None) -> set[date]:
        """Return the distinct pickup dates in the table or in one source file."""
        return {
            folder.day
            for folder in (self.of_file(source_month) if source_month else self.folders)
            if folder.day
        }

    def digest(self, source_month: str | None = None) -> str:
        """Return a hash for detecting changes to the rows of the table or of one source file."""
        folders = self.of_file(source_month) if source_month else self.folders
        return hashlib.sha256(
            repr(sorted(map(repr, folders.items()))).encode()
        ).hexdigest()

    def store(self, df: DataFrame, folders: Mapping[RawFolder, int]) -> None:
        """Write ``df`` and update the index. ``df`` must hold the complete contents of ``folders``."""
        with self._changing(folder.source_month for folder in folders):
            self._table.overwrite_partitions(df)
            self.folders.update(folders)

    def empty(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, each a whole file version or one of its pickup months."""
        if partitions:
            with self._changing(partition[0] for partition in partitions):
                self._table.truncate(partitions)
                self.folders = {
                    folder: row_count
                    for folder, row_count in self.folders.items()
                    if not (
                        folder.issue_partition in partitions
                        or folder.day
                        and folder.month_partition in partitions
                    )
                }

    @contextmanager
    def _changing(self, source_months: Iterable[str]) -> Iterator[None]:
        self._save(unsettled=source_months)
        yield
        self._save()

    def _recount(self, partitions: Collection[Partition]) -> None:
        if partitions:
            counts_df = (
                self._table.read_partitions(partitions)
                .groupBy("source_month", "issue", "pickup_date")
                .count()
            )
            self.folders.update(
                {
                    RawFolder(*folder): row_count
                    for *folder, row_count in counts_df.collect()
                }
            )
            self._save()

    def _save(self, unsettled: Iterable[str] = ()) -> None:
        folders = [
            [month, issue, day and str(day), count]
            for (month, issue, day), count in self.folders.items()
        ]
        self._note.write({"unsettled": sorted(set(unsettled)), "folders": folders})
