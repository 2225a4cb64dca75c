"""What a stream remembers, filed by day, so that a batch reads and writes only the days it touches.

A day's rows are a full snapshot followed by a few additions, each in a folder of its own. The folders
are used in rotation, with one to spare: a batch never overwrites what it reads, and a repeated batch
finds the same rows as the first attempt did. The files of a day do not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabyield.operators.joins import broadcast_if_within_limit
from cabyield.operators.spreading import DaySizes, repartition_by_day
from cabyield.sources.schemas import BIGINT, DATE, columns
from cabyield.sources.tables import Table, values
from cabyield.sources.warehouse import Warehouse

# Every folder has one row with these columns filled, which also lets a day be written as empty.
_HEADER_SCHEMA = columns(
    batch_id=BIGINT, entry=BIGINT, snapshot=BIGINT, day_size=BIGINT
)


class _DayHeader(NamedTuple):
    """The numbers of a day's latest entry and latest snapshot, and roughly how many rows the day has."""

    entry: int = -1
    snapshot: int = 0
    day_size: int = 0


@dataclass(frozen=True)
class DayStateStore:
    """Rows with a ``pickup_date``. A day is folded into a new snapshot once it has ``max_entries`` folders.

    A crowded day is split over several files by ``time_column``.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    time_column: str
    max_entries: int = 1

    @property
    def table(self) -> Table:
        """All folders, outdated ones included."""
        schema = columns(self.schema, _HEADER_SCHEMA, slot=BIGINT)
        return self.warehouse.table(f"live/{self.name}", schema, "pickup_date", "slot")

    def read(self) -> DataFrame:
        """All rows as of the last batch."""
        return StoredDays(self, _get_latest_headers(self.table.read())).read()

    def before(self, batch_id: int, days: Collection[date]) -> StoredDays:
        """Some days as the batches before ``batch_id`` left them."""
        stored = self.table.read_partitions((str(day),) for day in days)
        return StoredDays(
            self, _get_latest_headers(stored.filter(F.col("batch_id") < batch_id))
        )


@dataclass(frozen=True)
class StoredDays:
    """The stored days among those that a batch asked for."""

    state: DayStateStore
    heads: Mapping[date, _DayHeader]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """The rows of some of the days, by default of all."""
        chosen = {
            day: head for day, head in self.heads.items() if days is None or day in days
        }
        entries = (
            (day, entry)
            for day, head in chosen.items()
            for entry in range(head.snapshot, head.entry + 1)
        )
        folders = ((str(day), str(self._slot(entry))) for day, entry in entries)
        return (
            self.state.table.read_partitions(folders)
            .filter("entry IS NULL")
            .select(*self.state.schema.names)
        )

    def size(self) -> int:
        """Roughly how many rows the days hold."""
        return sum(head.day_size for head in self.heads.values())

    def add(self, rows: DataFrame, sizes: DaySizes, batch_id: int) -> None:
        """Add ``rows`` to the days in ``sizes``. The write runs in the session of ``rows``."""
        heads = {day: self.heads.get(day, _DayHeader()) for day in sizes}
        full = {
            day
            for day, head in heads.items()
            if head.entry - head.snapshot + 1 >= self.state.max_entries
        }
        written = {
            day: size + (heads[day].day_size if day in full else 0)
            for day, size in sizes.items()
        }
        following = {
            day: _DayHeader(
                head.entry + 1,
                head.entry + 1 if day in full else head.snapshot,
                head.day_size + sizes[day],
            )
            for day, head in heads.items()
        }
        self._write(
            rows.select(*self.state.schema.names).union(self.read(full)),
            written,
            following,
            batch_id,
        )

    def replace(self, rows: DataFrame, added: DaySizes, batch_id: int) -> None:
        """Make ``rows`` the whole content of these days and of those in ``added``, to which they have added so many."""
        following = {}
        for day in {*self.heads, *added}:
            head = self.heads.get(day, _DayHeader())
            following[day] = _DayHeader(
                head.entry + 1, head.entry + 1, max(head.day_size, added.get(day, 0))
            )
        self._write(
            rows,
            {day: head.day_size for day, head in following.items()},
            following,
            batch_id,
        )

    def _write(
        self,
        rows: DataFrame,
        sizes: DaySizes,
        heads: Mapping[date, _DayHeader],
        batch_id: int,
    ) -> None:
        if not heads:
            return
        headers = [
            (batch_id, *head, day, self._slot(head.entry))
            for day, head in heads.items()
        ]
        headers = values(
            rows.sparkSession,
            headers,
            columns(_HEADER_SCHEMA, pickup_date=DATE, slot=BIGINT),
        )
        slots = broadcast_if_within_limit(
            headers.select("pickup_date", "slot"), len(heads)
        )
        filed = rows.select(*self.state.schema.names).join(slots, "pickup_date")
        filed = filed.unionByName(headers, allowMissingColumns=True)
        self.state.table.overwrite_partitions(
            repartition_by_day(filed, sizes, self.state.time_column)
        )

    def _slot(self, entry: int) -> int:
        return entry % (self.state.max_entries + 1)


def _get_latest_headers(stored: DataFrame) -> dict[date, _DayHeader]:
    """The latest header of each day. The calendar and the number of folders bound what is collected."""
    headers = (
        stored.filter("entry IS NOT NULL")
        .select("pickup_date", *_DayHeader._fields)
        .collect()
    )
    return {day: _DayHeader(*head) for day, *head in sorted(headers)}
