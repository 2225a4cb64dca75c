"""Content fingerprints for source files, used to skip redeliveries of files that are already stored."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from cabyield.functions.fingerprints import fingerprints
from cabyield.functions.months import validate_month_format
from cabyield.functions.wall_clock import date_of
from cabyield.sources.trip_files import conform


class Manifest(NamedTuple):
    """Summary of a file's contents. ``issue`` is an order-independent hash of its rows."""

    issue: str
    rows_per_day: Mapping[date | None, int]


# File manifests keyed by source month.
Manifests = Mapping[str, Manifest]


def read_manifests(files: DataFrame) -> Manifests:
    """Build each file's manifest in a single scan, collecting one row per file and pickup date."""
    trips_df = conform(files).withColumn("pickup_date", date_of("tpep_pickup_datetime"))
    fingerprints_by_month = defaultdict(list)
    for row in fingerprints(trips_df, "source_month", "pickup_date").collect():
        fingerprints_by_month[validate_month_format(row.source_month)].append(row)
    return {
        month: _build_manifest(rows) for month, rows in fingerprints_by_month.items()
    }


def _build_manifest(daily_fingerprints: Sequence[Row]) -> Manifest:
    lines = sorted(" ".join(map(str, row)) for row in daily_fingerprints)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()[:16]
    return Manifest(
        digest, {row.pickup_date: row.row_count for row in daily_fingerprints}
    )
