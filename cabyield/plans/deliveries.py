"""Sync a warehouse with a directory of delivered files, detecting changes automatically.

Files whose fingerprint (names, sizes and modification times) is unchanged are not opened. The rest are
read once and compared with the stored version by digest, so identical redeliveries are also skipped.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from cabyield.plans import building, reissues
from cabyield.plans.loading import get_raw_folder_counts
from cabyield.sources.manifests import read_manifests
from cabyield.sources.raw_index import RawIndex
from cabyield.sources.trip_files import get_delivery_fingerprints, read_months
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SyncedFile(NamedTuple):
    """A delivered file's sync action (``new``, ``replaced`` or ``unchanged``) and row count."""

    source_month: str
    action: str
    file_rows: int


class SyncReport(NamedTuple):
    """Per-file sync results and the raw table's final row count."""

    files: list[SyncedFile]
    raw_rows: int


def sync_deliveries(warehouse: Warehouse, path_template: str) -> SyncReport:
    """Load new and changed files matching ``path_template`` and propagate the changes to the marts.

    No tables are written if nothing changed. An interrupted sync is completed by the next run.
    If a file is missing or empty, its stored version is preserved.
    """
    fingerprints = get_delivery_fingerprints(warehouse.spark, path_template)
    checkpoint = warehouse.note("deliveries")
    old_index = RawIndex(warehouse)
    last_sync = checkpoint.read() or {}
    candidate_months = [
        month
        for month, fp in fingerprints.items()
        if last_sync.get(month) != [fp, old_index.digest(month)]
    ]

    changed = {}
    if candidate_months:
        files = read_months(warehouse.spark, path_template, candidate_months)
        manifests = read_manifests(files)
        for month in set(candidate_months) - set(manifests):
            log.warning(
                "the delivered file of %s has no rows and is passed over", month
            )
            del fingerprints[month]
        changed = {
            month: new
            for month, new in manifests.items()
            if get_raw_folder_counts(month, new) != old_index.of_file(month)
        }
    was_up_to_date = not old_index.folders or building.is_up_to_date(warehouse)
    if changed:
        reissues.apply_files(warehouse, files, changed)
    if was_up_to_date:
        building.mark_up_to_date(warehouse)
    else:
        building.incremental_build(warehouse)

    new_index = RawIndex(warehouse)
    if candidate_months:
        checkpoint.write(
            {month: [fp, new_index.digest(month)] for month, fp in fingerprints.items()}
        )
    actions = {
        month: "replaced" if old_index.of_file(month) else "new" for month in changed
    }
    row_counts = {
        month: sum(new_index.of_file(month).values()) for month in fingerprints
    }
    synced_files = [
        SyncedFile(month, actions.get(month, "unchanged"), count)
        for month, count in row_counts.items()
    ]
    return SyncReport(synced_files, new_index.total_rows())
