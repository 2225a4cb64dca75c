"""Test that a sync validates and compares trips during the write, and rescans them only to aggregate."""

from __future__ import annotations

import pytest

from cabyield.operators.quality import QualityError, not_null
from cabyield.plans import building
from cabyield.plans.deliveries import sync_deliveries
from tests.builders import (
    make_monthly_rows,
    make_edge_case_rows,
    trip,
    write_parquet,
    zone_rows,
)
from tests.storage import list_data_files, count_file_scans
from tests.test_building import FEBRUARY, JANUARY, LATE_TRIP, assert_built_from


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes complete monthly files and syncs them to the warehouse."""
    path_template = str(tmp_path / "trips_{month}.parquet")
    warehouse.zones.overwrite(zone_rows(spark))

    def publish_and_sync(*files):
        for file_rows in files:
            write_parquet(
                path_template.format(month=file_rows[0]["source_month"]), file_rows
            )
        return sync_deliveries(warehouse, path_template)

    return publish_and_sync


def get_scan_counts(scans, path_fragment):
    return {count for path, count in scans.items() if path_fragment in path}


def test_new_files_are_scanned_only_for_cleaning_and_aggregation(
    spark, warehouse, deliver
):
    initial_scans = count_file_scans(spark, lambda: deliver(JANUARY))
    incremental_scans = count_file_scans(spark, lambda: deliver(FEBRUARY + LATE_TRIP))

    assert (
        get_scan_counts(initial_scans, "/raw_trips/")
        == get_scan_counts(initial_scans, "/clean_trips/")
        == {1}
    )
    assert get_scan_counts(incremental_scans, "/raw_trips/") == {
        2
    } and not get_scan_counts(incremental_scans, "/clean_trips/")
    assert_built_from(warehouse, JANUARY + FEBRUARY + LATE_TRIP)


def test_rebuilt_partitions_with_nulls_and_duplicates_are_not_rescanned(
    spark, warehouse, deliver
):
    overlapping_rows = make_monthly_rows(
        "2023-02", *make_edge_case_rows("2023-01", 300)
    )
    reissued_rows = make_edge_case_rows("2023-01", 100, seed=1)
    deliver(JANUARY, overlapping_rows)

    scans = count_file_scans(spark, lambda: deliver(reissued_rows))

    assert not any(
        get_scan_counts(scans, path)
        for path in list_data_files(warehouse.clean_trips.path)
    )
    assert max(get_scan_counts(scans, "/raw_trips/source_month=2023-01")) == 2
    assert_built_from(warehouse, reissued_rows + overlapping_rows)


@pytest.mark.parametrize(
    "earlier", [[], [JANUARY], [FEBRUARY]], ids=["first file", "new file", "re-issue"]
)
def test_failed_quality_check_aborts_sync_before_updating_marts(
    warehouse, deliver, monkeypatch, earlier
):
    checks = [*building.clean_checks(), not_null("tip_amount")]
    monkeypatch.setattr(building, "clean_checks", lambda: checks)
    deliver(*earlier)
    mart_files_before = list_data_files(warehouse.root, "/warehouse/mart")

    for _ in range(2):
        with pytest.raises(QualityError, match=r"tip_amount not_null \(2 rows\)"):
            deliver(FEBRUARY + [trip("2023-02-09", tip_amount=None)] * 2)

    assert list_data_files(warehouse.root, "/warehouse/mart") == mart_files_before


def test_files_with_only_null_pickups_produce_no_clean_trips(warehouse, deliver):
    for file_rows in (
        make_monthly_rows("2023-01", trip(None)),
        JANUARY,
        make_monthly_rows("2023-02", trip(None)),
    ):
        deliver(file_rows)
    for num_copies in (1, 2):
        report = deliver(make_monthly_rows("2023-01", trip(None)) * num_copies)

    assert report == ([("2023-01", "replaced", 2), ("2023-02", "unchanged", 1)], 3)
    assert_built_from(warehouse, [])
