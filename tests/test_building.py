"""Test that incremental builds match full builds, write only changed data and fail on data quality errors."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabyield.functions.months import month_range
from cabyield.marts import publishing
from cabyield.marts.definitions import build_all_marts
from cabyield.marts.totals import GRAIN, aggregate_totals
from cabyield.operators.cleaning import clean
from cabyield.operators.quality import QualityError
from cabyield.plans import (
    building,
    corrections,
    inventory,
    loading,
    quarantine,
    reissues,
    repair,
    runs,
)
from cabyield.plans.deliveries import sync_deliveries
from cabyield.sources.tables import MissingTableError
from cabyield.sources.warehouse import Warehouse
from tests.builders import (
    ZONES,
    make_monthly_rows,
    build_measured_trips,
    make_edge_case_rows,
    raw_rows,
    trip,
    write_parquet,
    zone_rows,
)
from tests.comparing import assert_same_rows, rows
from tests.storage import (
    crashes_before_write,
    list_data_files,
    retry_with_injected_crashes,
    record_storage_accesses,
)

JANUARY = make_monthly_rows(
    "2023-01", *[trip("2023-01-10 08:00")] * 30, trip("2023-01-11"), trip("2023-01-12")
)
FEBRUARY = make_monthly_rows(
    "2023-02",
    *[trip("2023-02-07 08:00", payment_type=2)] * 25,
    trip("2023-02-08", pulocationid=1),
)
LATE_TRIP = make_monthly_rows("2023-02", trip("2023-01-11", total_amount=99.0))
JANUARY_REISSUE = make_monthly_rows(
    "2023-01", *[trip("2023-01-10 08:00")] * 20, trip("2023-01-12", payment_type=0)
)
APRIL = date(2023, 4, 15)


@pytest.fixture
def january(spark, warehouse):
    runs.bootstrap_warehouse(warehouse, raw_rows(spark, JANUARY), zone_rows(spark))
    return warehouse


def assert_built_from(warehouse, trips):
    spark = warehouse.spark
    assert_same_rows(
        warehouse.clean_trips.read(),
        clean(raw_rows(spark, trips), keep=["source_month"]),
    )
    for name, expected_df in build_all_marts(
        aggregate_totals(build_measured_trips(spark, trips), *GRAIN.names),
        zone_rows(spark),
    ).items():
        assert_same_rows(warehouse.mart(name), expected_df)


def test_repeated_bootstrap_does_not_rewrite_trip_files(spark, january):
    trip_files = list_data_files(january.root, "trips/")
    runs.bootstrap_warehouse(january, raw_rows(spark, JANUARY), zone_rows(spark))
    assert trip_files and list_data_files(january.root, "trips/") == trip_files
    assert_built_from(january, JANUARY)


def test_scheduled_run_adds_only_partitions_after_watermark(spark, january):
    files_before = list_data_files(january.clean_trips.path)
    assert building.watermark(january) == date(2023, 1, 12)

    runs.run_scheduled(january, raw_rows(spark, FEBRUARY + LATE_TRIP), APRIL)
    files_after = list_data_files(january.clean_trips.path)
    runs.run_scheduled(january, raw_rows(spark, FEBRUARY + LATE_TRIP), APRIL)

    assert files_before < files_after == list_data_files(january.clean_trips.path)
    assert_built_from(january, JANUARY + FEBRUARY)


def test_scheduled_run_recovers_from_crash_before_any_write(spark, january):
    assert (
        retry_with_injected_crashes(
            lambda: runs.run_scheduled(january, raw_rows(spark, FEBRUARY), APRIL)
        )
        >= 5
    )
    assert_built_from(january, JANUARY + FEBRUARY)


def test_apply_files_ignores_watermark_and_drops_empty_partitions(spark, january):
    reissues.apply_files(january, raw_rows(spark, FEBRUARY + LATE_TRIP))
    assert january.mart("earnings_by_zone_hour").count() == 1
    february_files = list_data_files(january.root, "2023-02")

    reissues.apply_files(january, raw_rows(spark, JANUARY_REISSUE))

    assert list_data_files(january.root, "2023-02") == february_files
    assert_built_from(january, JANUARY_REISSUE + FEBRUARY + LATE_TRIP)


def test_refresh_aggregates_only_changed_file(spark, january, monkeypatch):
    input_files = []
    original_replace = publishing.replace_file_totals

    def record_inputs_and_replace(warehouse, trips, months):
        input_files.extend(trips.inputFiles())
        original_replace(warehouse, trips, months)

    monkeypatch.setattr(publishing, "replace_file_totals", record_inputs_and_replace)
    reissues.apply_files(january, raw_rows(spark, FEBRUARY + LATE_TRIP))

    assert input_files and all("source_month=2023-02" in path for path in input_files)
    assert_built_from(january, JANUARY + FEBRUARY + LATE_TRIP)


def test_new_file_with_late_trips_does_not_read_or_rewrite_existing_partitions(
    spark, january
):
    files_before = list_data_files(january.clean_trips.path)

    accesses = record_storage_accesses(
        lambda: reissues.apply_files(january, raw_rows(spark, FEBRUARY + LATE_TRIP))
    )

    assert not any(
        "clean_trips/pickup_date" in path or "raw_trips/source_month=2023-01" in path
        for path in accesses
    )
    assert files_before < list_data_files(january.clean_trips.path)


def test_apply_files_is_idempotent_after_crash_between_clean_and_totals_writes(
    spark, january
):
    apply = partial(
        reissues.apply_files, january, raw_rows(spark, FEBRUARY + LATE_TRIP)
    )
    assert crashes_before_write(apply, lambda _, path: path.endswith("mart_totals"))
    for _ in range(2):
        apply()
    assert_built_from(january, JANUARY + FEBRUARY + LATE_TRIP)


def test_reissue_loads_previously_skipped_trips_from_other_files_into_marts(
    spark, january
):
    runs.run_scheduled(january, raw_rows(spark, FEBRUARY + LATE_TRIP), APRIL)
    reissues.apply_files(january, raw_rows(spark, JANUARY_REISSUE))
    assert_built_from(january, JANUARY_REISSUE + FEBRUARY + LATE_TRIP)


def test_repair_rebuilds_only_stale_partitions(spark, january):
    updated_trips = [*JANUARY[:30], JANUARY[30] | {"total_amount": 13.0}]
    loading.replace_files(january, raw_rows(spark, updated_trips))
    unchanged_files = list_data_files(january.clean_trips.path, "2023-01-10")

    assert repair.repair_clean(january) == [
        (date(2023, 1, 11), 1, 1),
        (date(2023, 1, 12), 1, 0),
    ]
    building.build_marts(january)

    assert not repair.find_stale_days(january)
    assert list_data_files(january.clean_trips.path, "2023-01-10") == unchanged_files
    assert_built_from(january, updated_trips)


def test_future_watermark_is_logged(spark, warehouse, caplog):
    runs.bootstrap_warehouse(
        warehouse,
        raw_rows(spark, make_monthly_rows("2023-01", trip("2071-06-14"))),
        zone_rows(spark),
    )
    assert "reaches to 2071-06-14" in caplog.text


def test_reissue_recovers_from_crash_before_any_write(spark, january):
    assert (
        retry_with_injected_crashes(
            lambda: reissues.apply_files(january, raw_rows(spark, JANUARY_REISSUE))
        )
        >= 5
    )
    assert building.watermark(january) == date(2023, 1, 10)
    assert_built_from(january, JANUARY_REISSUE)


def test_add_rows_is_idempotent_and_superseded_by_reissue(spark, january):
    for _ in range(2):
        reissues.add_rows(january, raw_rows(spark, [trip()] * 5))
    assert_built_from(january, JANUARY + [trip()] * 5)
    building.full_build(january)
    assert rows(january.mart("airport_runs"), "trip_count") == [(len(JANUARY) + 5,)]

    reissues.apply_files(january, raw_rows(spark, JANUARY_REISSUE))
    assert rows(january.mart("airport_runs"), "trip_count") == [(20,)]


def test_run_without_new_data_is_noop_until_zones_change(spark, january):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(january.root).rglob("*")}

    mtimes_before = get_mtimes()
    runs.load_and_build(january, raw_rows(spark, JANUARY[::-1]), "2023-01")
    assert get_mtimes() == mtimes_before

    january.zones.overwrite(zone_rows(spark))
    mart_files = list_data_files(january.path("marts"))
    runs.load_and_build(january, raw_rows(spark, JANUARY), "2023-01")
    assert not mart_files & list_data_files(january.path("marts"))


def test_scheduled_run_storage_accesses_do_not_grow_with_history(spark):
    def get_accessed_paths(first_month):
        warehouse = Warehouse.scratch(spark)
        raw_df = raw_rows(
            spark,
            [trip(f"{month}-10") for month in month_range(first_month, "2023-02")],
        )
        warehouse.zones.overwrite(zone_rows(spark))
        runs.backfill(warehouse, raw_df, first_month, "2023-01")
        accesses = record_storage_accesses(
            lambda: runs.run_scheduled(warehouse, raw_df, APRIL)
        )
        assert not any(
            "raw_trips/source_month=" in path and "source_month=2023-02" not in path
            for path in accesses
        )
        return sorted(path.removeprefix(warehouse.root) for path in accesses)

    assert get_accessed_paths("2022-12") == get_accessed_paths("2022-02")


def test_sync_detects_changes_recovers_from_crashes_and_skips_unchanged_files(
    spark, warehouse, tmp_path
):
    template = str(tmp_path / "trips_{month}.parquet")
    sync = partial(sync_deliveries, warehouse, template)
    warehouse.zones.overwrite(zone_rows(spark))
    write_parquet(template.format(month="2023-01"), JANUARY)
    write_parquet(template.format(month="2023-02"), FEBRUARY + LATE_TRIP)
    assert sync() == ([("2023-01", "new", 32), ("2023-02", "new", 27)], 59)

    write_parquet(template.format(month="2023-01"), JANUARY_REISSUE)
    write_parquet(template.format(month="2023-02"), LATE_TRIP + FEBRUARY)
    february_files = list_data_files(warehouse.root, "pickup_date=2023-02")
    assert retry_with_injected_crashes(sync) >= 5
    assert list_data_files(warehouse.root, "pickup_date=2023-02") == february_files
    assert_built_from(warehouse, JANUARY_REISSUE + FEBRUARY + LATE_TRIP)

    files_before = list_data_files(warehouse.root)
    assert not any(
        "trips_2023" in path or "_trips/source" in path
        for path in record_storage_accesses(sync)
    )
    write_parquet(template.format(month="2023-01"), [])
    assert (
        sync() == ([("2023-02", "unchanged", 27)], 48)
        and list_data_files(warehouse.root) == files_before
    )


def test_full_build_replaces_previous_output(spark, january):
    raw_files = list_data_files(january.raw_trips.path)
    building.full_build(january, raw_rows(spark, FEBRUARY))
    assert list_data_files(january.raw_trips.path) == raw_files
    assert_built_from(january, FEBRUARY)


def test_failed_quality_check_blocks_mart_updates_until_data_is_fixed(spark, january):
    mart_files = list_data_files(january.path("marts"))
    raw_df = raw_rows(
        spark,
        [trip(), trip(payment_type=0), trip(payment_type=0), trip(payment_type=None)],
    )

    with pytest.raises(QualityError, match=r"payment_type accepted_values \(2 rows\)"):
        building.full_build(january, raw_df, skip_rules=["payment"])
    with pytest.raises(QualityError):
        building.incremental_build(january, raw_df)

    assert list_data_files(january.path("marts")) == mart_files
    assert {result.status for result in building.full_build(january, raw_df)} == {
        "pass"
    }


def test_duplicate_location_id_blocks_mart_publishing(spark, warehouse):
    with pytest.raises(QualityError, match="locationid unique"):
        runs.bootstrap_warehouse(
            warehouse, raw_rows(spark, JANUARY), zone_rows(spark, ZONES + ZONES[:1])
        )
    assert not list_data_files(warehouse.path("marts"))


def test_missing_raw_table_fails_build_and_preserves_existing_output(spark, warehouse):
    warehouse.zones.overwrite(zone_rows(spark))
    building.full_build(warehouse, raw_rows(spark, JANUARY))
    files_before = list_data_files(warehouse.root)

    for job in (building.full_build, repair.repair_clean):
        with pytest.raises(MissingTableError, match="raw_trips"):
            job(warehouse)

    assert list_data_files(warehouse.root) == files_before


def test_missing_zones_table_blocks_mart_publishing(spark, warehouse):
    with pytest.raises(MissingTableError, match="zones"):
        runs.load_and_build(warehouse, raw_rows(spark, JANUARY), "2023-01")
    assert not list_data_files(warehouse.path("marts"))


def test_backfill_loads_data_older_than_watermark(spark, january):
    november = make_monthly_rows("2022-11", trip("2022-11-03 08:10"))
    runs.backfill(january, raw_rows(spark, november), "2022-11", "2022-12")
    assert_built_from(january, november + JANUARY)


def test_enriched_view_is_queryable_with_sql(spark, january):
    building.register_enriched_view(january)
    assert rows(
        spark.sql("SELECT pu_zone, count(*) FROM enriched_trips GROUP BY 1")
    ) == [("Market", len(JANUARY))]


def test_clean_files_are_sorted_by_location_and_lookup_prunes_partitions(
    spark, warehouse
):
    building.replace_clean(
        warehouse, raw_rows(spark, make_edge_case_rows("2023-01", 200))
    )

    for file in list_data_files(warehouse.clean_trips.path):
        locations = (
            pq.ParquetFile(file).read()["pu_location_id"].drop_null().to_pylist()
        )
        assert locations == sorted(locations)
    week_df = inventory.read_location_trips(
        warehouse, 132, date(2023, 1, 4), date(2023, 1, 10)
    )
    assert {file.split("/")[-2] for file in week_df.inputFiles()} == {
        "pickup_date=2023-01-10"
    }


def test_missing_clean_table_falls_back_to_full_build(spark, warehouse):
    loading.replace_files(warehouse, raw_rows(spark, JANUARY))
    assert building.watermark(warehouse) == building.EMPTY_WATERMARK
    building.build_clean_incremental(warehouse, warehouse.raw_trips.read())
    assert warehouse.clean_trips.read().count() == len(JANUARY)


def test_valid_and_quarantined_rows_account_for_all_input(spark, warehouse):
    assert quarantine.split_valid_and_rejected(
        warehouse, raw_rows(spark, JANUARY_REISSUE)
    ) == (20, 1)


@pytest.mark.parametrize(
    "stopped_at",
    range(3),
    ids=["before staging", "before replacing", "after replacing"],
)
def test_corrections_are_upserted_once_and_only_into_affected_partitions(
    spark, warehouse, stopped_at
):
    corrections.load_keyed_trips(
        warehouse,
        raw_rows(spark, [trip(), trip(total_amount=15.0), trip("2023-01-11")]),
    )
    unchanged_files = list_data_files(warehouse.root, "2023-01-11")
    incoming_df = raw_rows(
        spark,
        [trip(total_amount=9.0), trip(vendorid=None), trip(vendorid=2, payment_type=0)],
    )

    merge = partial(corrections.merge_corrections, warehouse, incoming_df)
    assert crashes_before_write(merge, lambda write_index, _: write_index == stopped_at)
    merge()

    merged_rows = rows(
        corrections.keyed_trips(warehouse).read(),
        "vendorid",
        "day(pickup_at)",
        "total_amount",
    )
    assert merged_rows == [(None, 10, 12.0), (1, 10, 9.0), (1, 11, 12.0)]
    assert list_data_files(warehouse.root, "2023-01-11") == unchanged_files
    merge_results = rows(
        corrections.read_merge_results(warehouse), "action", "previous_total"
    )
    assert merge_results == [("inserted", None), ("kept", 12.0), ("updated", 15.0)]
