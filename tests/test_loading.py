"""Tests for landing monthly files and loading the raw table, including idempotency and crash recovery."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabyield.functions.months import InvalidMonthError
from cabyield.plans import loading, resumable
from cabyield.session import changed_settings
from cabyield.sources import landing
from cabyield.sources.raw_index import RawIndex
from cabyield.sources.schemas import RAW_TRIPS
from cabyield.sources.tables import Table
from cabyield.sources.trip_files import conform, read_months
from cabyield.sources.warehouse import Warehouse
from tests.builders import (
    make_monthly_rows,
    make_edge_case_rows,
    raw_rows,
    trip,
    write_parquet,
)
from tests.comparing import assert_same_rows, rows
from tests.storage import (
    crashes_before_write,
    list_data_files,
    retry_with_injected_crashes,
)

# Vendor IDs identify the rows in assertions.
DECEMBER = make_monthly_rows(
    "2022-12",
    trip("2022-12-20", vendorid=1),
    trip("2023-01-01", vendorid=2),
    trip(None, vendorid=3),
)
JANUARY = make_monthly_rows(
    "2023-01",
    trip("2022-12-20", vendorid=4),
    trip("2023-01-05", vendorid=5),
    trip(None, vendorid=6),
)
JANUARY_REISSUE = make_monthly_rows(
    "2023-01", trip("2022-12-20", vendorid=7), *[trip("2023-01-06", vendorid=8)] * 2
)


def read_vendor_ids(warehouse):
    return [vendor_id for (vendor_id,) in rows(warehouse.raw_trips.read(), "vendorid")]


def ingest(warehouse, trips):
    months = sorted({row["source_month"] for row in trips})
    return loading.ingest_months(warehouse, raw_rows(warehouse.spark, trips), months)


def test_landing_and_loading_preserve_source_rows(spark, warehouse):
    trips = make_edge_case_rows("2023-03", 300)
    assert ingest(warehouse, trips) == len(trips)
    assert list_data_files(warehouse.landing_path("trips"), "/year=2023/month=03/")
    assert_same_rows(
        warehouse.raw_trips.read().select(*RAW_TRIPS.names),
        conform(raw_rows(spark, trips)),
    )


@pytest.mark.parametrize("month", ["2023-1", "2023-06"])
def test_ingest_rejects_invalid_month_before_any_write(spark, warehouse, month):
    with pytest.raises(InvalidMonthError):
        loading.ingest_months(
            warehouse, raw_rows(spark, JANUARY), ["2023-01", month], date(2023, 5, 15)
        )
    assert not Path(warehouse.root).exists()


def test_ingest_deletes_only_rows_in_target_pickup_month(warehouse):
    ingest(warehouse, DECEMBER)
    december_20_files = list_data_files(warehouse.raw_trips.path, "2022-12-20")

    ingest(warehouse, JANUARY)
    assert read_vendor_ids(warehouse) == [1, 3, 4, 5, 6]
    ingest(warehouse, JANUARY_REISSUE)
    assert read_vendor_ids(warehouse) == [1, 3, 4, 6, 7, 8, 8]
    assert december_20_files < list_data_files(warehouse.raw_trips.path)


def test_ingest_is_idempotent_across_crashes_and_reordered_input(warehouse):
    ingest(warehouse, DECEMBER)
    assert retry_with_injected_crashes(lambda: ingest(warehouse, JANUARY)) >= 3
    ingest(warehouse, JANUARY[::-1])
    assert read_vendor_ids(warehouse) == [1, 3, 4, 5, 6]


def test_unchanged_file_is_reloaded_only_if_rows_are_missing(warehouse):
    ingest(warehouse, JANUARY)
    files_before = list_data_files(warehouse.root)
    ingest(warehouse, JANUARY[::-1])
    assert list_data_files(warehouse.root) == files_before

    warehouse.raw_trips.truncate(warehouse.raw_trips.partitions("*", "*", "2022-12-01"))
    ingest(warehouse, JANUARY)
    assert read_vendor_ids(warehouse) == [4, 5, 6]


def test_multi_month_ingest_matches_sequential_ingests(warehouse):
    ingest(warehouse, JANUARY + DECEMBER)
    assert read_vendor_ids(warehouse) == [1, 3, 4, 5, 6]


def test_multi_month_rerun_rewrites_nothing_after_out_of_month_row_is_deleted(
    warehouse,
):
    assert ingest(warehouse, JANUARY + DECEMBER) == 5
    files_before = list_data_files(warehouse.root)
    assert (
        ingest(warehouse, JANUARY + DECEMBER) == 5
        and list_data_files(warehouse.root) == files_before
    )


@pytest.mark.parametrize("damage", ["", '{"unsettled": [], "fol'])
def test_corrupt_index_is_rebuilt_from_table(warehouse, damage):
    ingest(warehouse, DECEMBER)
    folders = RawIndex(warehouse).folders
    Path(warehouse.note("raw_trips").path).write_text(damage)
    assert RawIndex(warehouse).folders == folders and ingest(warehouse, JANUARY) == 5


def test_reload_replaces_rows_from_interrupted_load(spark, warehouse, monkeypatch):
    original_overwrite = Table.overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "overwrite_partitions",
            lambda table, df: original_overwrite(table, df) or 1 / 0,
        )
        loading.replace_files(warehouse, raw_rows(spark, JANUARY))
    assert loading.replace_files(warehouse, raw_rows(spark, JANUARY_REISSUE)) == 3
    assert read_vendor_ids(warehouse) == [7, 8, 8]


def test_empty_month_warns_and_deletes_raw_rows_but_keeps_landed_rows(
    spark, warehouse, caplog
):
    ingest(warehouse, JANUARY)
    assert loading.ingest_months(warehouse, raw_rows(spark, DECEMBER), ["2023-01"]) == 2
    assert (
        "2023-01 HAS NO ROWS" in caplog.text
        and landing.read_landed(warehouse, ["2023-01"]).count() == 3
    )


def test_reload_replaces_only_matching_source_month(spark, warehouse):
    loading.replace_files(warehouse, raw_rows(spark, DECEMBER + JANUARY))
    december_files = list_data_files(warehouse.raw_trips.path, "source_month=2022-12")

    retry_with_injected_crashes(
        lambda: loading.replace_files(warehouse, raw_rows(spark, JANUARY_REISSUE))
    )

    assert loading.replace_files(warehouse, raw_rows(spark, JANUARY_REISSUE)) == 6
    assert read_vendor_ids(warehouse) == [1, 2, 3, 7, 8, 8]
    assert (
        list_data_files(warehouse.raw_trips.path, "source_month=2022-12")
        == december_files
    )


def test_resumed_backfill_skips_completed_months(spark, warehouse):
    source_df = raw_rows(spark, DECEMBER + JANUARY)
    months = ["2022-12", "2023-01"]

    def is_journal_write_after_january_load(_, path):
        return "journal" in path and bool(
            list_data_files(warehouse.raw_trips.path, "source_month=2023-01")
        )

    assert crashes_before_write(
        lambda: resumable.resume_backfill(warehouse, source_df, months),
        is_journal_write_after_january_load,
    )
    december_files = list_data_files(warehouse.raw_trips.path, "source_month=2022-12")
    resumable.resume_backfill(Warehouse(spark, warehouse.root), source_df, months)

    assert rows(resumable.backfill_progress(warehouse)) == [
        ("2022-12", 1, 3, 2, 24.0),
        ("2023-01", 2, 3, 2, 24.0),
    ]
    assert (
        list_data_files(warehouse.raw_trips.path, "source_month=2022-12")
        == december_files
    )


def test_landing_reissued_file_supersedes_only_that_month(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), str(tmp_path / "bucket"))
    landing.land_files(warehouse, raw_rows(spark, DECEMBER + JANUARY))
    december_files = list_data_files(warehouse.landing_root, "year=2022/month=12")

    landing.land_files(warehouse, raw_rows(spark, JANUARY_REISSUE))

    january_df = landing.read_landed(warehouse, ["2023-01", "2023-02"])
    assert rows(january_df, "vendorid") == [(7,), (8,), (8,)]
    assert all("month=01" in file for file in january_df.inputFiles())
    assert (
        december_files
        and list_data_files(warehouse.landing_root, "year=2022/month=12")
        == december_files
    )


def test_read_months_unions_by_column_name_despite_case_and_type_differences(
    spark, tmp_path
):
    write_parquet(tmp_path / "trips_2023-01.parquet", [trip(pulocationid=5)])
    drifted_df = spark.range(1).select(
        F.lit(2).alias("passenger_count"), F.lit(6).alias("PULocationID"), "id"
    )
    drifted_df.write.parquet(str(tmp_path / "trips_2023-02.parquet"))
    path_template = str(tmp_path / "trips_{month}.parquet")

    source_df = read_months(spark, path_template, ["2023-01", "2023-02"])

    assert rows(
        source_df,
        "source_month",
        "pulocationid",
        "passenger_count",
        "store_and_fwd_flag",
        "id",
    ) == [
        ("2023-01", 5, 1.0, "N", None),
        ("2023-02", 6, 2.0, None, 0),
    ]
    with pytest.raises(AnalysisException):
        read_months(spark, path_template, ["2023-03"])


def test_conform_does_not_shift_utc_timestamps_to_session_time_zone(spark):
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        source_df = spark.sql(
            "SELECT TIMESTAMP '2023-01-10 08:00:00Z' AS tpep_pickup_datetime"
        )
        assert rows(conform(source_df), "tpep_pickup_datetime") == [
            (datetime(2023, 1, 10, 8),)
        ]
