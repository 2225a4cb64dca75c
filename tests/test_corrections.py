"""Tests that a merge scans the affected days once and partitions them using exact row counts."""

from __future__ import annotations

from datetime import date

import pytest

from cabyield.operators.spreading import day_counts, rows_per_day
from cabyield.plans import corrections
from cabyield.session import write_with_metrics
from tests.builders import raw_rows, trip
from tests.comparing import rows
from tests.storage import list_data_files, fail_first_task_attempt, count_file_scans


def test_merge_scans_existing_and_staged_trips_once(spark, warehouse):
    corrections.load_keyed_trips(
        warehouse, raw_rows(spark, [trip(), trip("2023-01-11")])
    )
    incoming = raw_rows(spark, [trip(total_amount=9.0), trip("2023-01-12")])

    scan_counts = count_file_scans(
        spark, lambda: corrections.merge_corrections(warehouse, incoming)
    )

    assert any("keyed_trips_staged" in file for file in scan_counts) and set(
        scan_counts.values()
    ) == {1}


@pytest.mark.parametrize("days", [1, 3, 6, 96, 3000])
def test_daily_row_counts_are_exact_despite_task_retries(spark, warehouse, days):
    date_expr = f"date_add(DATE '1969-12-30', int(IF(id < 9000, id % {days}, 0))) AS pickup_date"
    trips = spark.range(0, 12_000, 1, 2).selectExpr(date_expr)
    table = warehouse.table("days", trips.schema)

    metrics = write_with_metrics(
        table.overwrite, fail_first_task_attempt(trips), sizes=day_counts(days)
    )

    assert dict(metrics["sizes"]) == rows_per_day(trips)


@pytest.mark.parametrize(
    "incoming",
    [[], [trip(None), trip(payment_type=0)]],
    ids=["no rows", "no valid rows"],
)
def test_merge_without_valid_trips_leaves_table_unchanged(spark, warehouse, incoming):
    corrections.load_keyed_trips(warehouse, raw_rows(spark, [trip()]))
    files_before = list_data_files(corrections.keyed_trips(warehouse).path)

    corrections.merge_corrections(warehouse, raw_rows(spark, incoming))

    assert (
        files_before
        and list_data_files(corrections.keyed_trips(warehouse).path) == files_before
    )


def test_merge_matches_null_keys_and_deduplicates_corrections(spark, warehouse):
    null_key_trip = trip(vendorid=None, pulocationid=None, dolocationid=None)
    corrections.load_keyed_trips(warehouse, raw_rows(spark, [null_key_trip] * 2))
    incoming = raw_rows(
        spark, [null_key_trip | {"total_amount": 9.0}, trip("1969-12-31 23:58")] * 3
    )

    for _ in range(2):
        corrections.merge_corrections(warehouse, incoming)

    result = rows(
        corrections.read_merge_results(warehouse),
        "date(pickup_at)",
        "action",
        "previous_total",
        "total_amount",
    )
    assert result == [
        (date(1969, 12, 31), "inserted", None, 12.0),
        (date(2023, 1, 10), "updated", 12.0, 9.0),
    ]
