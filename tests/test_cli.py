"""End-to-end CLI tests, from ingesting source files to printing reports."""

from __future__ import annotations

from pathlib import Path

import pytest

from cabyield import catalog
from cabyield.cli import main
from cabyield.plans import building, corrections, loading
from cabyield.sources.extracts import read_table
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.totals import live_payment_totals, live_zone_hours
from tests.builders import trip, write_parquet
from tests.comparing import assert_same_rows, rows
from tests.storage import list_data_files

# Synthetic source files. January's last trip has a bad timestamp, and February's first is late-arriving.
FILES = {
    "2023-01": [trip("2023-01-10 08:00")] * 50 + [trip("2023-02-15 08:00")],
    "2023-02": [
        trip("2023-01-10 08:30"),
        trip("2023-02-10 08:00"),
        trip("2023-02-20 08:00"),
    ],
}
HEADER = "LocationID,Borough,Zone,service_zone\n"


@pytest.fixture
def published(warehouse, tmp_path, monkeypatch):
    for month, trips in FILES.items():
        write_parquet(tmp_path / f"trips_{month}.parquet", trips)
    (tmp_path / "zones.csv").write_text(f"{HEADER}10,Centre,Market,Inner\n")
    monkeypatch.setenv("CABYIELD_WAREHOUSE", warehouse.root)
    monkeypatch.setenv("CABYIELD_TRIPS", str(tmp_path / "trips_{month}.parquet"))
    monkeypatch.setenv("CABYIELD_ZONES", str(tmp_path / "zones.csv"))
    return tmp_path


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_extract):
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.overwrite(read_table(spark, odd_extract, "zones"))
    loading.replace_files(warehouse, read_table(spark, odd_extract, "trips"))
    building.full_build(warehouse)
    return warehouse


def mart_trips(warehouse):
    return rows(warehouse.mart("earnings_by_zone_hour"), "pu_zone", "trip_count")


def test_setup_daily_repair_and_reports_end_to_end(warehouse, published, capsys):
    assert main(["setup"]) == 0
    assert main(["daily", "--run-date", "2023-04-03"]) == 0
    assert mart_trips(warehouse) == [("Market", 52)]
    # The repair adds the two skipped trips and drops the out-of-month trip that February's ingest deleted.
    assert main(["repair"]) == main(["test"]) == 0
    assert mart_trips(warehouse) == [("Market", 53)]

    for command, expected_output in [
        (["status"], "2023-02-20"),
        (["report", "top_zone_hours"], "Market"),
        (["analyze", "weekday_hour_earnings"], "Tuesday"),
        (["sql", "SELECT sum(dollars_per_mile) FROM enriched_trips"], "318.0"),
    ]:
        assert main(command) == 0 and expected_output in capsys.readouterr().out


def test_apply_loads_all_trips_and_refresh_zones_updates_marts(
    warehouse, published, monkeypatch
):
    assert (
        main(["load-zones"])
        == main(["ingest", "--month", "2023-01"])
        == main(["build"])
        == 0
    )
    monkeypatch.setenv("CABYIELD_MONTH", "2023-02")
    assert main(["apply"]) == 0
    (published / "zones.csv").write_text(f"{HEADER}10,Centre,Bazaar,Inner\n")
    assert main(["refresh-zones"]) == 0
    assert mart_trips(warehouse) == [("Bazaar", 54)]


@pytest.mark.parametrize("resumable", [[], ["--resumable"]])
@pytest.mark.parametrize(("strays", "trips"), [("keep", 54), ("clear", 53)])
def test_backfill_row_count_depends_only_on_strays_option(
    warehouse, published, resumable, strays, trips
):
    assert (
        main(["load-zones"])
        == main(["backfill", "2023-01", "2023-02", "--strays", strays, *resumable])
        == 0
    )
    assert (
        mart_trips(warehouse) == [("Market", trips)]
        and warehouse.landed_trips.read().count() == 54
    )


def test_sync_loads_all_published_files(warehouse, published, capsys):
    assert main(["load-zones"]) == main(["sync"]) == 0
    assert (
        mart_trips(warehouse) == [("Market", 54)]
        and "|2023-02     |new" in capsys.readouterr().out
    )


def test_fails_on_malformed_lookup_empty_file_or_month_behind_watermark(
    warehouse, published, caplog
):
    write_parquet(
        published / "trips_2023-01.parquet", [*FILES["2023-01"], trip("2071-06-14")]
    )
    assert main(["setup"]) == 0
    files_before = list_data_files(warehouse.root)

    (published / "zones.csv").write_text(f'{HEADER}10,Centre,"Market,Inner\n')
    write_parquet(published / "trips_2023-01.parquet", [])
    assert main(["refresh-zones"]) == main(["ingest", "--month", "2023-01"]) == 1
    assert (
        "line 2 of the lookup" in caplog.text
        and list_data_files(warehouse.root) == files_before
    )

    assert (
        main(["daily", "--month", "2023-02"]) == 1
        and "behind the watermark 2071-06-14" in caplog.text
    )
    assert (
        main(["apply", "--month", "2023-02"])
        == main(["daily", "--month", "2023-02"])
        == 0
    )
    assert main(["ingest", "--month", "2023-01", "--allow-empty"]) == 0


def test_quarantines_invalid_rows_then_previews_and_merges_reissued_file(
    warehouse, published, capsys
):
    write_parquet(
        published / "trips_2023-01.parquet", [*FILES["2023-01"], trip(payment_type=0)]
    )
    assert (
        main(["load-zones"])
        == main(["ingest", "--month", "2023-01"])
        == main(["quarantine"])
        == 0
    )
    assert rows(warehouse.quarantine.read(), "failed_rules") == [(["payment"],)]

    write_parquet(published / "trips_2023-01.parquet", [trip(total_amount=9.0)])
    for aspect, expected_output in {
        "rows": "|51 ",
        "days": "missing",
        "mart": "leaves",
    }.items():
        assert (
            main(["preview", aspect, "--month", "2023-01"]) == 0
            and expected_output in capsys.readouterr().out
        )
    assert main(["merge", "--month", "2023-01"]) == 0
    assert rows(
        corrections.read_merge_results(warehouse), "action", "total_amount"
    ) == [("kept", 12.0), ("updated", 9.0)]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("duration", "predicted_min"),
        ("tips", "predicted_tip"),
        ("card_payment", "card_probability"),
    ],
)
def test_predict_succeeds_only_after_training(
    odd_warehouse, monkeypatch, capsys, name, column
):
    monkeypatch.setenv("CABYIELD_WAREHOUSE", odd_warehouse.root)
    predict_args = ["predict", name, "--month", "2023-03"]
    assert (
        main(predict_args),
        main(["train", name, "--before", "2023-03"]),
        main(predict_args),
    ) == (1, 0, 0)
    assert column in capsys.readouterr().out


def test_forecast_covers_one_week_from_start_date(odd_warehouse, capsys):
    assert (
        main(
            [
                "forecast",
                "2023-01-09",
                "--warehouse",
                odd_warehouse.root,
                "--rows",
                "2000",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert (
        "2023-01-09 00:00" in output
        and "2023-01-15 23:00" in output
        and "2023-01-16" not in output
    )


def test_stream_processes_each_landed_file_once(warehouse, published):
    assert main(["load-zones"]) == 0
    for month in ("2023-01", "2023-02", "2023-02"):
        assert main(["land", "--month", month]) == main(["stream", "zone_hours"]) == 0
    assert rows(live_zone_hours(warehouse).read(), "trip_count") == [(54,)]


def test_streams_do_not_double_count_reissued_file(warehouse, published):
    land_args = ["land", "--month", "2023-01"]
    stream_args = ["stream", *catalog.STREAMS]
    assert main(["load-zones"]) == main(land_args) == main(stream_args) == 0
    files_before = list_data_files(warehouse.path("live")) - list_data_files(
        warehouse.root, "payment_totals"
    )

    for trip_count in (7, 3):
        write_parquet(
            published / "trips_2023-01.parquet", FILES["2023-01"][:trip_count]
        )
        assert main(land_args) == main(stream_args) == 0
        assert rows(
            live_payment_totals(warehouse).read(), "reissued", "trip_count"
        ) == [(True, trip_count)]

    assert (
        list_data_files(warehouse.path("live"))
        - list_data_files(warehouse.root, "payment_totals")
        == files_before
    )


@pytest.mark.parametrize("month", ["2023-1", "2999-01", "2023-03"])
def test_invalid_month_or_missing_file_fails_before_any_write(
    warehouse, published, month
):
    assert main(["setup", "--month", month]) == main(["daily", "--month", month]) == 1
    assert not Path(warehouse.root).exists()


def test_query_writes_full_result_and_rejects_existing_output_path(
    spark, odd_extract, tmp_path
):
    command = [
        "query",
        "reject_profile",
        "--extract",
        odd_extract,
        "--output",
        str(tmp_path / "result"),
    ]
    assert (main(command), main(command)) == (0, 1)
    assert spark.read.parquet(command[-1]).count() == 5 * 8


def test_list_includes_every_query(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(f"  {name} " in output for name in catalog.get_all_queries())


def test_report_and_analysis_names_match_query_names():
    assert {*catalog.REPORTS, *catalog.ANALYSES} <= set(catalog.get_all_queries())


@pytest.mark.parametrize(
    "name",
    [*catalog.REPORTS, "duplicate_trips", "route_earnings", "take_home_by_zone_hour"],
)
def test_warehouse_results_match_source_extract_results(
    spark, odd_warehouse, odd_extract, name
):
    warehouse_df = (catalog.REPORTS | catalog.ANALYSES)[name].run(odd_warehouse)
    assert_same_rows(warehouse_df, catalog.get_all_queries()[name](spark, odd_extract))
