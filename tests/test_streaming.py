"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabyield.sources.schemas import BIGINT, DATE, RAW_TRIPS, columns
from cabyield.sources.tables import Table, values
from cabyield.sql_twins import load_sql_equivalent
from cabyield.streaming import (
    cleaning,
    day_closing,
    demand,
    matching,
    queries,
    spells,
    totals,
)
from cabyield.streaming.day_state import DayStateStore
from cabyield.streaming.runtime import read_file_stream, await_all_termination
from tests.builders import (
    make_monthly_rows,
    make_edge_case_tables,
    trip,
    write_parquet,
    zone_rows,
)
from tests.comparing import assert_matches_sql, rows, select
from tests.storage import crashes_before_write, list_data_files

# Reference SQL name -> (function that starts the job, function that reads its output).
JOBS = {
    "stream_clean_trips": (cleaning.start_cleaning, cleaning.cleaning_summary),
    "stream_zone_hour_earnings": (
        totals.start_zone_hours,
        lambda warehouse: totals.live_zone_hours(warehouse)
        .read()
        .drop("avg_fare_per_trip", "avg_distance_miles"),
    ),
    "stream_dedup_trips": (
        matching.start_deduplication,
        lambda warehouse: matching.unique_reports(warehouse).read().drop("pickup_date"),
    ),
    "stream_refund_alerts": (
        matching.start_refund_alerts,
        lambda warehouse: matching.refund_alerts(warehouse).read().drop("pickup_date"),
    ),
    "stream_sliding_demand": (
        demand.start_sliding_demand,
        lambda warehouse: demand.live_windows(warehouse).read().drop("pickup_date"),
    ),
    "stream_zone_busy_spells": (spells.start_busy_spells, spells.live_spells),
}


class Feed:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, warehouse, source_dir):
        source_dir.mkdir()
        self.warehouse = warehouse
        self.table = Table(warehouse.spark, str(source_dir), RAW_TRIPS)

    def deliver(self, trips):
        write_parquet(
            Path(self.table.path, f"{self.table.file_count()}.parquet"), trips
        )

    def run(self, start_job, after=None):
        if after is not None:
            self.deliver(after)
        await_all_termination(
            start_job(self.warehouse, read_file_stream(self.table, 1))
        )


@pytest.fixture
def feed(warehouse, tmp_path):
    return Feed(warehouse, tmp_path / "feed")


def delete_last_commits(warehouse):
    """Delete each job's latest checkpoint commit to simulate a crash just before the batch was committed."""
    for commits_dir in Path(warehouse.path("live/checkpoints")).glob("*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in commits_dir.iterdir():
            if entry.name.strip(".").split(".")[0] == str(last_batch_id):
                entry.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_after_out_of_order_rows_restart_and_batch_replay(
    spark, warehouse, feed, odd_extract, name
):
    start_job, read_result = JOBS[name]
    trips = make_edge_case_tables()["trips"]
    random.Random(3).shuffle(trips)
    warehouse.zones.overwrite(zone_rows(spark))

    feed.deliver(trips[:900])
    feed.run(start_job, after=trips[900:2500])
    delete_last_commits(warehouse)
    feed.run(start_job, after=trips[2500:])

    assert_matches_sql(
        read_result(warehouse), load_sql_equivalent("streaming", name), odd_extract
    )


def test_multi_file_replay_matches_single_file_result(
    spark, warehouse, tmp_path, odd_extract
):
    source = Feed(warehouse, tmp_path / "trips.parquet")
    trips = make_edge_case_tables()["trips"]
    for file_index in range(4):
        source.deliver(trips[file_index::4])

    result_df = queries.stream_dedup_trips(spark, str(tmp_path))

    assert_matches_sql(
        result_df, load_sql_equivalent("streaming", "stream_dedup_trips"), odd_extract
    )


@pytest.mark.parametrize("max_entries", [1, 3])
def test_state_file_count_per_day_stays_bounded_across_batches(
    spark, warehouse, max_entries
):
    day = date(2023, 1, 10)
    schema = columns(number=BIGINT, pickup_date=DATE)
    state = DayStateStore(warehouse, "numbers", schema, "number", max_entries)

    for batch_id in sorted([*range(20), 3, 4]):
        state.before(batch_id, [day]).add(
            values(spark, [(batch_id, day)], schema), {day: 1}, batch_id
        )
        assert len(list_data_files(state.table.path)) <= max_entries + 1

    assert rows(state.read()) == [(batch_id, day) for batch_id in range(20)]


@pytest.mark.parametrize(
    ("name", "days"),
    [
        ("stream_sliding_demand", {"2023-01-15"}),
        ("stream_dedup_trips", {"2023-01-15"}),
        ("stream_refund_alerts", {"2023-01-15"}),
        (
            "stream_zone_busy_spells",
            {"2023-01-14", "2023-01-15", "2023-01-16", "1900-01-01"},
        ),
    ],
)
def test_late_trip_rewrites_only_its_own_and_adjacent_day_partitions(
    warehouse, feed, name, days
):
    feed.run(
        JOBS[name][0], after=[trip(f"2023-01-{day} 08:00") for day in range(10, 21)]
    )
    files_before = list_data_files(warehouse.root)

    feed.run(JOBS[name][0], after=[trip("2023-01-15 08:05")])

    assert {
        file.partition("pickup_date=")[2][:10]
        for file in list_data_files(warehouse.root) ^ files_before
    } == days


def test_multi_day_busy_spell_extends_at_both_ends_and_in_the_middle(warehouse, feed):
    pickups = [
        trip(datetime(2023, 1, 10, 23, 50) + timedelta(minutes=10 * step))
        for step in range(600)
    ]
    for batch in (
        pickups[1:140] + pickups[300:599],
        pickups[140:300],
        [pickups[0], pickups[400], pickups[599]],
    ):
        feed.run(spells.start_busy_spells, after=batch)
    assert rows(spells.live_spells(warehouse), "first_pickup", "trip_count") == [
        (datetime(2023, 1, 10, 23, 50), 601)
    ]


def test_reissued_file_supersedes_original_regardless_of_arrival_order(
    warehouse, feed, tmp_path
):
    reissue_feed = Feed(warehouse, tmp_path / "reissues")

    def run_and_read_totals():
        await_all_termination(
            totals.start_payment_totals(
                warehouse,
                read_file_stream(feed.table),
                read_file_stream(reissue_feed.table),
            )
        )
        return rows(
            totals.live_payment_totals(warehouse).read(),
            "source_month",
            "reissued",
            "trip_count",
        )

    feed.deliver([trip("2023-01-10")] * 3)
    reissue_feed.deliver([trip("2023-02-10")] * 2)
    assert run_and_read_totals() == [("2023-01", False, 3), ("2023-02", True, 2)]
    feed.deliver([trip("2023-02-10")] * 5)
    assert run_and_read_totals() == [("2023-01", False, 3), ("2023-02", True, 2)]
    reissue_feed.deliver([trip("2023-01-10", payment_type=0)])
    assert run_and_read_totals() == [("2023-02", True, 2)]


def test_refund_alert_requires_matching_charge_and_survives_crash(warehouse, feed):
    refund = trip(total_amount=-12.0)
    alerts = matching.refund_alerts(warehouse)
    feed.run(matching.start_refund_alerts, after=[refund, trip(total_amount=11.0)])
    assert not rows(alerts.read())

    feed.deliver([trip()])
    with pytest.raises(StreamingQueryException, match="Crash"):
        crashes_before_write(
            lambda: feed.run(matching.start_refund_alerts),
            lambda _, path: alerts.name in path,
        )
    feed.run(matching.start_refund_alerts, after=[trip(), refund])

    assert rows(alerts.read(), "amount") == [(12.0,)]


def test_removes_duplicates_on_high_and_low_volume_days(warehouse, feed, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 10)
    feed.deliver([trip("2023-01-10"), trip("2023-01-11")])
    feed.run(
        matching.start_deduplication,
        after=[trip("2023-01-10")] * 20 + [trip("2023-01-11"), trip("2023-01-12")],
    )
    assert rows(matching.unique_reports(warehouse).read(), "day(pickup_at)") == [
        (10,),
        (11,),
        (12,),
    ]


def test_late_trip_merges_busy_spells_across_months_without_rewriting_other_months(
    warehouse, feed
):
    def make_trips(day, *times):
        return [trip(f"{day} {time}") for time in times]

    def read_spells():
        return rows(spells.live_spells(warehouse), "first_pickup", "trip_count")

    november_trips = make_trips("2022-11-05", "10:00", "10:10", "10:20", "10:30:00.5")
    boundary_trips = make_trips("2023-01-31", "23:30", "23:40", "23:45") + make_trips(
        "2023-02-01", "00:05", "00:06", "00:07"
    )
    feed.run(spells.start_busy_spells, after=november_trips + boundary_trips)
    assert [trip_count for _, trip_count in read_spells()] == [3, 3, 3]
    november_files = list_data_files(warehouse.root, "pickup_date=2022-11")

    feed.run(spells.start_busy_spells, after=make_trips("2023-01-31", "23:55"))

    assert read_spells() == [
        (datetime(2022, 11, 5, 10), 3),
        (datetime(2023, 1, 31, 23, 30), 7),
    ]
    assert (
        november_files
        and list_data_files(warehouse.root, "pickup_date=2022-11") == november_files
    )


def test_late_trip_updates_sliding_windows_across_month_boundary(warehouse, feed):
    feed.run(demand.start_sliding_demand, after=[trip("2023-02-01 00:15")])
    feed.run(demand.start_sliding_demand, after=[trip("2023-01-31 23:59:59")])

    windows = rows(demand.live_windows(warehouse).read(), "window_start", "trip_count")
    counts = {f"{start:%H:%M}": trip_count for start, trip_count in windows}
    assert len(windows) == 6 and counts == {
        "23:00": 1,
        "23:15": 1,
        "23:30": 2,
        "23:45": 2,
        "00:00": 1,
        "00:15": 1,
    }


def test_closed_days_are_immutable_and_future_timestamps_do_not_close_days(
    warehouse, feed
):
    feed.deliver(
        make_monthly_rows(
            "2023-01",
            *map(trip, ["2023-01-05", "2023-01-09", "2023-01-10", "2071-06-14"] * 10),
        )
    )
    feed.deliver([trip(payment_type=0)])
    feed.run(
        day_closing.start_day_closing,
        after=[trip("2023-01-05"), trip("2023-01-09"), trip("2023-01-12")] * 10,
    )
    delete_last_commits(warehouse)
    feed.run(day_closing.start_day_closing)

    summary_columns = (
        "pickup_date",
        "on_time_trips",
        "late_trips",
        "future_clock_trips",
        "is_closed",
    )
    assert rows(day_closing.day_totals(warehouse), *summary_columns) == [
        (date(2023, 1, 5), 10, 10, 0, True),
        (date(2023, 1, 9), 20, 0, 0, True),
        (date(2023, 1, 10), 10, 0, 0, False),
        (date(2023, 1, 12), 10, 0, 0, False),
        (date(2071, 6, 14), 0, 0, 10, False),
    ]
    correction_rows = rows(
        day_closing.corrections(warehouse).read(), "pickup_date", "route"
    )
    assert (
        correction_rows
        == [(date(2023, 1, 5), "late")] * 10
        + [(date(2071, 6, 14), "future_clock")] * 10
    )


@pytest.mark.parametrize("batch_size", [1, 10, 99, 10_000])
def test_single_future_timestamp_within_month_does_not_close_days(
    warehouse, feed, batch_size
):
    feed.deliver([trip("2023-01-05")] * 50)
    feed.deliver([trip("2023-01-05")] * (batch_size - 1) + [trip("2023-01-30")])
    feed.run(day_closing.start_day_closing, after=[trip("2023-01-06")] * 500)
    assert (
        rows(day_closing.day_totals(warehouse), "is_closed", "late_trips")
        == [(False, 0)] * 3
    )


def test_watermark_advances_across_small_batches_but_ignores_misdated_shift(
    warehouse, feed
):
    def get_closed_days():
        return rows(
            day_closing.day_totals(warehouse).filter("is_closed"), "day(pickup_date)"
        )

    feed.deliver(
        [trip("2023-01-05")] * 200 + [trip("2023-01-06")] + [trip("2023-01-30")] * 25
    )
    feed.run(day_closing.start_day_closing, after=[trip("2023-01-12")] * 20)
    assert get_closed_days() == []
    feed.run(day_closing.start_day_closing, after=[trip("2023-01-12")] * 20)
    assert get_closed_days() == [(5,)]


def test_every_valid_trip_is_routed_exactly_once(spark, odd_extract):
    expected = select(
        "SELECT pickup_date::VARCHAR, count(*), sum(cents) FROM valid GROUP BY 1 ORDER BY 1",
        odd_extract,
    )

    daily_df = queries.stream_late_trip_routing(spark, odd_extract)

    trips_expr, earnings_expr = (
        " + ".join(f"{route}_{metric}" for route in day_closing.ROUTES)
        for metric in ("trips", "earnings")
    )
    assert rows(
        daily_df, "string(pickup_date)", trips_expr, f"round(100 * ({earnings_expr}))"
    ) == list(map(tuple, expected.values))
    assert daily_df.filter("late_trips > 0").count() > 0
