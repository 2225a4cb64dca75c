"""Test the analyses on small trip datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from cabyield.analysis import fares, places, timing, waiting
from cabyield.models.price_level import price_level_by_day
from tests.builders import NAN, build_measured_trips, trip, zone_rows
from tests.comparing import rows


def test_best_shift_window_can_wrap_from_sunday_to_monday(spark):
    trips_df = build_measured_trips(
        spark, [trip("2023-01-08 22:00"), trip("2023-01-09 05:59")] * 25
    )
    shifts_df = timing.best_shift_windows(trips_df, zone_rows(spark))
    assert rows(shifts_df) == [("Centre", 1, "Sunday", 22, 50, 72.0)]


def test_rolling_window_includes_days_without_trips(spark):
    trips = [
        trip(f"2023-01-{day:02}", total_amount=total)
        for day, total in [(1, 10.0), (7, 20.0), (8, 30.0)]
    ]
    rolling_df = timing.rolling_zone_earnings(build_measured_trips(spark, trips))
    assert rows(rolling_df, "rate_7d", "previous_rate_7d") == [
        (60.0, None),
        (90.0, None),
        (150.0, 60.0),
    ]


def test_surge_baseline_counts_days_without_trips_as_zero(spark):
    steady = [trip(f"2023-01-{day:02} 08:00") for day in (3, 10, 17)] * 6
    surge = [trip("2023-01-10 23:00", pulocationid=50)] * 5
    assert rows(
        timing.event_surge_days(build_measured_trips(spark, steady + surge))
    ) == [(50, date(2023, 1, 10), 5, 0.0, 60.0, 23)]


def test_same_location_route_counts_as_its_own_return_route(spark):
    routes = [(10, 20), (10, 20), (20, 10), (10, 10), (10, 30)]
    trips_df = build_measured_trips(
        spark,
        [
            trip(pulocationid=origin, dolocationid=destination)
            for origin, destination in routes
        ],
    )
    routes_df = places.route_earnings(trips_df, zone_rows(spark)).filter(
        "pu_location_id = 10"
    )
    assert rows(routes_df, "do_location_id", "return_trips") == [
        (10, 1),
        (20, 1),
        (30, 0),
    ]


def test_airport_break_even_wait_offsets_fare_premium(spark):
    trips_df = build_measured_trips(
        spark,
        [
            trip(total_amount=10.0),
            trip(seconds=1800, pulocationid=132, total_amount=70.0),
        ],
    )
    (airport,) = fares.airport_break_even_wait(trips_df).collect()
    assert (
        airport.with_queue_per_minute,
        airport.break_even_wait_min,
    ) == pytest.approx((1, 40))


def test_tolls_and_surcharges_can_reverse_earnings_ranking(spark):
    toll_trip = trip(
        pulocationid=132,
        total_amount=20.0,
        tolls_amount=8.0,
        airport_fee=1.25,
        mta_tax=NAN,
    )
    trips_df = build_measured_trips(
        spark, [trip(), toll_trip], *fares.SURCHARGE_COLUMNS
    )
    trips_df = trips_df.withColumn(
        "district_fee", (trips_df.pu_location_id == 132).cast("double") * 0.75
    )

    result_df = fares.take_home_by_zone_hour(trips_df, zone_rows(spark), min_trips=1)

    assert rows(
        result_df,
        "earnings_per_hour",
        "take_home_per_hour",
        "earnings_rank",
        "take_home_rank",
    ) == [
        (72.0, 72.0, 2, 1),
        (120.0, 60.0, 1, 2),
    ]


def test_back_to_back_trips_do_not_overlap(spark):
    trips_df = build_measured_trips(
        spark, [trip("2023-01-10 08:30", 900), trip("2023-01-10 08:45", 4500)]
    )
    hours = rows(
        waiting.trips_in_progress(trips_df),
        "hour(hour_start)",
        "trips_started",
        "peak_trips",
        "busy_hours",
    )
    assert hours == [(8, 2, 1, 0.5), (9, 0, 1, 1.0)]


def test_price_level_detects_price_changes_and_ignores_trip_mix(spark):
    def make_daily_trips(day):
        pickup = f"2023-01-{day:02} 08:00"
        price_factor = 1.2 if day >= 22 else 1.0
        long_trip = trip(
            pickup, 3000, trip_distance=15.0, fare_amount=50 * price_factor
        )
        return [trip(pickup, fare_amount=10 * price_factor)] * 2 + [long_trip] * (
            4 if day >= 8 else 1
        )

    trips_df = build_measured_trips(
        spark,
        [row for day in range(1, 31) for row in make_daily_trips(day)],
        "ratecodeid",
    )

    changes_df = price_level_by_day(trips_df).filter("is_change")
    assert rows(changes_df, "pickup_date", "round(step_percent, 6)") == [
        (date(2023, 1, 22), 20.0)
    ]
