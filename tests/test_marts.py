"""Tests for mart metrics against hand-calculated values, and for result ordering."""

from __future__ import annotations

import pytest

from cabyield.marts import definitions, queries, reports
from cabyield.marts.totals import GRAIN, aggregate_totals
from tests.builders import NAN, build_measured_trips, trip, zone_rows
from tests.comparing import rows


def mart(spark, name, trips):
    return definitions.build_all_marts(
        aggregate_totals(build_measured_trips(spark, trips), *GRAIN.names),
        zone_rows(spark),
    )[name]


def test_zone_hour_requires_fifty_trips_per_zone_name(spark):
    counts = {10: 25, 11: 25, 12: 49, 30: 50, 40: 60, 999: 60, None: 60}
    trips = [
        trip(pulocationid=location)
        for location, count in counts.items()
        for _ in range(count)
    ]
    zone_hours = mart(spark, "earnings_by_zone_hour", trips)
    assert rows(zone_hours, "pu_borough", "pu_zone", "trip_count") == [
        (None, "Nowhere", 50),
        ("Centre", "Market", 50),
    ]


def test_hourly_rate_uses_unrounded_sums_and_best_hours_uses_rounded_sums(spark):
    trips = [trip(seconds=60, total_amount=10.0)] * 49 + [
        trip(seconds=480, total_amount=4.0)
    ]
    zone_hours = mart(spark, "earnings_by_zone_hour", trips)
    assert rows(zone_hours) == [
        ("Centre", "Market", 8, 50, 494.0, 1.0, 520.0, 9.88, 2.0)
    ]
    assert rows(reports.best_hours(zone_hours)) == [(8, 50, 494.0)]


def test_missing_tips_are_excluded_from_means_and_counted_as_unrecorded(spark):
    card_trips = [
        trip(tip_amount=3.0),
        trip(tip_amount=NAN),
        trip(tip_amount=1.0, fare_amount=0.0),
    ]
    tipping = mart(
        spark,
        "tipping_by_payment",
        [*card_trips, trip(payment_type=2, tip_amount=None)],
    )
    assert rows(tipping) == [
        ("card", 3, 6.67, 2.0, 30.0, 66.7),
        ("cash", 1, 10.0, None, None, 0.0),
    ]


def test_dollars_per_minute_is_mean_of_per_trip_ratios(spark):
    trips = [trip(seconds=60, dolocationid=138), trip(seconds=720, pulocationid=1)]
    assert rows(mart(spark, "airport_runs", trips)) == [
        (True, 2, 12.0, 2.0, 6.5, 6.5, 6.0)
    ]
    assert rows(mart(spark, "trip_efficiency", trips)) == [
        ("1 to 3 mi", 2, 12.0, 6.5, 6.5, 20.0)
    ]


@pytest.mark.parametrize(
    ("query", "falling"),
    [
        (queries.earnings_by_zone_hour, "earnings_per_hour"),
        (queries.tipping_by_payment, "trip_count"),
        (queries.airport_runs, "is_airport_trip"),
        (queries.top_zone_hours, "earnings_per_hour"),
        (queries.best_hours, "earnings_per_hour"),
        (queries.airport_report, "is_airport_trip"),
        (queries.trip_length_report, "avg_dollars_per_minute"),
    ],
)
def test_results_are_sorted_descending(spark, odd_extract, query, falling):
    values = [row[falling] for row in query(spark, odd_extract).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=True)


def test_distance_buckets_are_sorted_ascending(spark, odd_extract):
    buckets = [
        row.distance_bucket
        for row in queries.trip_efficiency(spark, odd_extract).collect()
    ]
    assert buckets == [
        "0 to 1 mi",
        "1 to 3 mi",
        "3 to 6 mi",
        "6 to 12 mi",
        "12 mi and up",
    ]
