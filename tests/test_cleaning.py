"""Test validation rules at their boundary values and the columns added by trip enrichment."""

from __future__ import annotations

import pytest

from cabyield.operators.cleaning import clean, rejected
from cabyield.operators.enrichment import enrich
from cabyield.sources.schemas import CLEAN_TRIPS
from tests.builders import NAN, build_measured_trips, raw_rows, trip, zone_rows
from tests.comparing import rows

BORDERLINE_TRIPS = [
    (trip(seconds=-1), ["ends_after_start", "duration"]),
    (trip(seconds=0), ["ends_after_start", "duration"]),
    (trip(seconds=59.999999), ["duration"]),
    (trip(seconds=60), []),
    (trip(seconds=43259.999999), []),
    (trip(seconds=43260), ["duration"]),
    (trip(pickup=None), ["ends_after_start", "duration"]),
    (trip(trip_distance=0.0), ["distance_positive"]),
    (trip(trip_distance=0.01), []),
    (trip(trip_distance=199.99), []),
    (trip(trip_distance=200.0), ["distance_limit"]),
    (trip(trip_distance=NAN), ["distance_positive", "distance_limit"]),
    (trip(fare_amount=-0.01, total_amount=-0.01), ["fare", "total"]),
    (trip(fare_amount=-0.0, total_amount=0.0), []),
    (trip(fare_amount=NAN, total_amount=NAN), ["fare", "total"]),
    (trip(fare_amount=None, total_amount=None), ["fare", "total"]),
    *((trip(passenger_count=passengers), []) for passengers in (None, 0.0, 8.0)),
    *(
        (trip(passenger_count=passengers), ["passengers"])
        for passengers in (-1.0, 8.4, 9.0, NAN)
    ),
    *((trip(payment_type=code), []) for code in (1, 6)),
    *((trip(payment_type=code), ["payment"]) for code in (None, 0, 7)),
    (trip(pulocationid=None, dolocationid=999, tip_amount=NAN), []),
]


def collect_enriched_rows(spark, trips, *columns, **options):
    return rows(
        enrich(clean(raw_rows(spark, trips)), zone_rows(spark), **options), *columns
    )


def test_each_row_is_valid_or_rejected_with_expected_rules(spark):
    raw_df = raw_rows(
        spark,
        [
            row | {"vendorid": case_id}
            for case_id, (row, _) in enumerate(BORDERLINE_TRIPS)
        ],
    )
    valid = [
        (case_id, [])
        for (case_id,) in rows(clean(raw_df, keep=["vendorid"]), "vendorid")
    ]
    invalid = rows(rejected(raw_df), "vendorid", "failed_rules")
    assert sorted(valid + invalid) == [
        (case_id, failures) for case_id, (_, failures) in enumerate(BORDERLINE_TRIPS)
    ]


def test_clean_trips_match_declared_schema(spark):
    assert (
        clean(raw_rows(spark, [])).schema.simpleString() == CLEAN_TRIPS.simpleString()
    )


def test_passenger_count_rounds_half_up_and_duration_keeps_fractional_minutes(spark):
    raw_df = raw_rows(
        spark,
        [
            trip(seconds=90.9, passenger_count=passengers)
            for passengers in (None, 0.49, 0.5, 2.5)
        ],
    )
    assert rows(clean(raw_df), "passenger_count", "trip_duration_min") == [
        (None, 1.5),
        (0, 1.5),
        (1, 1.5),
        (3, 1.5),
    ]


def test_only_known_rules_can_be_skipped(spark):
    raw_df = raw_rows(spark, [trip(payment_type=0), trip(payment_type=0, seconds=1)])
    assert clean(raw_df, skip_rules=["payment"]).count() == 1
    with pytest.raises(ValueError, match="paymnet"):
        clean(raw_df, skip_rules=["paymnet"])


def test_enrichment_keeps_trips_with_unmatched_locations(spark):
    trips = [
        trip(pulocationid=None, dolocationid=132),
        trip(pulocationid=30, dolocationid=999),
    ]
    assert collect_enriched_rows(
        spark,
        trips,
        "pu_borough",
        "pu_zone",
        "do_borough",
        "do_zone",
        "is_airport_trip",
    ) == [
        (None, None, "Harbour", "Main Airport", True),
        (None, "Nowhere", None, None, False),
    ]


def test_airport_ids_are_configurable(spark):
    trips = [trip(pulocationid=None), trip(pulocationid=132), trip(pulocationid=12)]
    flags = collect_enriched_rows(
        spark, trips, "pu_location_id", "is_airport_trip", airport_ids=[12]
    )
    assert flags == [(None, False), (12, True), (132, False)]


def test_rates_round_half_away_from_zero(spark):
    midpoint_trip = trip(
        seconds=120,
        trip_distance=2.0,
        total_amount=2.01,
        fare_amount=20.0,
        tip_amount=-0.01,
    )
    assert collect_enriched_rows(
        spark, [midpoint_trip], "dollars_per_mile", "dollars_per_minute", "tip_pct"
    ) == [(1.01, 1.01, -0.1)]


def test_tip_pct_is_null_for_zero_fare_or_missing_tip(spark):
    trips = [trip(fare_amount=0.0), trip(tip_amount=None), trip(tip_amount=NAN)]
    assert collect_enriched_rows(spark, trips, "tip_pct") == [(None,)] * 3


def test_enrichment_derives_payment_method_weekday_and_hour(spark):
    trips = [
        trip("2023-01-08 23:59:59", payment_type=1),
        trip("2023-01-09", payment_type=2),
        trip(payment_type=5),
    ]
    assert collect_enriched_rows(
        spark, trips, "payment_method", "pickup_weekday", "pickup_hour"
    ) == [
        ("card", "Sunday", 23),
        ("cash", "Monday", 0),
        ("other", "Tuesday", 8),
    ]


def test_distance_bucket_includes_lower_bound(spark):
    trips_df = build_measured_trips(
        spark, [trip(trip_distance=miles) for miles in (0.99, 1.0, 3.0, 11.99, 12.0)]
    )
    buckets = [bucket for _, bucket in rows(trips_df, "centimiles", "distance_bucket")]
    assert buckets == [
        "0 to 1 mi",
        "1 to 3 mi",
        "3 to 6 mi",
        "6 to 12 mi",
        "12 mi and up",
    ]
