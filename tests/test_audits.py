"""Test the audits on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from cabyield.audits import files, money, reissues, rejects
from tests.builders import (
    NAN,
    make_monthly_rows,
    build_measured_trips,
    raw_rows,
    trip,
    zone_rows,
)
from tests.comparing import rows


def test_reject_profile_counts_every_failed_rule_but_one_first_failure_per_row(spark):
    raw_df = raw_rows(
        spark, [trip(), trip(seconds=30), trip(seconds=30, payment_type=0)]
    )
    failures_df = rejects.reject_profile(raw_df).filter("failing_rows > 0")
    assert rows(
        failures_df,
        "rule",
        "file_rows",
        "failing_rows",
        "first_failing_rows",
        "only_failing_rows",
    ) == [
        ("duration", 3, 2, 2, 1),
        ("payment", 3, 1, 0, 0),
    ]


def test_duplicate_versions_compare_all_columns_except_source_month(spark):
    identical = [
        trip(tip_amount=NAN, extra=0.0),
        trip(tip_amount=NAN, extra=-0.0, source_month="2023-02"),
    ]
    variants = [
        trip(extra=None, mta_tax=0.5),
        trip(extra=0.5, mta_tax=None),
        trip(store_and_fwd_flag="N "),
    ]
    duplicates_df = money.duplicate_trips(
        raw_rows(spark, [*identical, *variants, trip(), trip(vendorid=2)])
    )
    assert rows(duplicates_df, "copies", "versions", "excess_amount") == [(6, 5, 60.0)]


def test_each_charge_matches_at_most_one_refund_of_equal_amount(spark):
    totals = {1: [12.0, 12.0, -12.0], 2: [12.0, -12.0, -12.0], None: [11.0, -12.0]}
    raw_df = raw_rows(
        spark,
        [
            trip(vendorid=vendor, total_amount=total)
            for vendor in totals
            for total in totals[vendor]
        ],
    )

    matches = rows(money.refund_matching(raw_df), "vendorid", "matched", "status")

    assert matches == [(None, 0, "orphan"), (1, 1, "matched"), (2, 1, "over_refunded")]


def test_net_earnings_deduplicates_charges_and_caps_refunds_at_amount_charged(spark):
    totals = {1: [12.0, 14.0], 2: [10.0, -4.0], 3: [5.0, -9.0], 4: [-7.0]}
    raw_df = raw_rows(
        spark,
        [
            trip(vendorid=vendor, total_amount=total)
            for vendor in totals
            for total in totals[vendor]
        ],
    )
    assert rows(money.net_earnings(raw_df)) == [(10, 4, 3, 2, 41.0, 12.0, 9.0, 20.0)]


def test_fare_at_iqr_threshold_is_not_an_outlier(spark):
    fares = [10.0] * 5 + [11.0] * 5 + [14.0, 14.01, 6.99]
    outliers_df = money.route_fare_outliers(
        build_measured_trips(spark, [trip(fare_amount=fare) for fare in fares])
    )
    assert rows(outliers_df, "fare_amount", "q1", "q3", "side") == [
        (6.99, 10.0, 11.0, "low"),
        (14.01, 10.0, 11.0, "high"),
    ]


def test_future_timestamp_advances_watermark_and_blocks_later_files(spark):
    january = make_monthly_rows("2023-01", trip(), trip("2071-06-14"))
    missed_df = files.watermark_missed_trips(
        raw_rows(spark, [*january, trip("2023-02-10")])
    )
    assert rows(missed_df, "watermark", "missed_trips", "blocked") == [
        (date(1900, 1, 1), 0, False),
        (date(2071, 6, 14), 1, True),
    ]


def test_vendor_reporting_gap_must_exceed_one_hour_in_whole_seconds(spark):
    pickups = ["2023-01-31 22:00:00", "2023-01-31 23:00:00.9", "2023-02-01 00:00:01.9"]
    assert rows(
        files.vendor_reporting_gaps(raw_rows(spark, map(trip, pickups))), "gap_seconds"
    ) == [(3601,)]


def test_reissue_diff_counts_corrected_row_as_removed_and_added(spark):
    original = [trip()] * 3 + [trip("2023-02-10")]
    reissued = [trip(), trip(tip_amount=3.0)]
    diff_df = reissues.reissue_diff(
        raw_rows(spark, original), raw_rows(spark, reissued)
    )
    assert rows(diff_df) == [("2023-01", date(2023, 1, 10), 1, 2, 1, True)]


def test_incomplete_days_distinguishes_missing_rejected_and_low_volume_days(spark):
    complete = [trip(f"2023-02-{day:02}") for day in range(1, 29) for _ in range(4)]
    incomplete = [
        *complete[12:],
        trip("2023-02-02", payment_type=0),
        trip("2023-02-03"),
    ]

    days_df = reissues.incomplete_days(
        raw_rows(spark, complete), raw_rows(spark, incomplete)
    )

    assert rows(days_df, "day(pickup_date)", "problem") == [
        (1, "missing"),
        (2, "rejected"),
        (3, "thin"),
    ]


def test_mart_impact_reports_zone_hours_added_and_removed_by_reissue(spark):
    unchanged = [trip("2023-02-10 08:00", pulocationid=132)] * 50
    original = unchanged + [trip()] * 50
    reissued = [trip()] * 49 + [trip(pulocationid=30, total_amount=6.0)] * 50

    impact_df = reissues.mart_impact(
        raw_rows(spark, original), raw_rows(spark, reissued), zone_rows(spark)
    )

    assert rows(impact_df, "pu_zone", "rate_before", "rate_after", "change") == [
        ("Market", 72.0, 72.0, "leaves"),
        ("Nowhere", None, 36.0, "enters"),
    ]
