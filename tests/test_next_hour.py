"""Test next-hour earnings with overlapping, tied and duplicate fares, and check the shuffle cost."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest

from cabyield.analysis import cabs
from cabyield.functions.wall_clock import DAY, HOUR, MINUTE
from cabyield.session import changed_settings
from cabyield.sources.extracts import read_table
from cabyield.sql_twins import load_sql_equivalent
from tests.builders import make_meter_message, trip, write_extract
from tests.comparing import assert_matches_sql, rows
from tests.test_physical_plans import NO_AUTOMATIC_BROADCAST, plan

MORNING = datetime(2023, 5, 2, 8)


def make_meter_feed(spark, extract_dir, reports):
    messages = [
        make_meter_message(index, cab_id, row)
        for index, (cab_id, row) in enumerate(reports)
    ]
    return read_table(
        spark, write_extract(extract_dir, {"meter_feed": messages}), "meter_feed"
    )


def fare(start_minute, minutes, **overrides):
    return trip(MORNING + timedelta(minutes=start_minute), 60 * minutes, **overrides)


def test_fare_events_are_limited_to_one_per_cab_per_minute(spark, tmp_path):
    feed_df = make_meter_feed(
        spark,
        tmp_path,
        [(1, trip(MORNING + timedelta(seconds=second))) for second in range(600)],
    )
    assert cabs._build_fare_events(cabs._get_latest_fares(feed_df)).count() == 10


def test_next_hour_earnings_uses_at_most_six_shuffles(spark, odd_extract):
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST):
        result_df = cabs.next_hour_earnings(
            read_table(spark, odd_extract, "meter_feed")
        )
        result_df.collect()
    assert (
        len(re.findall("- Exchange ", plan(result_df).split("== Initial Plan ==")[0]))
        <= 6
    )


def test_counts_tied_dropoffs_and_ignores_duplicate_reports(spark, tmp_path):
    superseded_fare = fare(0, 600)
    tied_fares = [
        fare(0, 10),
        fare(0.25, 9.75),
        fare(0.5, 9.5, dolocationid=10),
        fare(5, 5, dolocationid=None),
    ]
    nested_fare = fare(0.75, 2, dolocationid=30)
    later_fares = [fare(10, 30, dolocationid=None), fare(60, 40, pulocationid=None)]
    reports = [
        (cab_id, row)
        for row in [superseded_fare, *tied_fares, nested_fare, *later_fares * 2]
        for cab_id in (1, None)
    ]

    result_df = cabs.next_hour_earnings(make_meter_feed(spark, tmp_path, reports))

    # Fares accrue at a rounded rate, so allow for rounding error in the last digits.
    expected_earnings = pytest.approx(15, rel=1e-12)
    assert rows(result_df) == [
        (10, 8, 1, 1, 0.0, expected_earnings),
        (20, 8, 2, 0, 0.0, expected_earnings),
    ]


def test_six_hour_wait_counts_as_zero_earnings_and_longer_wait_is_excluded(
    spark, tmp_path
):
    reports = [
        (1, fare(0, 10)),
        (1, fare(370, 10, pulocationid=None)),
        (2, fare(0, 10)),
        (2, fare(370.01, 10)),
    ]
    assert rows(cabs.next_hour_earnings(make_meter_feed(spark, tmp_path, reports))) == [
        (20, 8, 1, 0, 360.0, 0.0)
    ]


def test_empty_feed_returns_no_rows(spark, tmp_path):
    assert rows(cabs.next_hour_earnings(make_meter_feed(spark, tmp_path, []))) == []


@pytest.mark.parametrize("width", [MINUTE, HOUR, DAY])
def test_adjacent_and_overlapping_short_fares_match_brute_force_sql(
    spark, tmp_path, width
):
    rng = random.Random(7)
    location_ids = [10, 20, None]

    def make_random_report(cab_id):
        start = datetime(1969, 12, 31, 23, 30) + timedelta(
            seconds=15 * rng.randrange(40 * cab_id**2)
        )
        endpoints = {
            "pulocationid": rng.choice(location_ids),
            "dolocationid": rng.choice(location_ids),
        }
        seconds = rng.choice([59, 60, 60, 60.000001, 75, 90, 105, 120, 600])
        return cab_id, trip(
            start, seconds, total_amount=rng.randrange(5000) / 100, **endpoints
        )

    feed_df = make_meter_feed(
        spark,
        tmp_path,
        [make_random_report(cab_id) for cab_id in range(1, 30) for _ in range(80)],
    )

    assert_matches_sql(
        cabs.next_hour_earnings(feed_df, width),
        load_sql_equivalent("analysis", "next_hour_earnings"),
        str(tmp_path),
    )
