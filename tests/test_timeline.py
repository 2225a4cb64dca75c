"""Order-dependent analyses and exact quantiles are independent of how the data is bucketed."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cabyield.analysis import cabs, waiting
from cabyield.functions.wall_clock import HOUR, MINUTE
from cabyield.operators.extract_inputs import read_measured_trips
from cabyield.operators.quantiles import (
    contains_percentile,
    percentile,
    refine_bins,
    with_ranks,
)
from cabyield.operators.timeline import with_next_marker
from cabyield.sources.extracts import read_table
from cabyield.sources.schemas import BIGINT, BOOLEAN, columns
from cabyield.sources.tables import values
from cabyield.sql_twins import load_sql_equivalent
from tests.builders import build_measured_trips, trip
from tests.comparing import assert_matches_sql, assert_same_rows, rows

INSTANT_SCHEMA = columns(key=BIGINT, at=BIGINT)


@pytest.mark.parametrize("width", [MINUTE, HOUR])
@pytest.mark.parametrize(
    "name",
    [
        "next_pickup_wait",
        "wait_adjusted_earnings",
        "zone_queue_wait",
        "trips_in_progress",
    ],
)
def test_waiting_analyses_are_independent_of_block_width(
    spark, odd_extract, name, width
):
    result = getattr(waiting, name)(
        read_measured_trips(spark, odd_extract), width=width
    )
    assert_matches_sql(result, load_sql_equivalent("analysis", name), odd_extract)


@pytest.mark.parametrize("width", [1, 7, 25, 1000])
def test_as_of_join_matches_brute_force_search(spark, width):
    rng, horizon = random.Random(width), 25
    events, markers = (
        [(rng.choice([1, 2, None]), rng.randint(-300, 300)) for _ in range(count)]
        for count in (600, 90)
    )

    def find_next_marker(key, at):
        candidates = (
            ts
            for marker_key, ts in markers
            if marker_key == key and key is not None and at < ts < at + horizon
        )
        return min(candidates, default=None)

    timeline = [(*event, False, 1) for event in events] + [
        (*marker, True, 1) for marker in markers
    ]
    timeline = values(
        spark, timeline, columns(INSTANT_SCHEMA, is_marker=BOOLEAN, events=BIGINT)
    )
    result = with_next_marker(timeline, "key", horizon, width, totals=["events"])

    expected = [
        (*event, events.count(event), find_next_marker(*event)) for event in set(events)
    ]
    assert_same_rows(
        result,
        values(spark, expected, columns(INSTANT_SCHEMA, events=BIGINT, next_at=BIGINT)),
    )


@pytest.mark.parametrize("width", [MINUTE, HOUR])
def test_cab_analyses_are_independent_of_block_width(spark, odd_extract, width):
    feed = read_table(spark, odd_extract, "meter_feed")
    analyses = {
        "cab_shift_earnings": cabs.cab_shifts,
        "next_hour_earnings": cabs.next_hour_earnings,
    }
    for name, analysis in analyses.items():
        assert_matches_sql(
            analysis(feed, width), load_sql_equivalent("analysis", name), odd_extract
        )


@pytest.mark.parametrize(
    ("pickup", "stranded"), [("08:10:00", 1), ("09:10:00.999999", 0), ("09:10:01", 1)]
)
def test_next_pickup_must_be_strictly_later_and_within_one_hour(
    spark, pickup, stranded
):
    trips = [
        trip("2023-01-10 08:00"),
        trip(f"2023-01-10 {pickup}", pulocationid=20, dolocationid=None),
    ]
    assert rows(
        waiting.next_pickup_wait(build_measured_trips(spark, trips)), "stranded"
    ) == [(stranded,)]


def test_zone_queue_serves_cabs_in_fifo_order(spark):
    dropoffs = [
        trip(f"2023-01-10 {start}", pulocationid=None)
        for start in ("07:50", "08:10", "08:20")
    ]
    pickups = [
        trip(f"2023-01-10 {start}", pulocationid=20, dolocationid=None)
        for start in ("07:00", "08:30", "09:00")
    ]
    queue = waiting.zone_queue_wait(build_measured_trips(spark, dropoffs + pickups))
    assert rows(
        queue, "dropoffs", "pickups", "served", "longest_queue", "avg_wait_min"
    ) == [(3, 3, 2, 3, 35.0)]


def test_percentiles_from_refined_bins_are_exact(spark):
    rng, percents = random.Random(5), (1, 50, 90)
    numbers = [int(rng.expovariate(0.002)) for _ in range(700)] + [333] * 350
    binned = values(
        spark, [(number,) for number in numbers], columns(n=BIGINT)
    ).selectExpr("n", "n DIV 100 AS bin")
    bins = with_ranks(binned.groupBy("bin").count(), [], "bin", "count").filter(
        contains_percentile(percents)
    )

    result = refine_bins(binned, bins, ["bin"], "n").agg(
        *(percentile("n", percent) for percent in percents)
    )

    assert list(result.first()) == pytest.approx(np.percentile(numbers, percents))
