"""Test the graph analyses against dense, single-machine reference implementations."""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import exp

import numpy as np
import pandas as pd
import pytest

from cabyield.network import queries
from cabyield.network.chains import chain_value, long_run_share
from cabyield.network.communities import working_areas
from cabyield.network.repositioning import repositioning_plan
from cabyield.network.travel_times import travel_times
from cabyield.operators import joins
from cabyield.session import changed_settings
from tests.builders import build_measured_trips, trip, zone_rows
from tests.comparing import rows, select

ROUTES_SQL = """
SELECT pu_location_id AS origin, do_location_id AS destination, count(*) AS trips, median(secs) AS seconds
FROM routed GROUP BY ALL
"""


def make_route_trip(origin, destination, **overrides):
    return trip(pulocationid=origin, dolocationid=destination, **overrides)


def build_route_matrix(extract, value_column):
    routes = select(ROUTES_SQL, extract)
    locations = sorted({*routes.origin, *routes.destination})
    return routes.pivot(
        index="origin", columns="destination", values=value_column
    ).reindex(index=locations, columns=locations)


def modularity(adjacency, labels):
    same_community = labels[:, None] == labels[None, :]
    degrees = adjacency.sum(axis=1)
    return ((adjacency - np.outer(degrees, degrees)) * same_community).sum()


def test_long_run_shares_solve_balance_equations(spark, extract):
    trip_counts = build_route_matrix(extract, "trips").fillna(0)
    pickups = trip_counts.sum(axis=1).to_numpy()
    damped_transitions = 0.85 * trip_counts.to_numpy() / np.maximum(pickups, 1)[:, None]
    expected = np.linalg.solve(np.eye(len(trip_counts)) - damped_transitions.T, pickups)

    result = (
        queries.zone_long_run_share(spark, extract)
        .toPandas()
        .sort_values("location_id")
    )

    assert list(result.location_id) == list(trip_counts.index)
    assert list(result.pickups) == list(pickups)
    np.testing.assert_allclose(
        result.long_run_share, expected / expected.sum(), rtol=1e-4
    )
    assert result.long_run_share.sum() == pytest.approx(1)


def test_long_run_shares_handle_absorbing_and_dangling_nodes(spark):
    trips_df = build_measured_trips(
        spark,
        [
            make_route_trip(1, 2),
            make_route_trip(1, 3),
            make_route_trip(2, 2),
            make_route_trip(None, 1),
        ],
    )
    visits = np.array([2, (1 + 0.85) / 0.15, 0.85])

    shares = rows(long_run_share(trips_df))

    assert [share[:2] for share in shares] == [(1, 2), (2, 1), (3, 0)]
    np.testing.assert_allclose(
        [share[2] for share in shares], visits / visits.sum(), rtol=1e-4
    )


def test_chain_ends_at_zone_without_outgoing_trips(spark):
    trips_df = build_measured_trips(
        spark,
        [
            make_route_trip(1, 2, total_amount=10.0),
            make_route_trip(2, 3, total_amount=5.0),
            make_route_trip(4, 4, total_amount=1.0),
        ],
    )
    chains = rows(
        chain_value(trips_df, fares=3),
        "location_id",
        "expected_earnings",
        "expected_minutes",
    )
    assert chains == [(1, 15.0, 20.0), (2, 5.0, 10.0), (4, 3.0, 30.0)]


def test_travel_times_match_floyd_warshall(spark, extract):
    direct = build_route_matrix(extract, "seconds").where(
        build_route_matrix(extract, "trips") >= 3
    )
    shortest = direct.fillna(np.inf).to_numpy()
    legs = np.ones(direct.shape)
    for via in range(len(direct)):
        via_seconds = shortest[:, [via]] + shortest[[via], :]
        via_legs = legs[:, [via]] + legs[[via], :]
        is_better = (via_seconds < shortest) | (
            (via_seconds == shortest) & (via_legs < legs)
        )
        shortest = np.where(is_better, via_seconds, shortest)
        legs = np.where(is_better, via_legs, legs)
    src, dst = np.nonzero(np.isfinite(shortest) & ~np.eye(len(direct), dtype=bool))
    expected = [
        direct.index[src],
        direct.index[dst],
        shortest[src, dst],
        legs[src, dst],
        direct.values[src, dst],
    ]

    result = (
        queries.zone_travel_times(spark, extract)
        .toPandas()
        .sort_values(["from_location_id", "to_location_id"])
    )

    np.testing.assert_array_equal(result.to_numpy(), np.column_stack(expected))


def test_travel_times_prefer_direct_route_unless_indirect_is_faster(spark):
    legs = [(1, 2, 100), (2, 3, 100), (1, 3, 200), (3, 4, 100), (1, 4, 301)]
    trips = [
        make_route_trip(origin, destination, seconds=seconds)
        for origin, destination, seconds in legs
    ] * 3
    times_df = travel_times(
        build_measured_trips(spark, trips + [make_route_trip(4, 1)] * 2)
    ).where("from_location_id IN (1, 4)")
    assert rows(times_df) == [
        (1, 2, 100.0, 1, 100.0),
        (1, 3, 200.0, 1, 200.0),
        (1, 4, 300.0, 2, 301.0),
    ]


def test_communities_have_locally_optimal_modularity(spark, extract):
    trip_counts = build_route_matrix(extract, "trips").fillna(0)
    adjacency = (trip_counts + trip_counts.T) * (1 - np.eye(len(trip_counts)))
    adjacency = adjacency.loc[adjacency.sum() > 0, adjacency.sum() > 0]
    boroughs = (
        select("FROM zones", extract)
        .set_index("locationid")
        .borough.reindex(adjacency.index)
    )

    result = (
        queries.zone_communities(spark, extract).toPandas().sort_values("location_id")
    )

    assert list(result.location_id) == list(adjacency.index)
    assert list(result.trip_ends) == list(adjacency.sum())
    assert (
        result.groupby("area_id").location_id.transform("min") == result.area_id
    ).all()
    adjacency, labels = (
        adjacency.to_numpy() / adjacency.to_numpy().sum(),
        result.area_id.to_numpy(),
    )
    moves = [
        np.where(result.location_id == node, label, labels)
        for node in result.location_id
        for label in set(labels)
    ]
    merges = [
        np.where(labels == source, target, labels)
        for source, target in combinations(set(labels), 2)
    ]
    assert (
        modularity(adjacency, labels)
        >= modularity(adjacency, pd.factorize(boroughs)[0]) - 1e-12
    )
    assert (
        modularity(adjacency, labels)
        >= max(modularity(adjacency, candidate) for candidate in moves + merges) - 0.002
    )


def test_densely_connected_boroughs_merge_into_one_community(spark):
    clique_trips = [
        make_route_trip(*pair)
        for clique in ([1, 2, 3, 4], [5, 6, 7, 8])
        for pair in combinations(clique, 2)
    ]
    zones_df = zone_rows(
        spark,
        [
            (location, f"borough {(location + 1) // 2}", None, None)
            for location in range(1, 9)
        ],
    )
    areas_df = working_areas(
        build_measured_trips(
            spark, clique_trips * 3 + [make_route_trip(4, 5), make_route_trip(9, 9)]
        ),
        zones_df,
    )
    assert [area_id for _, area_id in rows(areas_df, "location_id", "area_id")] == [
        1,
        1,
        1,
        1,
        5,
        5,
        5,
        5,
    ]


def test_repositioning_plan_matches_exhaustive_search(spark):
    # (origin, destination, minutes, dollars, trips per hour). No fare returns to the airport (zone 132).
    hourly_fares = [
        (10, 10, 10, 12.0, 6),
        (10, None, 20, 20.0, 1),
        (132, 10, 30, 70.0, 4),
    ]
    leg_minutes = {(50, 20): 40, (20, 132): 35}
    trips = [
        make_route_trip(
            origin,
            destination,
            pickup=f"2023-01-10 {hour:02}:00:00",
            seconds=60 * minutes,
            total_amount=dollars,
        )
        for hour in range(24)
        for origin, destination, minutes, dollars, count in hourly_fares
        for _ in range(count * (origin != 132 or hour != 13))
    ]
    out_of_month_fields = {
        "pickup": "2023-01-10 03:00:00",
        "total_amount": 0.0,
        "source_month": "2023-02",
    }
    trips += [
        make_route_trip(*leg, seconds=60 * minutes, **out_of_month_fields)
        for leg, minutes in leg_minutes.items()
    ] * 3
    drive_minutes = leg_minutes | {
        (132, 10): 30,
        (20, 10): 65,
        (50, 132): 75,
        (50, 10): 105,
    }

    def compute_wait_value(zone, minutes_left):
        hour = (15 * 60 - minutes_left) // 60
        fares = [
            fare
            for fare in hourly_fares
            if fare[0] == zone and (zone, hour) != (132, 13)
        ]
        pickups = sum(fare[-1] for fare in fares)
        pickup_prob = 1 - exp(
            -(pickups * 7 / 10 if zone == 10 and hour != 13 else pickups) / 12
        )
        value = (1 - pickup_prob) * find_best_action(zone, minutes_left - 5)[0]
        for _, dst, minutes, dollars, count in fares:
            next_action = (
                find_best_action(dst, minutes_left - 5 - minutes)
                if dst
                else find_best_action(zone, minutes_left - 5 - 2 * minutes)
            )
            value += (
                pickup_prob
                * count
                / pickups
                * (dollars * min(1, (minutes_left - 5) / minutes) + next_action[0])
            )
        return value

    @cache
    def find_best_action(zone, minutes_left):
        if minutes_left <= 0:
            return 0, zone
        moves = [
            (find_best_action(dst, minutes_left - minutes)[0] - 0.15 * minutes, dst)
            for (src, dst), minutes in drive_minutes.items()
            if src == zone
        ]
        return max([(compute_wait_value(zone, minutes_left), zone), *moves])

    plan_df = repositioning_plan(
        build_measured_trips(spark, trips), zone_rows(spark), shift_hours=3
    )

    states = {
        (row.locationid, row.hours_left): row
        for row in plan_df.where("hour_of_day + hours_left = 15").collect()
    }
    assert len(states) == 27
    for (zone, hours), row in states.items():
        assert row.expected_earnings == pytest.approx(
            find_best_action(zone, 60 * hours)[0]
        )
        assert row.gain_over_waiting == pytest.approx(
            row.expected_earnings - compute_wait_value(zone, 60 * hours), abs=1e-9
        )
    assert (
        states[50, 2].action,
        states[50, 2].target_location_id,
        states[50, 2].drive_minutes,
    ) == ("drive", 132, 75)


def test_repositioning_plan_does_not_require_full_graph_in_one_task(spark, monkeypatch):
    trips_df = build_measured_trips(
        spark,
        [
            make_route_trip(10, 132, total_amount=1.0),
            make_route_trip(132, 10, total_amount=90.0),
        ]
        * 3,
    )
    columns = (
        "locationid",
        "hour_of_day",
        "hours_left",
        "target_location_id",
        "round(expected_earnings, 9)",
    )
    expected = rows(
        repositioning_plan(trips_df, zone_rows(spark), shift_hours=2, steps_per_hour=2),
        *columns,
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_df = repositioning_plan(
            trips_df, zone_rows(spark), shift_hours=2, steps_per_hour=2
        )
        assert "InPandas" not in plan_df._jdf.queryExecution().executedPlan().toString()
        assert rows(plan_df, *columns) == expected and any(
            row[0] != row[3] for row in expected
        )


def test_repositioning_plan_covers_all_zones_and_never_recommends_a_loss(
    spark, extract
):
    plan = queries.shift_repositioning_plan(spark, extract).toPandas()

    earnings = plan.pivot(
        index=["locationid", "hour_of_day"],
        columns="hours_left",
        values="expected_earnings",
    )
    assert earnings.shape == (24 * len(select("FROM zones", extract)), 8)
    assert (np.diff(earnings.to_numpy(), prepend=0) >= -1e-9).all()
    assert (plan.gain_over_waiting[plan.action == "wait"] == 0).all()
    assert (plan.gain_over_waiting[plan.action == "drive"] > 0).all()
