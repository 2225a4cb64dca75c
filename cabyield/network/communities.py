"""Working areas: groups of locations that keep most of their trips among themselves.

A division is scored by modularity. Starting from the boroughs, locations move and areas merge for
as long as that raises the score, so the result is never worse than the boroughs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import sums
from cabyield.operators.joins import broadcast_if_small, broadcast_within
from cabyield.session import checkpoint, run_together

MIN_GAIN = 5e-4


class _Graph(NamedTuple):
    """Trips between two locations, listed from both ends, and the graph's size."""

    links: DataFrame
    locations: int
    trip_ends: int


class _Division(NamedTuple):
    """Each location's area and best move, with the division's score and its best merge."""

    members: DataFrame
    score: float
    movers: int
    merge: Row | None


def working_areas(
    trips: DataFrame, zones: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Divide the locations so that no move and no merge would gain more than ``min_gain``."""
    both_ways = "stack(2, pu_location_id, do_location_id, do_location_id, pu_location_id) AS (location_id, neighbour)"
    crossing = trips.filter("pu_location_id != do_location_id").selectExpr(both_ways)
    links = checkpoint(
        crossing.groupBy("location_id", "neighbour").agg(F.expr("count(*) AS trips"))
    )
    boroughs = checkpoint(
        links.groupBy("location_id")
        .agg(F.expr("sum(trips) AS trip_ends"))
        .join(
            broadcast_if_small(
                zones.selectExpr("locationid AS location_id", "borough")
            ),
            "location_id",
            "left",
        )
        .select(
            "location_id",
            "trip_ends",
            F.min("location_id").over(Window.partitionBy("borough")).alias("area"),
        )
    )
    graph = _Graph(
        links, *boroughs.selectExpr("count(*)", "coalesce(sum(trip_ends), 1)").first()
    )

    division = _assess(graph, boroughs, min_gain)
    while (better := _improve(graph, division, min_gain)) is not None:
        division = better
    area_id = F.min("location_id").over(Window.partitionBy("area"))
    return division.members.select("location_id", "trip_ends", area_id.alias("area_id"))


def _improve(graph: _Graph, division: _Division, min_gain: float) -> _Division | None:
    """A division with a higher score, or None if no single change is worth making.

    Moves made together can cancel out. Then only the better half is tried, down to the best one.
    """
    movers = division.movers
    while movers:
        chosen = division.members.orderBy(F.desc("gain"), "location_id").limit(movers)
        moved = division.members.join(
            chosen.selectExpr("location_id", "best_area AS new_area"),
            "location_id",
            "left",
        )
        trial = _assess(
            graph, moved.withColumn("area", F.coalesce("new_area", "area")), min_gain
        )
        if trial.score > division.score + min_gain / 2:
            return trial
        movers //= 2
    if division.merge is not None and division.merge.gain > min_gain:
        merged = F.when(
            F.col("area") == division.merge.area, division.merge.other_area
        ).otherwise(F.col("area"))
        return _assess(graph, division.members.withColumn("area", merged), min_gain)
    return None


def _assess(graph: _Graph, members: DataFrame, min_gain: float) -> _Division:
    # All weights are fractions of the graph's trip ends, which keeps the formulas free of its size.
    members = members.selectExpr(
        "location_id",
        "trip_ends",
        "area",
        f"trip_ends / {graph.trip_ends} AS weight",
        f"sum(trip_ends) OVER (PARTITION BY area) / {graph.trip_ends} AS area_weight",
    )
    others = members.selectExpr(
        "location_id AS neighbour", "area AS other_area", "area_weight AS other_weight"
    )
    ties = checkpoint(
        graph.links.join(broadcast_within(members, graph.locations), "location_id")
        .join(broadcast_within(others, graph.locations), "neighbour")
        .groupBy(*members.columns, "other_area", "other_weight")
        .agg(F.expr(f"sum(trips) / {graph.trip_ends} AS tie"))
    )
    moves = _best_moves(ties)
    movers, (score, merge) = run_together(
        ties.sparkSession,
        moves.filter(F.col("gain") > min_gain).count,
        _score_and_best_merge(ties).first,
    )
    return _Division(moves, score or 0.0, movers, merge)


def _best_moves(ties: DataFrame) -> DataFrame:
    pull_elsewhere = "IF(other_area != area, struct(tie - weight * other_weight AS pull, other_area), NULL)"
    pulls = ties.groupBy(
        "location_id", "trip_ends", "area", "weight", "area_weight"
    ).agg(
        F.expr(f"max({pull_elsewhere}) AS best"),
        F.expr(
            "sum(IF(other_area = area, tie, 0)) - weight * (area_weight - weight) AS hold"
        ),
    )
    return pulls.selectExpr(
        "location_id",
        "trip_ends",
        "area",
        "best.other_area AS best_area",
        "2 * (best.pull - hold) AS gain",
    )


def _score_and_best_merge(ties: DataFrame) -> DataFrame:
    pairs = ties.groupBy("area", "other_area", "area_weight", "other_weight").agg(
        *sums("tie")
    )
    merge = "struct(2 * (tie - area_weight * other_weight) AS gain, area, other_area)"
    return pairs.selectExpr(
        "sum(IF(area = other_area, tie, 0) - tie * area_weight)",
        f"max(IF(area < other_area, {merge}, NULL))",
    )
