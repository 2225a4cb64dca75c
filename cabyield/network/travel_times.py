"""All-pairs shortest travel times over the graph of observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.analysis.places import route_totals
from cabyield.operators.joins import broadcast_if_within_limit
from cabyield.session import checkpoint, core_count

MIN_LEG_TRIPS = 3

_PAIR_KEYS = ["from_location_id", "to_location_id"]

# Costs are packed as half_seconds * _HALF_SECOND + legs, so one min() compares by time, then leg count.
_HALF_SECOND = 2**24


def observed_legs(trips: DataFrame, min_trips: int = MIN_LEG_TRIPS) -> DataFrame:
    """Return the median duration (``direct_seconds``) of each inter-zone route with at least ``min_trips`` trips."""
    routes = route_totals(trips.filter("pu_location_id != do_location_id")).filter(
        F.col("trip_count") >= min_trips
    )
    return routes.select("pu_location_id", "do_location_id", "median_seconds").toDF(
        *_PAIR_KEYS, "direct_seconds"
    )


def travel_times(trips: DataFrame, min_trips: int = MIN_LEG_TRIPS) -> DataFrame:
    """Compute the shortest travel time for every connected pair of locations, breaking ties by fewest legs.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by the previous one.
    """
    legs = checkpoint(
        observed_legs(trips, min_trips).withColumn(
            "cost", F.expr(f"CAST(2 * direct_seconds AS BIGINT) * {_HALF_SECOND} + 1")
        )
    )
    next_legs = broadcast_if_within_limit(
        legs.selectExpr(
            "from_location_id AS via", "to_location_id", "cost AS leg_cost"
        ),
        legs.count(),
    )
    paths = legs.select(*_PAIR_KEYS, "cost", F.lit(True).alias("improved"))
    while not paths.filter("improved").isEmpty():
        paths = checkpoint(_extend_paths(paths, next_legs))
    return paths.join(legs.drop("cost"), _PAIR_KEYS, "left").selectExpr(
        *_PAIR_KEYS,
        f"cost DIV {_HALF_SECOND} / 2 AS best_seconds",
        f"cost % {_HALF_SECOND} AS legs",
        "direct_seconds",
    )


def _extend_paths(paths: DataFrame, next_legs: DataFrame) -> DataFrame:
    # The join fans out, so repartition across all cores even when the frontier is small.
    # Partitioning by origin lets extended paths be aggregated map-side before the shuffle.
    frontier = paths.filter("improved").repartition(
        core_count(paths.sparkSession), _PAIR_KEYS[0]
    )
    extended_paths = (
        frontier.withColumnRenamed("to_location_id", "via")
        .join(next_legs, "via")
        .filter("from_location_id != to_location_id")
        .selectExpr(*_PAIR_KEYS, "cost + leg_cost AS cost", "NULL AS known_cost")
    )
    candidate_paths = extended_paths.union(
        paths.selectExpr(*_PAIR_KEYS, "cost", "cost AS known_cost")
    )
    return candidate_paths.groupBy(*_PAIR_KEYS).agg(
        F.expr("min(cost) AS cost"),
        F.expr("NOT min(cost) <=> min(known_cost) AS improved"),
    )
