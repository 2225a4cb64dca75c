"""Markov chain analysis of locations and earnings for a cab that starts each fare at its last dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, sum_columns
from cabyield.operators.enrichment import aggregate_earnings
from cabyield.session import checkpoint
from cabyield.sources.schemas import ROUTE

FOLLOW_PROBABILITY = 0.85
FARES_IN_CHAIN = 10

_STEPS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 200


def compute_transitions(trips: DataFrame) -> DataFrame:
    """Return each route's totals, its origin's total ``pickups`` and its transition probability (``chance``)."""
    routes = aggregate_earnings(trips.dropna(subset=list(ROUTE)), *ROUTE)
    pickups = F.sum("trip_count").over(Window.partitionBy("pu_location_id"))
    return routes.withColumn("pickups", pickups).withColumn(
        "chance", F.expr("trip_count / pickups")
    )


def long_run_share(
    trips: DataFrame, follow: float = FOLLOW_PROBABILITY, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the stationary distribution of a cab's stops over locations (personalized PageRank).

    With probability ``follow`` (the damping factor), the cab takes a fare from its current location.
    Otherwise, or if no fare starts there, it restarts at a random trip's pickup location. Power iteration
    stops when the relative change between checkpoints is within ``tolerance``; the remaining error is smaller.
    """
    edges = checkpoint(_build_edges(compute_transitions(trips)))
    visits = edges.filter("pickups IS NOT NULL").selectExpr(
        "location_id", "pickups", "double(pickups) AS visits"
    )
    restart_rate = 1 - follow
    for _ in range(_MAX_CHECKPOINTS):
        previous_visits = visits.selectExpr("location_id", "visits AS previous")
        inflow = F.expr(
            f"{follow}D * sum(chance * visits) + {restart_rate}D * sum(pickups) AS visits"
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = edges.join(
                _with_shuffle_join_hint(visits.drop("pickups")), "location_id"
            )
            visits = (
                contributions.groupBy("destination")
                .agg(*sum_columns("pickups"), inflow)
                .toDF(*visits.columns)
            )
        visits = checkpoint(visits)
        # The restart rate only scales the solution, so the convergence check ignores uniform growth.
        # Choosing the rate that keeps the total constant removes the slowest-converging component.
        ((total_visits, relative_change, restart_rate),) = (
            visits.join(previous_visits, "location_id")
            .selectExpr(
                "sum(visits)",
                "max(previous / visits) - min(previous / visits)",
                f"sum(IF(pickups = 0, 1, {1 - follow}D) * visits) / sum(pickups)",
            )
            .collect()
        )
        if total_visits is None or relative_change <= tolerance:
            return visits.select(
                "location_id",
                "pickups",
                (F.col("visits") / (total_visits or 1)).alias("long_run_share"),
            )
    raise RuntimeError(
        "the long-run shares did not settle; lower `follow` or raise `tolerance`"
    )


def chain_value(trips: DataFrame, fares: int = FARES_IN_CHAIN) -> DataFrame:
    """Compute the exact expected earnings and minutes of the next ``fares`` fares from each location.

    The value of an n-fare chain is its first fare plus the value of the (n - 1)-fare chain from that dropoff.
    """
    routes = checkpoint(compute_transitions(trips))
    route_values = routes.withColumns(
        {"later_cents": F.lit(0.0), "later_seconds": F.lit(0.0)}
    )
    for chain_length in range(1, fares):
        continuation_values = _chain_totals(route_values).selectExpr(
            "pu_location_id AS do_location_id",
            "chain_cents AS later_cents",
            "chain_seconds AS later_seconds",
        )
        if chain_length % _STEPS_PER_CHECKPOINT == 0:
            continuation_values = checkpoint(continuation_values)
        route_values = routes.join(
            _with_shuffle_join_hint(continuation_values), "do_location_id", "left"
        )
    return _chain_totals(route_values).select(
        F.expr("pu_location_id AS location_id"),
        "pickups",
        "first_fare",
        F.expr("chain_cents / 100 AS expected_earnings"),
        F.expr("chain_seconds / 60 AS expected_minutes"),
        hourly_rate("chain_cents", "chain_seconds").alias("earnings_per_hour"),
    )


def _with_shuffle_join_hint(location_totals: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to reuse the aggregate's partitioning: one shuffle per iteration, no broadcast."""
    return location_totals.hint("shuffle_hash")


def _build_edges(routes: DataFrame) -> DataFrame:
    """Build edges weighted by transition probability, with a self-loop holding each location's ``pickups``."""
    edges_sql = """stack(3, pu_location_id, do_location_id, chance, NULL,
                        pu_location_id, pu_location_id, 0D, pickups,
                        do_location_id, do_location_id, 0D, 0L) AS (location_id, destination, chance, pickups)"""
    grouped_edges = routes.selectExpr(edges_sql).groupBy("location_id", "destination")
    return grouped_edges.agg(*sum_columns("chance"), F.expr("max(pickups) AS pickups"))


def _chain_totals(route_values: DataFrame) -> DataFrame:
    return route_values.groupBy("pu_location_id", "pickups").agg(
        F.expr("sum(total_cents) / 100 / pickups AS first_fare"),
        F.expr(
            "sum(total_cents + trip_count * coalesce(later_cents, 0)) / pickups AS chain_cents"
        ),
        F.expr(
            "sum(seconds + trip_count * coalesce(later_seconds, 0)) / pickups AS chain_seconds"
        ),
    )
