"""Multiplicative model of hourly earnings: a location rate times an hour-of-day factor.

Early hours look profitable partly because their trips start in high-earning locations; this model controls for that.
Given the 24 factors, each location's rate has a closed form, so only the factors need to be optimised.
Newton's method converges in a few iterations, each of which aggregates a 24 x 24 matrix in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, sum_columns
from cabyield.functions.wall_clock import HOURS_PER_DAY
from cabyield.marts.totals import roll_up
from cabyield.models.vectors import sum_by_hour, literal_vector, vector_sum
from cabyield.operators.enrichment import EARNINGS_TOTALS, aggregate_earnings
from cabyield.session import checkpoint

_MAX_ITERATIONS = 200


def place_and_hour_effects(trips: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return the fitted rate per location and factor per hour, along with their raw hourly earnings.

    Fitted earnings match actual earnings for each location and each hour, and the factors have a mean
    of one when weighted by time worked. Iteration stops at the first step within ``tolerance``, which
    leaves an error of about its square.
    """
    paid_trips = trips.filter("pu_location_id IS NOT NULL AND total_cents > 0")
    totals = checkpoint(aggregate_earnings(paid_trips, "pu_location_id", "pickup_hour"))
    hours = roll_up(totals, "pickup_hour")
    locations = totals.groupBy("pu_location_id").agg(
        *sum_columns(*EARNINGS_TOTALS), sum_by_hour("seconds").alias("hourly_seconds")
    )
    locations = checkpoint(locations)

    earnings, seconds = np.zeros((2, HOURS_PER_DAY))
    for row in hours.collect():
        earnings[row.pickup_hour], seconds[row.pickup_hour] = (
            row.total_cents,
            row.seconds,
        )
    factors = _fit_factors(locations, earnings, seconds, tolerance)

    metric_cols = ("trip_count", hourly_rate().alias("raw_per_hour"))
    rates = _with_weighted_seconds(locations, factors).select(
        F.lit("location"),
        "pu_location_id",
        *metric_cols,
        hourly_rate(seconds="weighted_seconds"),
    )
    hour_factor = F.get(literal_vector(factors), F.col("pickup_hour").cast("int"))
    effects = rates.union(
        hours.select(F.lit("hour"), "pickup_hour", *metric_cols, hour_factor)
    )
    return effects.toDF("kind", "id", "trip_count", "raw_per_hour", "effect")


def _fit_factors(
    locations: DataFrame, earnings: np.ndarray, seconds: np.ndarray, tolerance: float
) -> np.ndarray:
    factors = np.divide(
        earnings, seconds, out=np.ones(HOURS_PER_DAY), where=seconds > 0
    )
    for _ in range(_MAX_ITERATIONS):
        overlap = _compute_overlap_matrix(locations, factors)
        fitted = overlap.sum(axis=1)
        # Hours connected by shared locations are identifiable only up to scale, so fix the first of each component.
        connected = np.linalg.matrix_power(
            (overlap > 0) | np.eye(HOURS_PER_DAY, dtype=bool), HOURS_PER_DAY
        )
        free = connected.argmax(axis=1) != np.arange(HOURS_PER_DAY)
        step = np.zeros(HOURS_PER_DAY)
        step[free] = np.linalg.solve(
            (np.diag(fitted) - overlap)[np.ix_(free, free)], (earnings - fitted)[free]
        )
        step_range = np.ptp(step)
        # Damp the step to the logarithm of its range to avoid overshooting.
        factors *= np.exp(step * np.log1p(step_range) / step_range) if step_range else 1
        if step_range <= tolerance:
            return np.divide(
                factors * (connected @ seconds),
                connected @ (factors * seconds),
                out=factors,
                where=seconds > 0,
            )
    raise RuntimeError("the hour factors did not settle")


def _compute_overlap_matrix(locations: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of hours, sum location earnings weighted by the product of the two hours' fitted shares."""
    exploded = _with_weighted_seconds(locations, factors).selectExpr(
        "weighted",
        "total_cents / pow(weighted_seconds, 2) AS scale",
        "posexplode(weighted) AS (hour, own)",
    )
    overlap = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    for hour, row in (
        exploded.groupBy("hour").agg(vector_sum("scale * own * weighted")).collect()
    ):
        overlap[hour] = row
    return overlap


def _with_weighted_seconds(locations: DataFrame, factors: np.ndarray) -> DataFrame:
    return locations.withColumn("factors", literal_vector(factors)).selectExpr(
        "*",
        "zip_with(hourly_seconds, factors, (time, factor) -> time * factor) AS weighted",
        "aggregate(weighted, 0D, (total, part) -> total + part) AS weighted_seconds",
    )
