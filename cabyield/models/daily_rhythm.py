"""K-means clustering of locations by their hourly pickup distribution.

Centroids use farthest-first initialisation, which is deterministic under any partitioning,
leaves no cluster empty, and captures rare profiles such as that of an event venue.
Only the centroids are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import sum_columns
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.models.vectors import sum_by_hour, literal_vector, vector_sum
from cabyield.operators.enrichment import aggregate_earnings
from cabyield.operators.ranking import busiest_hour
from cabyield.session import checkpoint

NUM_CLUSTERS = 6

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-12
_Centroids = list[list[float]]


def cluster_by_daily_rhythm(
    trips: DataFrame, clusters: int = NUM_CLUSTERS, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return each location's cluster, identified by its smallest location id, and distance to the centroid."""
    profiles = checkpoint(
        aggregate_earnings(
            trips.filter("pu_location_id IS NOT NULL"), "pu_location_id", "pickup_hour"
        )
        .groupBy("pu_location_id")
        .agg(
            *sum_columns("trip_count"),
            busiest_hour().alias("peak_hour"),
            sum_by_hour("trip_count").alias("profile"),
        )
        .filter(F.col("trip_count") >= min_trips)
        .withColumn(
            "profile", F.expr("transform(profile, trips -> trips / trip_count)")
        )
    )
    return _assign_clusters(profiles, _fit_centroids(profiles, clusters)).select(
        "pu_location_id",
        "trip_count",
        "peak_hour",
        F.min("pu_location_id").over(Window.partitionBy("cluster")).alias("cluster_id"),
        F.sqrt("gap").alias("centre_distance"),
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> _Centroids:
    centroids = [
        row.profile
        for row in profiles.orderBy(F.desc("trip_count"), "pu_location_id").take(1)
    ]
    for _ in range(_MAX_ITERATIONS):
        seeds = _add_farthest_centroids(profiles, centroids, num_clusters)
        stats = (
            _assign_clusters(profiles, seeds)
            .groupBy("cluster")
            .agg(F.expr("count(*)"), vector_sum("profile"))
        )
        centroids = [
            [total / size for total in totals]
            for _, size, totals in sorted(stats.collect())
        ]
        shifts = (
            abs(new - old) for pair in zip(centroids, seeds) for new, old in zip(*pair)
        )
        if (
            len(centroids) == len(seeds)
            and max(shifts, default=0) <= _CONVERGENCE_TOLERANCE
        ):
            return seeds
    raise RuntimeError("the cluster centres did not settle")


def _add_farthest_centroids(
    profiles: DataFrame, centroids: _Centroids, num_clusters: int
) -> _Centroids:
    """Add the farthest profiles as centroids until there are ``num_clusters`` or no distinct profile remains."""
    while len(centroids) < num_clusters:
        candidates = _assign_clusters(profiles, centroids).filter(
            F.col("gap") > _CONVERGENCE_TOLERANCE**2
        )
        farthest = (
            candidates.orderBy(F.desc("gap"), "pu_location_id")
            .select("profile")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add the nearest centroid's 1-based index (``cluster``) and the squared distance to it (``gap``)."""
    squared_distance = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)"
    centroid_array = F.array(*map(literal_vector, centroids)).cast(
        "array<array<double>>"
    )
    return profiles.withColumn("centres", centroid_array).selectExpr(
        "*",
        f"transform(centres, centre -> {squared_distance}) AS gaps",
        "array_min(gaps) AS gap",
        "array_position(gaps, gap) AS cluster",
    )
