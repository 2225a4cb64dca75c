"""Query entry points for computing estimates from an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.estimates import bootstrap, sampling, sketches
from cabyield.operators.extract_inputs import read_measured_trips, read_trips_and_zones
from cabyield.sources.warehouse import Warehouse


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of dollars per minute over all history, in one scan.

    Returns one row per pickup borough and hour. The relative rank error is at most about 0.001.
    """
    return sketches.rate_percentiles(*read_trips_and_zones(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct (route, hour of week) combinations per source month.

    Returns one row per source month with monthly and cumulative estimates. Storing a sketch per
    month avoids rescanning historical trips.
    """
    warehouse = Warehouse.scratch(spark)
    sketches.write_coverage_sketches(warehouse, read_measured_trips(spark, data_dir))
    return sketches.estimate_cumulative_coverage(warehouse)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, hour) combinations that account for at least one in 2,000 trips.

    Returns one row per combination with its trip count and the total across all routes.
    """
    return sketches.frequent_routes(read_measured_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic one percent sample, stratified by pickup location.

    Returns one row per sampled trip with its sampling weight for estimating location totals.
    """
    return sampling.stratified_sample(read_measured_trips(spark, data_dir))


def top_rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence in leaderboard rankings with a day-level bootstrap.

    Returns one row per pickup location and hour with at least 50 trips, with its top-15 probability.
    """
    return bootstrap.top_rank_confidence(read_measured_trips(spark, data_dir))
