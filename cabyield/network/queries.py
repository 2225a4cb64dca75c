"""Graph analysis queries over an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.network.chains import chain_value, long_run_share
from cabyield.network.communities import working_areas
from cabyield.network.repositioning import repositioning_plan
from cabyield.network.travel_times import travel_times
from cabyield.operators.extract_inputs import read_measured_trips, read_trips_and_zones


def zone_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's long-run share of stops for a cab that starts each fare at its last dropoff.

    One row per location. The shares sum to 1.
    """
    return long_run_share(read_measured_trips(spark, data_dir))


def zone_chain_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each starting location by its next ten fares, accounting for trips into low-earning zones.

    One row per location with pickups, with the exact expected earnings, minutes and hourly rate.
    """
    return chain_value(read_measured_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shortest travel time between any two locations, for costing empty return trips.

    One row per pair connected by observed routes, with the shortest time, its leg count and the direct time.
    """
    return travel_times(read_measured_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into working areas so that most trips start and end in the same area.

    One row per location. Each area is identified by its smallest location id.
    """
    return working_areas(*read_trips_and_zones(spark, data_dir))


def shift_repositioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend waiting or repositioning to maximize expected earnings over the rest of the shift.

    One row per zone, hour of the day and hours left, with the best action and its gain over waiting.
    """
    return repositioning_plan(*read_trips_and_zones(spark, data_dir))
