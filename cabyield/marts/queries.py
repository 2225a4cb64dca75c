"""Mart and report queries over an extract. Materialized marts are written to a scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabyield.marts import definitions, publishing, reports
from cabyield.marts.totals import aggregate_totals
from cabyield.operators.cleaning import clean
from cabyield.operators.extract_inputs import read_measured_trips
from cabyield.plans import building, loading, reissues
from cabyield.session import checkpoint, run_concurrently
from cabyield.sources.extracts import read_table
from cabyield.sources.warehouse import Warehouse


def earnings_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of earnings per occupied hour by pickup zone and hour.

    Returns one row per borough, zone name and pickup hour with at least 50 trips, highest rate first.
    The stored mart is checked for null rates.
    """
    name = "earnings_by_zone_hour"
    mart = Warehouse.scratch(spark).store_mart(name, _zone_hours(spark, data_dir))
    publishing.validate_zone_hour_mart(mart)
    return definitions.sort_for_display(name, mart)


def tipping_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that compares tips across card, cash and other payment methods.

    The share of trips with a recorded tip shows that cash tips are unrecorded rather than zero. Sorted by
    trip count, descending.
    """
    totals = aggregate_totals(read_measured_trips(spark, data_dir), "payment_method")
    return _publish_mart("tipping_by_payment", definitions.tipping_by_payment(totals))


def airport_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that compares airport and non-airport trips.

    Returns two rows, airport trips first, with average earnings per trip, per minute and per mile.
    """
    totals = aggregate_totals(read_measured_trips(spark, data_dir), "is_airport_trip")
    return _publish_mart("airport_runs", definitions.airport_runs(totals))


def trip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that compares earnings per minute for short and long trips.

    Returns one row per distance bucket, shortest first.
    """
    totals = aggregate_totals(read_measured_trips(spark, data_dir), "distance_bucket")
    return _publish_mart("trip_efficiency", definitions.trip_efficiency(totals))


def top_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 combinations of pickup zone and hour by hourly earnings.

    Ties are broken by names and hour, so the result is deterministic.
    """
    return reports.top_zone_hours(_zone_hours(spark, data_dir))


def best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by hourly earnings across zones, for shift planning.

    Aggregates the zone-hour mart's rounded values, so trips outside that mart are excluded.
    """
    return reports.best_hours(_zone_hours(spark, data_dir))


def tipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded tips for cash and other payment methods.

    Returns one row per payment method, sorted by trip count, descending.
    """
    return reports.tipping_report(tipping_by_payment(spark, data_dir))


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport and non-airport earnings relative to trip duration.

    Returns the fare, duration and earnings per minute for each group, airport trips first.
    """
    return reports.airport_report(airport_runs(spark, data_dir))


def trip_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare earnings on short and long trips.

    Returns the distance buckets sorted by earnings per minute, descending.
    """
    return reports.trip_length_report(trip_efficiency(spark, data_dir))


def advice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the tipping, airport and trip length reports into one summary.

    The three marts are built from a single scan, written and read back. Returns one row per question and
    label, with its position and key metric.
    """
    warehouse = Warehouse.scratch(spark)
    trips = read_measured_trips(spark, data_dir)
    totals = checkpoint(
        aggregate_totals(trips, "payment_method", "is_airport_trip", "distance_bucket")
    )
    marts = {
        "tipping_by_payment": definitions.tipping_by_payment(totals),
        "airport_runs": definitions.airport_runs(totals),
        "trip_efficiency": definitions.trip_efficiency(totals),
    }
    write_tasks = (
        partial(warehouse.store_mart, name, mart) for name, mart in marts.items()
    )
    return reports.advice(*run_concurrently(spark, *write_tasks))


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the marts from reissued and new files, without rescanning the full history.

    Each change is applied to the raw and clean tables and overwrites only the affected totals. Returns the
    final zone-hour mart, which matches a full rebuild.
    """
    warehouse = Warehouse.scratch(spark)
    history = read_table(spark, data_dir, "trips")

    def publish_history() -> None:
        warehouse.zones.overwrite(read_table(spark, data_dir, "zones"))
        publishing.replace_all_totals(warehouse, clean(history, keep=["source_month"]))
        publishing.publish_marts(warehouse)

    run_concurrently(
        spark,
        partial(loading.replace_files, warehouse, history),
        lambda: warehouse.clean_trips.overwrite(
            building.prepare_clean_trips(warehouse, history)
        ),
        publish_history,
    )
    reissues.apply_files(warehouse, read_table(spark, data_dir, "trip_reissues"))
    reissues.add_rows(warehouse, read_table(spark, data_dir, "trips_new_layout"))
    return warehouse.mart("earnings_by_zone_hour").drop(
        "avg_fare_per_trip", "avg_distance_miles"
    )


def _zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = aggregate_totals(
        read_measured_trips(spark, data_dir), "pu_location_id", "pickup_hour"
    )
    return definitions.earnings_by_zone_hour(
        totals, read_table(spark, data_dir, "zones")
    )


def _publish_mart(name: str, mart: DataFrame) -> DataFrame:
    return definitions.sort_for_display(
        name, Warehouse.scratch(mart.sparkSession).store_mart(name, mart)
    )
