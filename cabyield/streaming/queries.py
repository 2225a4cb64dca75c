"""Queries that replay an extract's files through a streaming job in micro-batches and return its output."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from cabyield.session import run_concurrently
from cabyield.sources.extracts import read_table
from cabyield.sources.landing import land_files, land_months
from cabyield.sources.trip_files import list_source_months
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming import cleaning, day_closing, demand, matching, spells, totals
from cabyield.streaming.runtime import read_file_stream, await_all_termination

REPLAY_BATCHES = 3


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean files as they land, so that analysts need not wait for the nightly build.

    Valid trips go to a live clean table and all other rows to a quarantine table, each exactly once.
    Returns row counts, earnings and minutes for both tables by pickup date.
    """
    warehouse = Warehouse.scratch(spark)
    await_all_termination(
        cleaning.start_cleaning(warehouse, _replay_as_stream(spark, data_dir))
    )
    return cleaning.cleaning_summary(warehouse)


def stream_zone_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the zone-hour mart after every batch.

    Returns the stored mart, which matches a full batch build over all trips.
    """
    warehouse = Warehouse.scratch(spark)
    write_zones = partial(
        warehouse.zones.overwrite, read_table(spark, data_dir, "zones")
    )
    raw, _ = run_concurrently(
        spark, partial(_replay_as_stream, spark, data_dir), write_zones
    )
    await_all_termination(totals.start_zone_hours(warehouse, raw))
    return (
        totals.live_zone_hours(warehouse)
        .read()
        .drop("avg_fare_per_trip", "avg_distance_miles")
    )


def stream_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain payment totals while original and reissued files stream in concurrently.

    A reissue supersedes the original regardless of arrival order. Returns one row per file and payment method.
    """
    warehouse = Warehouse.scratch(spark)
    streams = run_concurrently(
        spark,
        *(
            partial(_replay_as_stream, spark, data_dir, table)
            for table in ("trips", "trip_reissues")
        ),
    )
    await_all_termination(totals.start_payment_totals(warehouse, *streams))
    return totals.live_payment_totals(warehouse).read()


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trip reports, no matter how late a duplicate arrives.

    Returns one row per distinct combination of vendor, times, locations, payment type and total.
    """
    warehouse = Warehouse.scratch(spark)
    await_all_termination(
        matching.start_deduplication(warehouse, _replay_as_stream(spark, data_dir))
    )
    return matching.unique_reports(warehouse).read().drop("pickup_date")


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as both a charge and its matching refund have arrived.

    Cleaning drops the refund and keeps the charge, which overstates earnings. Returns one row per trip and amount.
    """
    warehouse = Warehouse.scratch(spark)
    await_all_termination(
        matching.start_refund_alerts(warehouse, _replay_as_stream(spark, data_dir))
    )
    return matching.refund_alerts(warehouse).read().drop("pickup_date")


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and earnings per location in one-hour windows that slide every 15 minutes.

    Late trips update stored windows. Returns one row per location and non-empty window.
    """
    warehouse = Warehouse.scratch(spark)
    await_all_termination(
        demand.start_sliding_demand(warehouse, _replay_as_stream(spark, data_dir))
    )
    return demand.live_windows(warehouse).read().drop("pickup_date")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups to detect sustained demand, such as a crowd leaving a venue.

    Returns one row per session of at least three pickups in a location, with gaps of at most ten minutes.
    """
    warehouse = Warehouse.scratch(spark)
    await_all_termination(
        spells.start_busy_spells(warehouse, _replay_as_stream(spark, data_dir))
    )
    return spells.live_spells(warehouse)


def stream_late_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each day's totals after a delay, and route late and misdated trips to a correction table.

    The result depends on arrival order, so files land month by month. Returns one row per pickup date,
    with its on-time, late and future-dated trips and whether it is closed.
    """
    warehouse = Warehouse.scratch(spark)
    raw_trips = read_table(spark, data_dir, "trips")
    for month in list_source_months(raw_trips):
        land_months(warehouse, raw_trips, [month])
        await_all_termination(
            day_closing.start_day_closing(
                warehouse, read_file_stream(warehouse.landed_trips)
            )
        )
    return day_closing.day_totals(warehouse)


def _replay_as_stream(
    spark: SparkSession, data_dir: str, name: str = "trips"
) -> DataFrame:
    """Write a table's monthly files to a landing area and stream from it, as a live job would."""
    landing = Warehouse.scratch(spark)
    land_files(landing, read_table(spark, data_dir, name))
    return read_file_stream(
        landing.landed_trips, ceil(landing.landed_trips.file_count() / REPLAY_BATCHES)
    )
