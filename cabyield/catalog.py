"""Registry of the warehouse reports, analyses, models and streams, and the extract queries, that run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabyield.analysis import fares, places, rankings, timing, waiting
from cabyield.audits import files, locations, money, rejects
from cabyield.estimates import bootstrap, sampling, sketches
from cabyield.marts import reports
from cabyield.models import (
    daily_rhythm,
    meter_faults,
    place_and_hour,
    price_level,
    tariff,
    trip_models,
)
from cabyield.network import chains, communities, repositioning, travel_times
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming import cleaning, day_closing, demand, matching, spells, totals

InputLoader = Callable[[Warehouse], DataFrame]
Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "operators",
    "marts",
    "audits",
    "analysis",
    "network",
    "estimates",
    "models",
    "streaming",
)


class Analysis(NamedTuple):
    """A DataFrame transformation and the loaders that read its inputs from a warehouse."""

    function: Callable[..., DataFrame]
    inputs: tuple[InputLoader, ...]

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Run the analysis on all data in the warehouse."""
        return self.function(*(loader(warehouse) for loader in self.inputs))


class TripModel(NamedTuple):
    """The training function, prediction function and input loader of a persisted per-trip model."""

    train: Callable[[Warehouse, DataFrame], None]
    predict: Callable[[Warehouse, DataFrame], DataFrame]
    trips: InputLoader


def _raw(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw_rows()


def _trips(warehouse: Warehouse) -> DataFrame:
    return with_measures(warehouse.clean_trips.require().read())


def _trips_with_meter_details(warehouse: Warehouse) -> DataFrame:
    """Read and clean the raw table, because the clean table lacks the meter detail columns."""
    return with_measures(
        clean(
            _raw(warehouse),
            keep=["source_month", "vendorid", "ratecodeid", *trip_models.SURCHARGES],
        )
    )


def _trips_with_any_payment_code(warehouse: Warehouse) -> DataFrame:
    return with_measures(
        clean(_raw(warehouse), keep=["source_month"], skip_rules=["payment"])
    )


def _zones(warehouse: Warehouse) -> DataFrame:
    return warehouse.zones.require().read()


def _zone_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.parquet(warehouse.path("zone_history"))


def _make_mart_loaders(*names: str) -> tuple[InputLoader, ...]:
    return tuple(lambda warehouse, name=name: warehouse.mart(name) for name in names)


REPORTS = {
    "top_zone_hours": Analysis(
        reports.top_zone_hours, _make_mart_loaders("earnings_by_zone_hour")
    ),
    "best_hours": Analysis(
        reports.best_hours, _make_mart_loaders("earnings_by_zone_hour")
    ),
    "tipping_report": Analysis(
        reports.tipping_report, _make_mart_loaders("tipping_by_payment")
    ),
    "airport_report": Analysis(
        reports.airport_report, _make_mart_loaders("airport_runs")
    ),
    "trip_length_report": Analysis(
        reports.trip_length_report, _make_mart_loaders("trip_efficiency")
    ),
    "advice_report": Analysis(
        reports.advice,
        _make_mart_loaders("tipping_by_payment", "airport_runs", "trip_efficiency"),
    ),
}

ANALYSES = {
    "reject_profile": Analysis(rejects.reject_profile, (_raw,)),
    "payment_code_profile": Analysis(rejects.payment_code_profile, (_raw,)),
    "layer_reconciliation": Analysis(rejects.layer_reconciliation, (_raw, _zones)),
    "column_profile": Analysis(rejects.column_profile, (_raw,)),
    "stray_trip_audit": Analysis(files.stray_trips, (_raw,)),
    "watermark_missed_trips": Analysis(files.watermark_missed_trips, (_raw,)),
    "monthly_mix_drift": Analysis(files.mix_drift, (_trips,)),
    "vendor_reporting_gaps": Analysis(files.vendor_reporting_gaps, (_raw,)),
    "duplicate_trips": Analysis(money.duplicate_trips, (_raw,)),
    "refund_matching": Analysis(money.refund_matching, (_raw,)),
    "net_earnings_by_location": Analysis(money.net_earnings, (_raw,)),
    "charge_reconciliation": Analysis(money.charge_reconciliation, (_raw,)),
    "route_fare_outliers": Analysis(money.route_fare_outliers, (_trips,)),
    "unmatched_zone_ids": Analysis(locations.unmatched_zone_ids, (_trips, _zones)),
    "top_zones_per_hour": Analysis(rankings.top_zones_per_hour, (_trips, _zones)),
    "monthly_zone_hour_ranks": Analysis(
        rankings.monthly_zone_hour_ranks, (_trips, _zones)
    ),
    "min_trips_sensitivity": Analysis(rankings.min_trips_sensitivity, (_trips, _zones)),
    "zone_hour_rate_spread": Analysis(rankings.zone_hour_rate_spread, (_trips, _zones)),
    "weekday_hour_earnings": Analysis(timing.weekday_hour_earnings, (_trips,)),
    "best_shift_windows": Analysis(timing.best_shift_windows, (_trips, _zones)),
    "rolling_zone_earnings": Analysis(timing.rolling_zone_earnings, (_trips,)),
    "event_surge_days": Analysis(timing.event_surge_days, (_trips,)),
    "earnings_rollup": Analysis(places.earnings_rollup, (_trips, _zones)),
    "earnings_by_zone_as_of": Analysis(
        places.earnings_by_zone_as_of, (_trips, _zone_history)
    ),
    "route_earnings": Analysis(places.route_earnings, (_trips, _zones)),
    "zone_flow_balance": Analysis(places.zone_flow_balance, (_trips, _zones)),
    "airport_break_even_wait": Analysis(fares.airport_break_even_wait, (_trips,)),
    "distance_decile_efficiency": Analysis(fares.distance_decile_efficiency, (_trips,)),
    "cash_tip_gap": Analysis(fares.cash_tip_gap, (_trips,)),
    "card_tip_distribution": Analysis(fares.card_tip_distribution, (_trips, _zones)),
    "take_home_by_zone_hour": Analysis(
        fares.take_home_by_zone_hour, (_trips_with_meter_details, _zones)
    ),
    "next_pickup_wait": Analysis(waiting.next_pickup_wait, (_trips,)),
    "wait_adjusted_earnings": Analysis(waiting.wait_adjusted_earnings, (_trips,)),
    "zone_queue_wait": Analysis(waiting.zone_queue_wait, (_trips,)),
    "trips_in_progress": Analysis(waiting.trips_in_progress, (_trips,)),
    "zone_long_run_share": Analysis(chains.long_run_share, (_trips,)),
    "zone_chain_value": Analysis(chains.chain_value, (_trips,)),
    "zone_travel_times": Analysis(travel_times.travel_times, (_trips,)),
    "zone_communities": Analysis(communities.working_areas, (_trips, _zones)),
    "shift_repositioning_plan": Analysis(
        repositioning.repositioning_plan, (_trips, _zones)
    ),
    "approx_rate_percentiles": Analysis(sketches.rate_percentiles, (_trips, _zones)),
    "approx_frequent_routes": Analysis(sketches.frequent_routes, (_trips,)),
    "stratified_trip_sample": Analysis(sampling.stratified_sample, (_trips,)),
    "top_rank_confidence": Analysis(bootstrap.top_rank_confidence, (_trips,)),
    "zone_hour_effects": Analysis(place_and_hour.place_and_hour_effects, (_trips,)),
    "zone_profile_clusters": Analysis(daily_rhythm.cluster_by_daily_rhythm, (_trips,)),
    "fare_tariff_fit": Analysis(tariff.fit_tariff, (_trips_with_meter_details,)),
    "tariff_change_days": Analysis(
        price_level.price_level_by_day, (_trips_with_meter_details,)
    ),
    "meter_anomaly_scores": Analysis(
        meter_faults.meter_anomaly_scores, (_trips_with_meter_details,)
    ),
}

MODELS = {
    "duration": TripModel(
        trip_models.train_duration, trip_models.predict_duration, _trips
    ),
    "tips": TripModel(
        trip_models.train_tips, trip_models.predict_tips, _trips_with_meter_details
    ),
    "card_payment": TripModel(
        trip_models.train_card_payment,
        trip_models.predict_card_payment,
        _trips_with_any_payment_code,
    ),
}

# Each function takes the warehouse, a stream of raw rows and an optional trigger interval.
STREAMS = {
    "clean_trips": cleaning.start_cleaning,
    "zone_hours": totals.start_zone_hours,
    "payment_totals": totals.follow_payment_totals,
    "unique_reports": matching.start_deduplication,
    "refund_alerts": matching.start_refund_alerts,
    "sliding_demand": demand.start_sliding_demand,
    "busy_spells": spells.start_busy_spells,
    "day_closing": day_closing.start_day_closing,
}


def discover_queries(package: str) -> dict[str, Query]:
    """Return a package's extract queries: the public functions defined in its ``queries`` module."""
    module = import_module(f"cabyield.{package}.queries")
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: query
        for name, query in functions.items()
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all extract queries, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
