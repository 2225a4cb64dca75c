"""Queries that run the models on an extract. Predictive models are trained on the files before a held-out month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.functions.labels import CARD, CASH, UNRECORDED_PAYMENT
from cabyield.functions.months import add_months
from cabyield.models import meter_faults, trip_models
from cabyield.models.daily_rhythm import cluster_by_daily_rhythm
from cabyield.models.demand import forecast_week
from cabyield.models.place_and_hour import place_and_hour_effects
from cabyield.models.price_level import price_level_by_day
from cabyield.models.tariff import fit_tariff
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.operators.extract_inputs import read_measured_trips, read_trips_and_zones
from cabyield.sources.extracts import read_table
from cabyield.sources.schemas import ROUTE
from cabyield.sources.trip_files import filter_source_months
from cabyield.sources.warehouse import Warehouse

HELD_OUT_MONTH = "2023-03"


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute from metered trips.

    Returns one row per source file. The base fare explains why short trips pay more per minute.
    """
    return fit_tariff(read_measured_trips(spark, data_dir, "ratecodeid"))


def tariff_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tariff change dates, across which earnings are not comparable.

    Returns one row per pickup date, with its mix-adjusted price level and the step change from the previous week.
    """
    return price_level_by_day(read_measured_trips(spark, data_dir, "ratecodeid"))


def zone_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly earnings into location and hour-of-day effects.

    Returns one row per location with its hourly rate, and one per hour with a multiplier shared by
    all locations.
    """
    return place_and_hour_effects(read_measured_trips(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by hourly pickup profile, for example into commuter, nightlife or event zones.

    Returns one row per location with at least 50 trips, with its peak hour and one of six clusters.
    """
    return cluster_by_daily_rhythm(read_measured_trips(spark, data_dir))


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid trips for signs of a faulty meter.

    Returns one row per trip, with the deviation of its distance, duration and fare from its peer groups,
    and an ``is_suspect`` flag.
    """
    return meter_faults.meter_anomaly_scores(
        read_measured_trips(spark, data_dir, "vendorid", "ratecodeid")
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Forecast pickups by zone and hour for the first week of the held-out month.

    Each row also includes the actual and previous-week pickups for comparison.
    """
    return forecast_week(
        *read_trips_and_zones(spark, data_dir), start=date.fromisoformat(f"{month}-01")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Predict trip duration from route, distance and pickup time.

    Trains and saves the model, then uses the saved model to score each trip in the held-out month.
    """
    warehouse = Warehouse.scratch(spark)
    trips = read_measured_trips(spark, data_dir)
    trip_models.train_duration(warehouse, _filter_before_month(trips, month))
    return trip_models.predict_duration(
        warehouse, filter_source_months(trips, month)
    ).selectExpr(
        "pickup_at",
        *ROUTE,
        "trip_distance_miles",
        "trip_duration_min AS actual_min",
        "predicted_min",
    )


def pickup_value_model(
    spark: SparkSession, data_dir: str, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Predict a trip's total from pickup location and time alone, even where data is too sparse for the mart.

    Returns one row per location, weekday and hour in the held-out month, with the actual and predicted
    mean total.
    """
    warehouse = Warehouse.scratch(spark)
    trips = read_measured_trips(spark, data_dir)
    trip_models.train_pickup_value(warehouse, _filter_before_month(trips, month))
    return trip_models.predict_pickup_value(
        warehouse, filter_source_months(trips, month), price_month=add_months(month, -1)
    )


def cash_tip_model(
    spark: SparkSession, data_dir: str, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Estimate unrecorded cash tips with a model trained on card tips.

    Returns one row per cash trip in the held-out month, plus that month's card trips for evaluation.
    Recorded tips are unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    trips = read_measured_trips(spark, data_dir, *trip_models.SURCHARGES)
    trip_models.train_tips(warehouse, _filter_before_month(trips, month))
    to_score = filter_source_months(trips, month).filter(
        f"payment_type = {CASH} OR (payment_type = {CARD} AND tip_cents >= 0)"
    )
    return trip_models.predict_tips(warehouse, to_score).select(
        "pickup_at",
        *ROUTE,
        "payment_type",
        "fare_amount",
        "tip_amount",
        "predicted_tip",
    )


def payment_code_recovery(
    spark: SparkSession, data_dir: str, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Estimate whether trips dropped for payment code 0 were paid by card or in cash.

    Returns one row per such trip, plus the held-out month's card and cash trips for evaluation.
    """
    warehouse = Warehouse.scratch(spark)
    trips = with_measures(
        clean(
            read_table(spark, data_dir, "trips"),
            ["source_month"],
            skip_rules=["payment"],
        )
    )
    trip_models.train_card_payment(warehouse, _filter_before_month(trips, month))
    code = F.col("payment_type")
    to_score = trips.filter(
        (code == UNRECORDED_PAYMENT)
        | (code.isin(CARD, CASH) & (F.col("source_month") == month))
    )
    return trip_models.predict_card_payment(warehouse, to_score).select(
        "pickup_at",
        *ROUTE,
        "payment_type",
        "tip_amount",
        "total_amount",
        "card_probability",
    )


def _filter_before_month(trips: DataFrame, month: str) -> DataFrame:
    return trips.filter(F.col("source_month") < month)
