"""Trip-level models for duration, total amount, unrecorded tips and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.labels import CARD, CASH
from cabyield.functions.months import month_number
from cabyield.functions.wall_clock import HOURS_PER_DAY, hour_of_week, weekday_name
from cabyield.models.additive import AdditiveModel, Term
from cabyield.operators.enrichment import aggregate_earnings
from cabyield.sources.warehouse import Warehouse

# Raw columns that, together with the fare and tolls, make up the pre-tip bill.
SURCHARGES = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "district_fee",
)

DURATION = AdditiveModel(
    "trip_duration",
    (
        Term(("distance_band",), 1),
        Term(("day_part",), 5),
        Term(("pu_location_id",), 10),
        Term(("do_location_id",), 10),
        Term(("pu_location_id", "do_location_id"), 10),
    ),
)
PICKUP_VALUE = AdditiveModel(
    "pickup_value",
    (
        Term(("price_month",), 1),
        Term(("pu_location_id",), 2),
        Term(("day_part",), 30),
        Term(("pu_location_id", "pickup_hour"), 50),
    ),
)
TIP = AdditiveModel(
    "tip",
    (
        Term(("bill_band",), 1),
        Term(("distance_band",), 50),
        Term(("pu_location_id",), 100),
        Term(("day_part",), 200),
    ),
)
CARD_PAYMENT = AdditiveModel(
    "card_payment",
    (
        Term(("tip_sign",), 1),
        Term(("tip_sign", "distance_band"), 100),
        Term(("tip_sign", "pu_location_id"), 30),
    ),
)


def train_duration(warehouse: Warehouse, trips: DataFrame) -> None:
    """Train the duration model on log minutes per mile, which limits the influence of meters left running."""
    DURATION.train(
        warehouse,
        _with_features(trips),
        F.expr("ln(trip_duration_min / trip_distance_miles)"),
    )


def predict_duration(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Add ``predicted_min``, using only the pickup and drop-off locations, pickup time and distance."""
    scored = DURATION.predict(warehouse, _with_features(offers))
    return scored.selectExpr(
        *offers.columns, "trip_distance_miles * exp(prediction) AS predicted_min"
    )


def train_pickup_value(warehouse: Warehouse, trips: DataFrame) -> None:
    """Train a model of the trip total on pickup location and time, controlling for each month's price level."""
    features = _with_features(trips.filter("pu_location_id IS NOT NULL"))
    training_df = features.withColumn("price_month", month_number("source_month"))
    PICKUP_VALUE.train(warehouse, training_df, F.col("total_cents"))


def predict_pickup_value(
    warehouse: Warehouse, trips: DataFrame, price_month: str
) -> DataFrame:
    """Return the actual and predicted mean total per location and hour of the week, at ``price_month``'s prices."""
    features = _with_features(trips.filter("pu_location_id IS NOT NULL"))
    totals = aggregate_earnings(
        features, "pu_location_id", "week_hour", "pickup_hour", "day_part"
    )
    return PICKUP_VALUE.predict(
        warehouse, totals.withColumn("price_month", month_number(f"'{price_month}'"))
    ).select(
        "pu_location_id",
        weekday_name(f"week_hour DIV {HOURS_PER_DAY}").alias("pickup_weekday"),
        "pickup_hour",
        "trip_count",
        F.expr("total_cents / 100 / trip_count AS actual_avg_total"),
        F.expr("greatest(prediction, 0) / 100 AS predicted_total"),
    )


def train_tips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Train the tip model on card trips. ``trips`` must include the ``SURCHARGES`` columns.

    Bills are binned on a log scale, so tips for outlier fares are estimated from similar fares, not extrapolated.
    """
    card_trips = _with_bill_band(trips).filter(
        f"payment_type = {CARD} AND tip_cents >= 0"
    )
    TIP.train(warehouse, _with_features(card_trips), F.col("tip_amount"))


def predict_tips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add ``predicted_tip`` without using the recorded tip, total amount or payment method."""
    scored = TIP.predict(warehouse, _with_features(_with_bill_band(trips)))
    return scored.selectExpr(*trips.columns, "greatest(prediction, 0) AS predicted_tip")


def train_card_payment(warehouse: Warehouse, trips: DataFrame) -> None:
    """Train the card-or-cash classifier. A recorded tip is the main signal, as meters do not record cash tips."""
    training_df = _with_features(trips.filter(F.col("payment_type").isin(CARD, CASH)))
    CARD_PAYMENT.train(
        warehouse,
        _with_tip_sign(training_df),
        F.expr(f"IF(payment_type = {CARD}, 1, 0)"),
    )


def predict_card_payment(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add ``card_probability`` without using the payment code."""
    scored = CARD_PAYMENT.predict(warehouse, _with_tip_sign(_with_features(trips)))
    return scored.selectExpr(
        *trips.columns, "least(greatest(prediction, 0), 1) AS card_probability"
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the hour of the week, the hour by day type (weekday or weekend), and a log-scale distance band."""
    return trips.withColumn("week_hour", hour_of_week("pickup_at")).selectExpr(
        "*",
        f"week_hour % {HOURS_PER_DAY} + IF(week_hour < {5 * HOURS_PER_DAY}, 0, {HOURS_PER_DAY}) AS day_part",
        "floor(4 * ln(trip_distance_miles)) AS distance_band",
    )


def _with_bill_band(trips: DataFrame) -> DataFrame:
    bill = " + ".join(
        f"coalesce(nanvl({charge}, 0), 0)"
        for charge in ("fare_amount", "tolls_amount", *SURCHARGES)
    )
    return trips.withColumn("bill_band", F.expr(f"floor(10 * asinh({bill}))"))


def _with_tip_sign(trips: DataFrame) -> DataFrame:
    return trips.withColumn("tip_sign", F.expr("CAST(signum(tip_cents) AS BIGINT)"))
