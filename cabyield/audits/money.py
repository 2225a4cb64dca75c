"""Audits of earnings errors that cleaning does not catch: duplicates, refunds, mismatched totals and outliers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import to_hundredths
from cabyield.functions.fingerprints import row_hashes
from cabyield.functions.validity import is_valid
from cabyield.operators.cleaning import with_clean_names
from cabyield.operators.joins import broadcast_if_few_rows
from cabyield.operators.quantiles import value_at_rank, with_ranks
from cabyield.sources.schemas import ROUTE, TRIP_KEY

# Itemized charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "district_fee",
)


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Find duplicated valid trips and the amount by which the duplicates overstate earnings.

    Counting by a single hash of the trip key finds the few candidates, so only those need a full-row comparison.
    """
    valid_trips = with_clean_names(raw.filter(is_valid())).drop("source_month")
    hashed_trips = valid_trips.select(
        *TRIP_KEY.names,
        F.xxhash64(*TRIP_KEY.names).alias("key_hash"),
        F.struct(*row_hashes(valid_trips.columns)).alias("version"),
        to_hundredths("total_amount").alias("cents"),
    )
    duplicate_hashes = broadcast_if_few_rows(
        hashed_trips.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    version_counts = (
        hashed_trips.join(duplicate_hashes, "key_hash")
        .groupBy(*TRIP_KEY.names, "version", "cents")
        .count()
    )
    trip_totals = version_counts.groupBy(*TRIP_KEY.names).agg(
        F.expr("sum(count) AS copies"),
        F.expr("count(*) AS versions"),
        F.expr("(sum(cents * count) - max(cents)) / 100 AS excess_amount"),
    )
    return trip_totals.filter("copies > 1")


def ledger_entries(raw: DataFrame) -> DataFrame:
    """Return the trip key, absolute ``amount`` and ``is_refund`` for every charge or refund row, valid or not."""
    nonzero_rows = with_clean_names(raw).filter(
        "total_amount != 0 AND NOT isnan(total_amount)"
    )
    return nonzero_rows.selectExpr(
        *TRIP_KEY.names, "abs(total_amount) AS amount", "total_amount < 0 AS is_refund"
    )


def refund_matching(raw: DataFrame) -> DataFrame:
    """Match refunds to the charges they reverse, by trip key and amount.

    Both sides are counted in one aggregation because a join would fan out on duplicate charges and refunds.
    """
    entry_counts = (
        ledger_entries(raw)
        .groupBy(*TRIP_KEY.names, "amount")
        .agg(
            F.expr("count_if(is_refund) AS refund_rows"),
            F.expr("count_if(NOT is_refund) AS charge_rows"),
        )
    )
    return entry_counts.filter("refund_rows > 0").selectExpr(
        "*",
        "least(refund_rows, charge_rows) AS matched",
        """CASE WHEN charge_rows = 0 THEN 'orphan'
                WHEN refund_rows > charge_rows THEN 'over_refunded'
                ELSE 'matched' END AS status""",
    )


def net_earnings(raw: DataFrame) -> DataFrame:
    """Sum earnings by pickup location, counting each trip once at its highest total minus its largest refund."""
    cents = to_hundredths("total_amount")
    entries = raw.filter(is_valid() | (cents < 0)).withColumn("cents", cents)
    trip_totals = (
        with_clean_names(entries)
        .groupBy(*TRIP_KEY.names)
        .agg(
            F.expr("count_if(cents >= 0) AS copies"),
            F.expr("sum(greatest(cents, 0)) AS reported"),
            F.expr("max(cents) AS charged"),
            F.expr("least(max(cents), greatest(-min(cents), 0)) AS refunded"),
        )
        .filter("copies > 0")
    )
    return trip_totals.groupBy("pu_location_id").agg(
        F.expr("sum(copies) AS reported_trips"),
        F.expr("count(*) AS distinct_trips"),
        F.expr("count_if(refunded > 0) AS refunded_trips"),
        F.expr("sum(reported) / 100 AS reported_earnings"),
        F.expr("sum(reported - charged) / 100 AS repeated_amount"),
        F.expr("sum(refunded) / 100 AS refunded_amount"),
        F.expr("sum(charged - refunded) / 100 AS net_earnings"),
    )


def charge_reconciliation(raw: DataFrame) -> DataFrame:
    """Report how often and by how much valid trips' totals differ from their itemized charges, by file and vendor."""
    charge_cents = (
        F.coalesce(to_hundredths(charge), F.lit(0))
        for charge in CHARGE_COLUMNS
        if charge in raw.columns
    )
    return (
        raw.filter(is_valid())
        .withColumn(
            "difference",
            reduce(operator.sub, charge_cents, to_hundredths("total_amount")),
        )
        .groupBy("source_month", "vendorid")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(difference > 0) AS over_trips"),
            F.expr("count_if(difference < 0) AS under_trips"),
            F.expr("sum(difference) AS net_cents"),
            F.expr("max(abs(difference)) AS worst_cents"),
        )
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 10, fence: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``fence`` interquartile ranges outside their route's quartiles.

    The quartiles are computed from a fare histogram and joined back, so trips can be filtered without a shuffle.
    """
    trips_with_route = trips.dropna(subset=list(ROUTE))
    fare_histogram = trips_with_route.groupBy(*ROUTE, "fare_cents").agg(
        F.expr("count(*) AS trip_count")
    )
    quartiles = (
        with_ranks(fare_histogram, ROUTE, "fare_cents")
        .filter(F.col("group_size") >= min_trips)
        .groupBy(*ROUTE)
        .agg(
            value_at_rank("fare_cents", "(group_size + 3) DIV 4").alias("q1"),
            value_at_rank("fare_cents", "(3 * group_size + 3) DIV 4").alias("q3"),
        )
    )
    iqr_margin = f"{fence} * (q3 - q1)"
    return (
        trips_with_route.join(broadcast_if_few_rows(quartiles), list(ROUTE))
        .filter(f"fare_cents > q3 + {iqr_margin} OR fare_cents < q1 - {iqr_margin}")
        .selectExpr(
            *ROUTE,
            "pickup_at",
            "fare_amount",
            "q1 / 100 AS q1",
            "q3 / 100 AS q3",
            "IF(fare_cents > q3, 'high', 'low') AS side",
        )
    )
