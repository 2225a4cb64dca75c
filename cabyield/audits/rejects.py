"""Audits of which rows cleaning rejects and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import dollars, to_hundredths, sum_columns
from cabyield.functions.validity import (
    failure_bitmask,
    is_rejected,
    is_valid,
    raw_duration_seconds,
    validation_rules,
)
from cabyield.functions.wall_clock import hour_of
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.totals import ZONE_HOUR
from cabyield.operators.enrichment import with_zone_names

# Numeric columns used in cleaning.
PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def share_of_file(count_col: str) -> Column:
    """Return a group's fraction of its file's rows, assuming the groups cover every row in the file."""
    return (
        F.col(count_col) / F.sum(count_col).over(Window.partitionBy("source_month"))
    ).alias("share_of_file")


def reject_profile(raw: DataFrame) -> DataFrame:
    """For each file and rule, count the rows that fail the rule, fail it first and fail only that rule.

    Rows are pre-aggregated by failure bitmask, so at most 256 rows per file are exploded across the rules.
    """
    bitmask_counts = raw.groupBy(
        "source_month", failure_bitmask().alias("broken")
    ).count()
    by_rule = bitmask_counts.select(
        "*", F.posexplode(F.lit(list(validation_rules()))).alias("index", "rule")
    )
    return (
        by_rule.withColumn("bit", F.expr("shiftleft(1, index)"))
        .groupBy("source_month", "rule", F.expr("index + 1L AS rule_no"))
        .agg(
            F.expr("sum(count) AS file_rows"),
            F.expr("sum(IF((broken & bit) != 0, count, 0)) AS failing_rows"),
            F.expr("sum(IF(broken % (2 * bit) = bit, count, 0)) AS first_failing_rows"),
            F.expr("sum(IF(broken = bit, count, 0)) AS only_failing_rows"),
        )
    )


def payment_code_profile(raw: DataFrame) -> DataFrame:
    """Profile rows by file and payment code, including how many are valid when the payment rule is skipped."""
    is_otherwise_valid = F.col("plausible")
    code_totals = (
        raw.withColumn("plausible", is_valid(skip_rules=["payment"]))
        .groupBy("source_month", "payment_type")
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_if(is_otherwise_valid).alias("otherwise_valid"),
            F.sum(F.when(is_otherwise_valid, to_hundredths("fare_amount"))).alias(
                "fare_cents"
            ),
            F.sum(F.when(is_otherwise_valid, raw_duration_seconds())).alias("seconds"),
        )
    )
    return code_totals.select(
        "source_month",
        "payment_type",
        validation_rules()["payment"].eqNullSafe(True).alias("is_accepted"),
        "row_count",
        share_of_file("row_count"),
        "otherwise_valid",
        F.expr("fare_cents / 100 / nullif(otherwise_valid, 0) AS avg_fare"),
        F.expr("seconds / 60 / nullif(otherwise_valid, 0) AS avg_duration_min"),
    )


def layer_reconciliation(
    raw: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Total each file's rows and amounts by outcome: rejected, no zone, group below ``min_trips``, or in the mart."""
    location_hour_totals = raw.groupBy(
        "source_month",
        is_rejected().alias("rejected"),
        F.expr("pulocationid AS pu_location_id"),
        hour_of("tpep_pickup_datetime").alias("pickup_hour"),
    ).agg(
        F.expr("count(*) AS row_count"),
        F.sum(to_hundredths("total_amount")).alias("cents"),
    )
    group_size = F.sum("row_count").over(Window.partitionBy("rejected", *ZONE_HOUR))
    outcome = (
        F.when(F.col("rejected"), "rejected")
        .when(F.col("pu_zone").isNull(), "no_zone")
        .when(group_size < min_trips, "thin_group")
        .otherwise("in_mart")
    )
    by_outcome = (
        with_zone_names(location_hour_totals, zones)
        .withColumn("fate", outcome)
        .groupBy("source_month", "fate")
    )
    return by_outcome.agg(*sum_columns("row_count", "cents")).select(
        "source_month",
        "fate",
        "row_count",
        dollars("cents").alias("total_amount"),
        share_of_file("row_count"),
    )


def column_profile(
    raw: DataFrame, names: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per file: null, NaN, zero, negative and exact distinct counts, range and mean.

    All statistics are derived from per-column histograms built in a single scan.
    """
    unpivoted_values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in names))
    ).alias("index", "cell")
    histogram = (
        raw.select("source_month", unpivoted_values)
        .groupBy("source_month", "index", "cell")
        .count()
    )
    return (
        histogram.withColumn("value", F.expr("nanvl(cell, NULL)"))
        .groupBy(
            "source_month", F.get(F.lit(list(names)), "index").alias("column_name")
        )
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(cell IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(isnan(cell), count, 0)) AS nan_count"),
            F.expr("sum(IF(value = 0, count, 0)) AS zero_count"),
            F.expr("sum(IF(value < 0, count, 0)) AS negative_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(
                "sum(value * count) / sum(IF(value IS NULL, NULL, count)) AS mean_value"
            ),
        )
    )
