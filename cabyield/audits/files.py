"""File-level audits: out-of-month trips, trips missed by the watermark, distribution drift and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.audits.rejects import share_of_file
from cabyield.functions.exact import dollars, to_hundredths
from cabyield.functions.months import falls_in_month, month_label, month_number
from cabyield.functions.validity import is_valid
from cabyield.functions.wall_clock import SECOND, date_of, elapsed_seconds, floor_time
from cabyield.operators.cleaning import EMPTY_WATERMARK, with_pickup_date

MAX_GAP_SECONDS = 3600

# Features whose distributions are compared between files, mapped to their source columns.
DISTRIBUTION_FEATURES = {
    "pickup_location": "pu_location_id",
    "pickup_hour": "pickup_hour",
    "payment_method": "payment_method",
    "distance_bucket": "distance_bucket",
}


def stray_trips(raw: DataFrame) -> DataFrame:
    """Count each file's rows whose pickup time is null or outside the file's month."""
    monthly_counts = (
        raw.groupBy(
            "source_month",
            F.trunc(date_of("tpep_pickup_datetime"), "MM").alias("first_day"),
        )
        .agg(
            F.expr("count(*) AS stray_rows"), F.count_if(is_valid()).alias("valid_rows")
        )
        .withColumn("pickup_month", month_label("first_day"))
    )
    month_offset = (month_number("pickup_month") - month_number("source_month")).alias(
        "months_off"
    )
    return monthly_counts.select(
        "source_month",
        "pickup_month",
        month_offset,
        "stray_rows",
        "valid_rows",
        share_of_file("stray_rows"),
    ).filter("NOT pickup_month <=> source_month")


def watermark_missed_trips(raw: DataFrame) -> DataFrame:
    """Count each file's valid trips that a watermark-based build skips when files arrive in order."""
    daily_totals = raw.groupBy(
        "source_month",
        F.when(is_valid(), date_of("tpep_pickup_datetime")).alias("valid_day"),
    ).agg(
        F.expr("count(*) AS rows"), F.sum(to_hundredths("total_amount")).alias("cents")
    )
    # This window is unpartitioned, but its input is only one row per file and day.
    prior_files_window = Window.orderBy(month_number("source_month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    file_totals = (
        daily_totals.withColumn(
            "watermark",
            F.coalesce(
                F.max("valid_day").over(prior_files_window), F.lit(EMPTY_WATERMARK)
            ),
        )
        .groupBy("source_month", "watermark")
        .agg(
            F.expr("sum(IF(valid_day IS NULL, 0, rows)) AS valid_trips"),
            F.expr("sum(IF(valid_day <= watermark, rows, 0)) AS missed_trips"),
            dollars("sum(IF(valid_day <= watermark, cents, 0))").alias(
                "missed_earnings"
            ),
        )
    )
    return file_totals.withColumn(
        "blocked", F.expr("valid_trips > 0 AND missed_trips = valid_trips")
    )


def mix_drift(trips: DataFrame) -> DataFrame:
    """Compute the total variation distance between each file's trip feature distributions and the previous file's."""
    joint_counts = trips.groupBy(
        "source_month", *DISTRIBUTION_FEATURES.values()
    ).count()
    stack_args = ", ".join(
        f"'{feature}', CAST({column} AS STRING)"
        for feature, column in DISTRIBUTION_FEATURES.items()
    )
    category_counts = (
        joint_counts.selectExpr(
            "source_month",
            "count",
            f"stack({len(DISTRIBUTION_FEATURES)}, {stack_args}) AS (feature, category)",
        )
        .groupBy("source_month", "feature", "category")
        .agg(F.expr("sum(count) AS trips"))
    )
    feature_window = Window.partitionBy("feature").orderBy("source_month")
    same_month_window = feature_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    shares = category_counts.withColumns(
        {
            "file_no": F.dense_rank().over(feature_window),
            "share": F.col("trips") / F.sum("trips").over(same_month_window),
        }
    )
    # Each share is added in the comparison with the previous file and subtracted in the one with the next file.
    share_deltas = (
        shares.selectExpr(
            "*", "stack(2, file_no, share, file_no + 1, -share) AS (comparison, change)"
        )
        .groupBy("feature", "comparison", "category")
        .agg(
            F.expr("abs(sum(change)) AS shift"),
            F.expr("min(source_month) AS earlier"),
            F.expr("max(source_month) AS later"),
        )
    )
    comparisons = share_deltas.groupBy("feature", "comparison").agg(
        F.expr("max(later) AS source_month"),
        F.expr("min(earlier) AS previous_month"),
        F.expr("least(sum(shift) / 2, 1D) AS drift"),
        F.expr("max(shift) AS largest_shift"),
    )
    complete_comparisons = comparisons.filter("previous_month < source_month")
    return complete_comparisons.select(
        "source_month", "feature", "previous_month", "drift", "largest_shift"
    )


def vendor_reporting_gaps(
    raw: DataFrame, max_quiet_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_quiet_seconds`` between a vendor's pickups, ignoring out-of-month rows.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's first and
    last pickup are sorted. This avoids skew from vendors with a large share of the trips.
    """
    in_month_trips = (
        with_pickup_date(raw)
        .filter("vendorid IS NOT NULL")
        .filter(falls_in_month("pickup_date", "source_month"))
    )
    time_buckets = in_month_trips.groupBy(
        "vendorid", floor_time("tpep_pickup_datetime", max_quiet_seconds * SECOND)
    ).agg(
        F.expr("min(tpep_pickup_datetime) AS gap_end"),
        F.expr("max(tpep_pickup_datetime) AS last_pickup"),
    )
    gap_start = F.lag("last_pickup").over(
        Window.partitionBy("vendorid").orderBy("gap_end")
    )
    return (
        time_buckets.select("vendorid", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", elapsed_seconds("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > max_quiet_seconds)
    )
