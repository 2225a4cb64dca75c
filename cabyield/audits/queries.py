"""Audit queries that run on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.audits import files, locations, money, reissues, rejects
from cabyield.operators.extract_inputs import read_measured_trips
from cabyield.sources.extracts import read_original_files, read_table


def reject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rejected rows by validation rule.

    One row per file and rule, with counts of the rows that fail it, fail it first and fail only it.
    """
    return rejects.reject_profile(read_table(spark, data_dir, "trips"))


def payment_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether rows with unknown payment codes pass the other validation rules.

    One row per file and code, with its share of the file and the mean fare and duration of its
    otherwise valid rows.
    """
    return rejects.payment_code_profile(read_table(spark, data_dir, "trips"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw layer and the zone-hour mart.

    One row per file and outcome: rejected, missing a zone, below the minimum group size, or in the mart.
    """
    return rejects.layer_reconciliation(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns used in cleaning to detect new data quality issues.

    One row per file and column, with its nulls, NaNs, zeros, negatives, distinct values, range and
    mean.
    """
    return rejects.column_profile(read_table(spark, data_dir, "trips"))


def stray_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows with a pickup outside the file's month.

    One row per file and pickup month, with the offset in months and the number of rows that pass validation.
    """
    return files.stray_trips(read_table(spark, data_dir, "trips"))


def watermark_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid trips that an incremental build skips because of its pickup date watermark.

    One row per file. A file is blocked when a future-dated trip in an earlier file causes all its trips to be skipped.
    """
    return files.watermark_missed_trips(read_original_files(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a re-issued file differs from the original.

    One row per file and pickup day. A corrected row counts as one removed and one added.
    """
    return reissues.reissue_diff(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "trip_reissues"),
    )


def incomplete_file_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete days in an original or re-issued file before loading it overwrites existing data.

    One row per file and day of its month that is missing, mostly rejected or unusually low in volume.
    """
    return reissues.incomplete_days(
        read_original_files(spark, data_dir),
        read_table(spark, data_dir, "trip_reissues"),
    )


def reissue_mart_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the re-issued files would change the zone-hour mart.

    One row per zone-hour that would be added, removed or updated, with its trip count and rate before and after.
    """
    return reissues.mart_impact(
        *(
            read_table(spark, data_dir, name)
            for name in ("trips", "trip_reissues", "zones")
        )
    )


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in trip distributions between consecutive monthly files.

    One row per file and feature (location, hour, payment, distance), with a drift between 0 and 1.
    """
    return files.mix_drift(read_measured_trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a meter vendor reported no pickups for over an hour.

    One row per vendor and gap, with the pickup times before and after the gap.
    """
    return files.vendor_reporting_gaps(read_table(spark, data_dir, "trips"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips that were reported more than once.

    One row per duplicated trip, with its row count, number of distinct versions and overstated earnings.
    """
    return money.duplicate_trips(read_table(spark, data_dir, "trips"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges that they reverse.

    One row per trip and refunded amount, marked as matched, over-refunded or orphan.
    """
    return money.refund_matching(read_table(spark, data_dir, "trips"))


def net_earnings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup location's earnings net of duplicates and refunded charges.

    Cleaning removes neither, so the marts overstate earnings by the two amounts shown here.
    """
    return money.net_earnings(read_table(spark, data_dir, "trips"))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that trip totals, the basis of all earnings metrics, equal the sum of their itemized charges.

    One row per file and vendor, with counts of totals above and below that sum and the discrepancies in cents.
    """
    return money.charge_reconciliation(read_original_files(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid trips whose fare is an outlier for their route, since one outlier can inflate a zone's rate.

    One row per trip whose fare is more than three interquartile ranges outside its route's quartiles.
    """
    return money.route_fare_outliers(read_measured_trips(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location ids that have no match in the zone lookup.

    One row per id and trip end, with its trip count, earnings, and first and last pickup dates.
    """
    return locations.unmatched_zone_ids(
        read_measured_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
