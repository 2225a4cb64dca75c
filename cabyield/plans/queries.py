"""Dry runs: each runs one job over an extract in a scratch warehouse and reports what was stored."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.functions.months import month_range, target_month
from cabyield.marts.totals import ZONE_HOUR
from cabyield.operators.cleaning import pickup_date_in
from cabyield.operators.enrichment import trip_ends
from cabyield.operators.extract_inputs import read_measured_trips
from cabyield.operators.quality import CheckResult, QualityError
from cabyield.operators.zone_versions import get_latest_edition
from cabyield.plans import (
    building,
    corrections,
    inventory,
    loading,
    quarantine,
    reissues,
    runs,
    schedule,
    zones,
)
from cabyield.plans.repair import repair_clean
from cabyield.session import checkpoint, run_concurrently
from cabyield.sources import landing
from cabyield.sources.extracts import read_original_files, read_table
from cabyield.sources.schemas import BIGINT, CLEAN_TRIPS, DATE, STRING, columns
from cabyield.sources.tables import values
from cabyield.sources.warehouse import Warehouse

# Builds used to demonstrate the quality gate, mapped to the validation rules that each skips.
GATED_BUILDS = {"standard": (), "no_payment_rule": ("payment",)}


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the zone dimension with a newly downloaded CSV lookup.

    The lines are written to the landing area and read back; malformed lines are quarantined rather than
    coerced. Returns the stored dimension.
    """
    warehouse = _warehouse_with_zones(spark, data_dir)
    zones.land_and_load_lookup(
        warehouse, read_table(spark, data_dir, "zone_lookup_lines")
    )
    return warehouse.zones.read()


def zone_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the zone dimension from the latest edition and show the impact on reports.

    Returns one row per added, removed or changed location, with its old and new names and the number
    of valid pickups and dropoffs affected.
    """
    warehouse = _warehouse_with_zones(spark, data_dir)
    changes = zones.refresh_dimension(
        warehouse, get_latest_edition(read_table(spark, data_dir, "zone_editions"))
    )
    trip_counts = (
        trip_ends(read_measured_trips(spark, data_dir))
        .groupBy(F.expr("location_id AS locationid"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    return changes.join(trip_counts, "locationid", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension from the lookup editions, so past trips can use historical zone names.

    Returns one row per location and version. A version ends when its names change or an edition omits it.
    """
    return zones.record_editions(
        Warehouse.scratch(spark), read_table(spark, data_dir, "zone_editions")
    )


def monthly_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with different schemas into one raw table.

    Columns are matched by name, and missing columns are filled with nulls. Returns every stored row.
    """
    warehouse = Warehouse.scratch(spark)
    loading.replace_files(warehouse, read_original_files(spark, data_dir))
    return warehouse.raw_rows()


def landing_range_scan(
    spark: SparkSession, data_dir: str, first: str = "2022-12", last: str = "2023-02"
) -> DataFrame:
    """Land all files partitioned by year and month, then summarize a range of months.

    Only partitions in the range are read. Returns the row count and pickup time range of each partition.
    """
    warehouse = Warehouse.scratch(spark)
    landing.land_files(warehouse, read_table(spark, data_dir, "trips"))
    return landing.landing_inventory(warehouse, month_range(first, last))


def month_ingest(
    spark: SparkSession, data_dir: str, month: str = "2023-01"
) -> DataFrame:
    """Ingest one month: land its file, delete that pickup month from the raw table and append the file.

    This run ingests a reissued file on top of the original files. Returns the raw row count and total
    amount per file and pickup date.
    """
    warehouse = Warehouse.scratch(spark)
    loading.replace_files(warehouse, read_table(spark, data_dir, "trips"))
    loading.ingest_months(
        warehouse, read_table(spark, data_dir, "trip_reissues"), [month]
    )
    return inventory.summarize_raw_by_file_and_day(warehouse)


def file_reload(spark: SparkSession, data_dir: str, num_loads: int = 2) -> DataFrame:
    """Replace reissued files in full, so that their out-of-month rows are neither duplicated nor lost.

    The load is repeated to show that it is idempotent. Returns the raw row count and total amount per
    file and pickup date.
    """
    warehouse = Warehouse.scratch(spark)
    loading.replace_files(warehouse, read_table(spark, data_dir, "trips"))
    for _ in range(num_loads):
        loading.replace_files(warehouse, read_table(spark, data_dir, "trip_reissues"))
    return inventory.summarize_raw_by_file_and_day(warehouse)


def scheduled_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load plan for every logged run of the load job.

    Returns one row per run: its target month, its status (ok, invalid, future or no_file), the file's
    row count, and whether an earlier run loaded it.
    """
    return schedule.plan_runs(
        read_table(spark, data_dir, "load_runs"), read_original_files(spark, data_dir)
    )


def first_run(
    spark: SparkSession, data_dir: str, month: str = runs.FIRST_MONTH
) -> DataFrame:
    """Bootstrap an empty warehouse: zones, one month of raw trips, the clean table and the marts.

    Returns the row count of each stored table and the number of trips that each mart covers.
    """
    warehouse = Warehouse.scratch(spark)
    runs.bootstrap_warehouse(
        warehouse,
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "zones"),
        month,
    )
    return inventory.count_table_rows(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 5, 15)
) -> DataFrame:
    """Run the scheduled job: ingest the target month, add and validate its new days, and refresh the marts.

    The warehouse is seeded with the earlier files. Returns the refreshed zone-hour mart.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "trips")
    earlier_files = files.filter(F.col("source_month") < target_month(run_date))
    run_concurrently(
        spark,
        partial(warehouse.zones.overwrite, read_table(spark, data_dir, "zones")),
        partial(loading.replace_files, warehouse, earlier_files),
        partial(building.replace_clean, warehouse, earlier_files),
    )
    runs.run_scheduled(warehouse, files, run_date)
    mart = warehouse.mart("earnings_by_zone_hour")
    return mart.select(*ZONE_HOUR, "trip_count", "total_earnings", "earnings_per_hour")


def backfill_range(
    spark: SparkSession, data_dir: str, first: str = "2022-11", last: str = "2023-02"
) -> DataFrame:
    """Ingest a range of months into an empty warehouse, then build the clean table and the marts once.

    Returns the raw row count, clean row count and clean earnings per pickup date.
    """
    warehouse = _warehouse_with_zones(spark, data_dir)
    runs.backfill(warehouse, read_table(spark, data_dir, "trips"), first, last)
    return inventory.summarize_layers_by_day(warehouse)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table, the enriched view and all marts, for example after a rule change.

    The extract's trips serve as the raw table and are not modified. Returns every stored mart row in a
    common schema.
    """
    warehouse = _warehouse_with_zones(spark, data_dir)
    building.full_build(warehouse, read_table(spark, data_dir, "trips"))
    building.register_enriched_view(warehouse)
    return inventory.list_mart_rows(warehouse)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that the data quality checks stop a bad build before the marts are published.

    One build is standard and the other allows unknown payment codes. Returns the status of each check
    in each build: passed, failed or skipped.
    """

    def run_build(skip_rules: tuple[str, ...]) -> list[CheckResult]:
        try:
            warehouse = _warehouse_with_zones(spark, data_dir)
            return building.full_build(
                warehouse, read_table(spark, data_dir, "trips"), skip_rules
            )
        except QualityError as error:
            return error.results

    outcomes = run_concurrently(
        spark, *(partial(run_build, skip_rules) for skip_rules in GATED_BUILDS.values())
    )
    rows = [
        (name, *result, result.status)
        for name, results in zip(GATED_BUILDS, outcomes)
        for result in results
    ]
    schema = columns(
        build=STRING,
        table_name=STRING,
        column_name=STRING,
        test=STRING,
        failing_rows=BIGINT,
        status=STRING,
    )
    return values(spark, rows, schema)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rows into a typed table of valid, billable trips.

    The table is partitioned by pickup date and sorted by pickup location. Returns its rows.
    """
    return (
        _warehouse_with_clean_trips(spark, data_dir)
        .clean_trips.read()
        .selectExpr(*CLEAN_TRIPS.names)
    )


def zone_week_lookup(
    spark: SparkSession,
    data_dir: str,
    location_id: int = 132,
    first_day: date = date(2023, 1, 9),
    last_day: date = date(2023, 1, 15),
) -> DataFrame:
    """Read one week of trips for a pickup location from the stored clean table.

    The whole table is written first; the lookup then reads only the seven daily partitions it needs.
    """
    trips = inventory.read_location_trips(
        _warehouse_with_clean_trips(spark, data_dir), location_id, first_day, last_day
    )
    return trips.select(
        "pickup_at",
        "dropoff_at",
        "do_location_id",
        "trip_distance_miles",
        "total_amount",
        "trip_duration_min",
    )


def clean_trips_incremental(
    spark: SparkSession, data_dir: str, built_through: str = "2022-12"
) -> DataFrame:
    """Add the days after the clean table's watermark (its latest pickup date), leaving earlier days unchanged.

    The table is seeded with the older files. Returns the trip count and earnings of each stored day, and
    whether it is new.
    """
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "trips")
    building.replace_clean(
        warehouse, raw.filter(F.col("source_month") <= built_through)
    )
    watermark = building.watermark(warehouse)
    building.build_clean_incremental(warehouse, raw)
    stored_trips = warehouse.clean_trips.read()
    daily_totals = inventory.aggregate_count_and_amount(
        stored_trips, "pickup_date", names=("trip_count", "total_earnings")
    )
    return daily_totals.withColumn("is_new", F.col("pickup_date") > watermark)


def clean_table_repair(
    spark: SparkSession, data_dir: str, built_through: str = "2022-12"
) -> DataFrame:
    """Find and rebuild the days with late-arriving trips that an incremental build skipped.

    The table is first built from the older files and extended past its watermark. Returns one row per
    repaired day, with its trip counts before and after.
    """
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "trips")
    building.replace_clean(
        warehouse, raw.filter(F.col("source_month") <= built_through)
    )
    building.build_clean_incremental(warehouse, raw)
    # This warehouse has no marts to refresh, so the new days need not stay pending.
    building.clear_pending(warehouse)
    counts_before = {
        day.pickup_date: day.stored_trips for day in repair_clean(warehouse, raw)
    }
    repaired_trips = building.read_clean_days(warehouse, counts_before)
    after_df = inventory.aggregate_count_and_amount(
        repaired_trips, "pickup_date", names=("trips_after", "earnings_after")
    )
    before_df = values(
        spark,
        list(counts_before.items()),
        columns(pickup_date=DATE, trips_before=BIGINT),
    )
    return before_df.join(after_df, "pickup_date", "left").fillna(0)


def changed_days_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissued files to the clean table, rebuilding only the days present in the old or new version.

    Returns one row per pickup date, with whether it was affected and its trip counts before and after.
    """
    warehouse = Warehouse.scratch(spark)
    original_files = read_table(spark, data_dir, "trips")

    def build_and_count_by_day() -> DataFrame:
        building.replace_clean(warehouse, original_files)
        return checkpoint(
            warehouse.clean_trips.read()
            .groupBy("pickup_date")
            .agg(F.expr("count(*) AS trips_before"))
        )

    before_df, _ = run_concurrently(
        spark,
        build_and_count_by_day,
        partial(loading.replace_files, warehouse, original_files),
    )
    affected_days = reissues.rebuild_changed_days(
        warehouse, read_table(spark, data_dir, "trip_reissues")
    )
    metric_names = ("trips_after", "earnings_after")
    after_df = inventory.aggregate_count_and_amount(
        warehouse.clean_trips.read(), "pickup_date", names=metric_names
    )
    daily_totals = before_df.join(after_df, "pickup_date", "full").fillna(0)
    return daily_totals.select(
        "pickup_date",
        pickup_date_in(affected_days).alias("affected"),
        "trips_before",
        *metric_names,
    )


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into the clean and quarantine tables, and verify that no rows were lost.

    Returns each quarantined row with the validated columns and all the rules it failed.
    """
    warehouse = Warehouse.scratch(spark)
    quarantine.split_valid_and_rejected(warehouse, read_table(spark, data_dir, "trips"))
    return warehouse.quarantine.read().select(
        "source_month",
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "total_amount",
        "failed_rules",
    )


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into a table with one row per trip, retaining trips that have no correction.

    Returns every stored trip with its total before and after, and whether it was inserted, updated or
    kept.
    """
    warehouse = Warehouse.scratch(spark)
    corrections.load_keyed_trips(warehouse, read_table(spark, data_dir, "trips"))
    corrections.merge_corrections(
        warehouse, read_table(spark, data_dir, "trip_reissues")
    )
    return corrections.read_merge_results(warehouse)


def _warehouse_with_zones(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.overwrite(read_table(spark, data_dir, "zones"))
    return warehouse


def _warehouse_with_clean_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    building.replace_clean(warehouse, read_table(spark, data_dir, "trips"))
    return warehouse
