"""CLI commands that write to a warehouse."""

from __future__ import annotations

import os
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield import catalog
from cabyield.cli.options import (
    STORAGE_OPTIONS,
    CommandRegistry,
    published_files,
    get_spark_session,
    get_warehouse,
)
from cabyield.functions.months import (
    month_range,
    validate_month_format,
    target_month,
    today,
)
from cabyield.plans import (
    building,
    corrections,
    loading,
    quarantine,
    reissues,
    repair,
    resumable,
    runs,
    zones,
)
from cabyield.plans.deliveries import sync_deliveries
from cabyield.sources import zone_lookup
from cabyield.sources.landing import land_months
from cabyield.sources.schemas import BIGINT, STRING, columns
from cabyield.sources.tables import values
from cabyield.streaming.runtime import read_file_stream, await_all_termination

# Whether loading a month's file deletes or keeps that month's rows from other files.
OUT_OF_MONTH_POLICIES = {"clear": loading.ingest_months, "keep": loading.replace_months}


def register(commands: CommandRegistry) -> None:
    """Register this module's subcommands."""
    load_options = (*STORAGE_OPTIONS, "trips")
    setup = commands.add("setup", _setup, *load_options, "zones")
    setup.add_argument(
        "--month", default=runs.FIRST_MONTH, help="YYYY-MM (default: %(default)s)"
    )

    month_override = os.environ.get("CABYIELD_MONTH")
    for name, handler in {"daily": _daily, "apply": _apply}.items():
        scheduled = commands.add(name, handler, *load_options)
        scheduled.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today(),
            help="default: today in UTC",
        )
        scheduled.add_argument(
            "--month",
            default=month_override,
            help="instead of the month that is due ($CABYIELD_MONTH)",
        )

    backfill = commands.add("backfill", _backfill, *load_options)
    backfill.add_argument("first", help="YYYY-MM")
    backfill.add_argument("last", help="YYYY-MM")
    backfill.add_argument(
        "--resumable",
        action="store_true",
        help="record each month and skip finished ones",
    )
    backfill.add_argument(
        "--strays",
        choices=OUT_OF_MONTH_POLICIES,
        default="clear",
        help="other files' rows in a month (default: %(default)s)",
    )
    commands.add_with_result("sync", _sync, *load_options)

    for name, handler in {"land": _land, "ingest": _ingest, "merge": _merge}.items():
        commands.add(name, handler, *load_options).add_argument(
            "--month", required=True, help="YYYY-MM"
        )
    commands.add("build", _build, *STORAGE_OPTIONS).add_argument(
        "--full", action="store_true", help="rebuild all history"
    )
    commands.add("repair", _repair, *STORAGE_OPTIONS)
    commands.add("quarantine", _quarantine, *STORAGE_OPTIONS)

    commands.add("load-zones", _load_zones, *STORAGE_OPTIONS, "zones")
    refresh_zones = commands.add_with_result(
        "refresh-zones", _refresh_zones, *STORAGE_OPTIONS, "zones"
    )
    refresh_zones.add_argument(
        "--published-on",
        type=date.fromisoformat,
        default=today(),
        help="default: today",
    )

    train = commands.add("train", _train, *STORAGE_OPTIONS)
    train.add_argument("name", choices=catalog.MODELS)
    train.add_argument(
        "--before", metavar="MONTH", help="hold out the files from this YYYY-MM on"
    )

    stream = commands.add("stream", _stream, *STORAGE_OPTIONS)
    stream.add_argument(
        "names",
        nargs="+",
        choices=catalog.STREAMS,
        metavar="NAME",
        help="see the list command",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; default: catch up, end",
    )
    stream.add_argument("--files-per-batch", type=int, help="default: all new files")


def _setup(args: Namespace) -> None:
    """Load the zone lookup and one month of trips, then build all tables."""
    files = published_files(args, args.month)
    _load_zones(args)
    runs.load_and_build(get_warehouse(args), files, args.month)


def _daily(args: Namespace) -> None:
    """Ingest the scheduled month and incrementally build the days after the watermark."""
    month = target_month(args.run_date, args.month)
    warehouse = get_warehouse(args)
    runs.run_scheduled(
        warehouse, published_files(args, month), args.run_date, args.month
    )
    runs.validate_month_built(warehouse, month)


def _sync(args: Namespace) -> DataFrame:
    """Detect new or changed published files, load them and update the marts."""
    report = sync_deliveries(get_warehouse(args), args.trips)
    schema = columns(
        source_month=STRING, action=STRING, file_rows=BIGINT, raw_rows=BIGINT
    )
    return values(
        get_spark_session(args),
        [(*file, report.raw_rows) for file in report.files],
        schema,
    )


def _apply(args: Namespace) -> None:
    """Load a new or re-issued file, including its late-arriving trips, and update the marts."""
    files = published_files(args, target_month(args.run_date, args.month))
    reissues.apply_files(get_warehouse(args), files)


def _backfill(args: Namespace) -> None:
    """Load a range of months, then build once."""
    months = month_range(args.first, args.last)
    files = published_files(args, *months)
    warehouse = get_warehouse(args)
    loader = OUT_OF_MONTH_POLICIES[args.strays]
    if args.resumable:
        resumable.resume_backfill(warehouse, files, months, loader)
        building.build_marts(warehouse)
    else:
        runs.backfill(warehouse, files, args.first, args.last, loader)


def _land(args: Namespace) -> None:
    """Write one month's file to the landing area for streaming jobs to consume."""
    land_months(get_warehouse(args), published_files(args, args.month), [args.month])


def _ingest(args: Namespace) -> None:
    """Land one month's file and load it into the raw table."""
    loading.ingest_months(
        get_warehouse(args), published_files(args, args.month), [args.month]
    )


def _merge(args: Namespace) -> None:
    """Merge a file into the deduplicated trips table, initializing it from the raw table if needed."""
    files = published_files(args, args.month)
    warehouse = get_warehouse(args)
    if not corrections.keyed_trips(warehouse).is_committed():
        corrections.load_keyed_trips(warehouse, warehouse.raw_rows())
    corrections.merge_corrections(warehouse, files)


def _build(args: Namespace) -> None:
    """Update the clean table, run data quality checks and refresh the marts."""
    build = building.full_build if args.full else building.incremental_build
    build(get_warehouse(args))


def _repair(args: Namespace) -> None:
    """Rebuild the days on which the clean table is out of sync with the raw table, then rebuild the marts."""
    warehouse = get_warehouse(args)
    repair.repair_clean(warehouse)
    building.build_marts(warehouse)


def _quarantine(args: Namespace) -> None:
    """Run a full rebuild and quarantine each rejected row with the validation rules it failed."""
    warehouse = get_warehouse(args)
    quarantine.split_valid_and_rejected(warehouse)
    building.build_marts(warehouse)


def _load_zones(args: Namespace) -> None:
    """Replace the zone dimension from a CSV lookup."""
    zones.land_and_load_lookup(
        get_warehouse(args), zone_lookup.read_lines(get_spark_session(args), args.zones)
    )


def _refresh_zones(args: Namespace) -> DataFrame:
    """Validate and apply a new version of the zone lookup, add it to the history and show what changed."""
    warehouse = get_warehouse(args)
    new_lookup = zone_lookup.parse_zone_records_strict(
        zone_lookup.read_lines(warehouse.spark, args.zones)
    )
    changes = zones.apply_edition(warehouse, new_lookup, args.published_on)
    building.incremental_build(warehouse)
    return changes


def _train(args: Namespace) -> None:
    """Train a per-trip model on the stored trips and save it to the warehouse."""
    model = catalog.MODELS[args.name]
    warehouse = get_warehouse(args)
    trips = model.trips(warehouse)
    if args.before:
        trips = trips.filter(F.col("source_month") < validate_month_format(args.before))
    model.train(warehouse, trips)


def _stream(args: Namespace) -> None:
    """Stream files from the landing area into the live tables, resuming from the last checkpoint."""
    warehouse = get_warehouse(args)
    raw_stream = read_file_stream(warehouse.landed_trips, args.files_per_batch)
    await_all_termination(
        *(
            catalog.STREAMS[name](warehouse, raw_stream, args.every)
            for name in dict.fromkeys(args.names)
        )
    )
