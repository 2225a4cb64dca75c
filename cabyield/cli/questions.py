"""Read-only CLI commands for querying a warehouse or an extract."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame

from cabyield import catalog
from cabyield.audits import reissues
from cabyield.cli.options import (
    STORAGE_OPTIONS,
    CommandRegistry,
    published_files,
    get_spark_session,
    get_warehouse,
)
from cabyield.functions.months import validate_month
from cabyield.marts import publishing
from cabyield.marts.definitions import MART_NAMES
from cabyield.models.demand import forecast_week
from cabyield.operators.enrichment import with_measures
from cabyield.plans import building, inventory
from cabyield.sources.trip_files import filter_source_months


def register(commands: CommandRegistry) -> None:
    """Register the read-only commands."""
    commands.add("status", _status, *STORAGE_OPTIONS)
    commands.add("test", _test, *STORAGE_OPTIONS)
    commands.add_with_result("sql", _sql, *STORAGE_OPTIONS).add_argument("statement")

    name_kwargs = {"metavar": "NAME", "help": "see the list command"}
    commands.add_with_result("report", _report, *STORAGE_OPTIONS).add_argument(
        "name", choices=catalog.REPORTS, **name_kwargs
    )
    commands.add_with_result("analyze", _analyze, *STORAGE_OPTIONS).add_argument(
        "name", choices=catalog.ANALYSES, **name_kwargs
    )
    commands.add_with_result("query", _query, "extract").add_argument(
        "name", choices=catalog.get_all_queries(), **name_kwargs
    )

    preview = commands.add_with_result("preview", _preview, *STORAGE_OPTIONS, "trips")
    preview.add_argument("aspect", choices=("rows", "days", "mart"))
    preview.add_argument("--month", required=True, help="YYYY-MM")

    predict = commands.add_with_result("predict", _predict, *STORAGE_OPTIONS)
    predict.add_argument("name", choices=catalog.MODELS)
    predict.add_argument("--month", required=True, help="YYYY-MM")

    forecast = commands.add_with_result("forecast", _forecast, *STORAGE_OPTIONS)
    forecast.add_argument("start", type=date.fromisoformat, help="the week's first day")

    commands.add("list", _list)


def _status(args: Namespace) -> None:
    """Show the watermark, the number of pending days and each table's row count."""
    warehouse = get_warehouse(args)
    print(f"latest clean day: {building.watermark(warehouse)}")
    print(
        f"days that have not reached the marts: {len(building.pending_days(warehouse))}"
    )
    inventory.count_table_rows(warehouse).show(truncate=False)


def _test(args: Namespace) -> None:
    """Run the data tests on all stored history."""
    warehouse = get_warehouse(args)
    building.validate_clean_trips(warehouse.clean_trips.read())
    publishing.validate_zone_hour_mart(warehouse.mart(publishing.TESTED_MART))


def _sql(args: Namespace) -> DataFrame:
    """Run Spark SQL over raw_trips, clean_trips, enriched_trips, zones and the marts."""
    warehouse = get_warehouse(args)
    for name, table in warehouse.layers.items():
        table.read().createOrReplaceTempView(name)
    for name in MART_NAMES:
        warehouse.mart(name).createOrReplaceTempView(name)
    building.register_enriched_view(warehouse)
    return warehouse.spark.sql(args.statement)


def _report(args: Namespace) -> DataFrame:
    """Run a report against the stored marts."""
    return catalog.REPORTS[args.name].run(get_warehouse(args))


def _analyze(args: Namespace) -> DataFrame:
    """Run an audit, analysis or model over the stored trips."""
    return catalog.ANALYSES[args.name].run(get_warehouse(args))


def _query(args: Namespace) -> DataFrame:
    """Run a query directly on an extract. Any tables it writes go to a scratch directory."""
    return catalog.get_all_queries()[args.name](get_spark_session(args), args.extract)


def _preview(args: Namespace) -> DataFrame:
    """Preview a file's row differences, incomplete days or mart impact before loading it."""
    incoming_df = published_files(args, args.month)
    warehouse = get_warehouse(args)
    if args.aspect == "mart":
        return reissues.mart_impact(
            warehouse.raw_rows(), incoming_df, warehouse.zones.read()
        )
    audit = reissues.reissue_diff if args.aspect == "rows" else reissues.incomplete_days
    return audit(filter_source_months(warehouse.raw_rows(), args.month), incoming_df)


def _predict(args: Namespace) -> DataFrame:
    """Score one source month's trips with a trained model."""
    model = catalog.MODELS[args.name]
    warehouse = get_warehouse(args)
    return model.predict(
        warehouse,
        filter_source_months(model.trips(warehouse), validate_month(args.month)),
    )


def _forecast(args: Namespace) -> DataFrame:
    """Forecast a week's pickups for every zone and hour."""
    warehouse = get_warehouse(args)
    trips = with_measures(warehouse.clean_trips.require().read())
    return forecast_week(trips, warehouse.zones.require().read(), args.start)


def _list(_args: Namespace) -> None:
    """List what the report, analyze, train, stream and query commands can run."""
    sections = {
        "report": {name: report.function for name, report in catalog.REPORTS.items()},
        "analyze": {
            name: analysis.function for name, analysis in catalog.ANALYSES.items()
        },
        "train": {name: model.train for name, model in catalog.MODELS.items()},
        "stream": catalog.STREAMS,
        "query": catalog.get_all_queries(),
    }
    for command, functions in sections.items():
        print(f"{command}:")
        for name, function in functions.items():
            print(f"  {name:28}{catalog.get_docstring_summary(function)}")
