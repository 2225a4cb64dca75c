"""Shared CLI options and helpers for resolving them."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabyield.functions.months import validate_month
from cabyield.session import build_session, local_settings
from cabyield.sources.trip_files import filter_source_months, read_months
from cabyield.sources.warehouse import Warehouse

# Each path option can also be set through the CABYIELD_<NAME> environment variable.
PATH_OPTIONS = {
    "warehouse": "folder of the stored tables",
    "landing": "folder of landed files, if not inside the warehouse",
    "trips": "path of a monthly Parquet file, with {month} for its YYYY-MM",
    "zones": "path of the CSV zone lookup",
    "extract": "folder of source tables, each named <table>.parquet",
}
STORAGE_OPTIONS = ("warehouse", "landing")


class EmptyFileError(ValueError):
    """Raised when a published file is empty, since loading it would only delete that month's data."""


class CommandRegistry:
    """Registry of subcommands. Each handler takes the parsed arguments, and its docstring is the help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(
            title="commands", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, handler: Callable[[Namespace], None], *path_options: str
    ) -> ArgumentParser:
        """Register a command with the given :data:`PATH_OPTIONS` and return its parser."""
        command = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            env_var = f"CABYIELD_{option.upper()}"
            default = os.environ.get(env_var) or None
            command.add_argument(
                f"--{option}",
                type=_normalize_path,
                default=default,
                required=option != "landing" and default is None,
                help=f"{PATH_OPTIONS[option]} (${env_var})",
            )
        if "trips" in path_options:
            command.add_argument(
                "--allow-empty", action="store_true", help="accept a file without rows"
            )
        return command

    def add_with_result(
        self, name: str, handler: Callable[[Namespace], DataFrame], *path_options: str
    ) -> ArgumentParser:
        """Register a command whose result is printed or written as Parquet to a new directory."""

        def output_result(args: Namespace) -> None:
            if args.output:
                handler(args).write.mode("errorifexists").parquet(args.output)
            else:
                handler(args).show(args.rows, truncate=False)

        command = self.add(name, handler, *path_options)
        command.set_defaults(run=output_result)
        command.add_argument(
            "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows as Parquet to this new folder instead",
        )
        return command


def get_spark_session(args: Namespace) -> SparkSession:
    """Return the active Spark session, creating one if needed."""
    active_session = SparkSession.getActiveSession()
    return active_session or build_session(
        settings=local_settings(args.local) if args.local else None
    )


def get_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse specified by the CLI arguments."""
    return Warehouse(get_spark_session(args), args.warehouse, args.landing)


def published_files(args: Namespace, *months: str) -> DataFrame:
    """Read the given months' files, failing before any write on an invalid month or a missing or empty file."""
    validated_months = [validate_month(month) for month in months]
    raw_df = read_months(get_spark_session(args), args.trips, validated_months)
    for month in () if args.allow_empty else validated_months:
        if filter_source_months(raw_df, month).isEmpty():
            raise EmptyFileError(
                f"the file of {month} has no rows; pass --allow-empty to load it all the same"
            )
    return raw_df


def _normalize_path(text: str) -> str:
    if not text.strip("/ "):
        raise ArgumentTypeError("a location must be neither empty nor the root folder")
    return text.rstrip("/")
