"""Shared input readers for queries over an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.sources.extracts import read_table
from cabyield.sources.trip_files import conform


def read_measured_trips(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the extract's valid trips with their measures, ``source_month`` and the raw ``extra_columns``."""
    return with_measures(
        clean(
            conform(read_table(spark, data_dir, "trips")),
            keep=["source_month", *extra_columns],
        )
    )


def read_trips_and_zones(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read the measured trips and the zone dimension."""
    return read_measured_trips(spark, data_dir, *extra_columns), read_table(
        spark, data_dir, "zones"
    )
