"""Read extracts: directories of source tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.sources import schemas
from cabyield.sources.trip_files import union_layouts

# Schema of each extract table. None means that the schema is inferred from the Parquet files.
EXTRACT_TABLES = {
    "trips": schemas.TRIP_FILE,
    "trip_reissues": schemas.TRIP_FILE,
    "trips_new_layout": None,
    "zones": schemas.ZONES,
    "zone_editions": schemas.ZONE_EDITIONS,
    "zone_lookup_lines": schemas.TEXT_LINES,
    "load_runs": schemas.LOAD_RUNS,
    "meter_feed": schemas.METER_FEED,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the extract in ``data_dir``."""
    return spark.read.load(
        table_path(data_dir, table_name),
        format="parquet",
        schema=EXTRACT_TABLES[table_name],
    )


def read_original_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the originally published monthly files of every layout, conformed to the raw table's schema."""
    return union_layouts(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "trips_new_layout"),
    )
