"""Readers for monthly trip files. In a DataFrame, each ``source_month`` identifies one complete file."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cabyield.functions.months import validate_month_format
from cabyield.functions.names import quoted
from cabyield.functions.wall_clock import from_micros
from cabyield.session import run_concurrently
from cabyield.sources import storage
from cabyield.sources.schemas import RAW_TRIPS

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[01][0-9]"


def read_months(
    spark: SparkSession, path_template: str, months: Sequence[str]
) -> DataFrame:
    """Read each month's Parquet file, replacing ``{month}`` in the template with ``YYYY-MM``.

    Each file is read with its own schema, since the publisher's column types and names drift.
    """
    if "{month}" not in path_template and len(months) > 1:
        raise ValueError("a path for several months must contain {month}")
    paths = (path_template.replace("{month}", month) for month in months)
    dfs = run_concurrently(
        spark, *(partial(spark.read.parquet, path) for path in paths)
    )
    return union_layouts(
        *(df.withColumn("source_month", F.lit(month)) for df, month in zip(dfs, months))
    )


def get_delivery_fingerprints(
    spark: SparkSession, path_template: str
) -> dict[str, str]:
    """Return a hash of file paths, sizes and modification times for each month matching the template."""
    if "{month}" not in path_template:
        raise ValueError("a path for several months must contain {month}")
    month_regex = re.compile(
        f"({_MONTH_GLOB}){re.escape(path_template.rpartition('{month}')[2])}$"
    )
    digests = {}
    for status in storage.glob(spark, path_template.replace("{month}", _MONTH_GLOB)):
        path = status.getPath().toString()
        parts = (
            storage.glob(spark, f"{path}/[^_.]*") if status.isDirectory() else [status]
        )
        listing = sorted(
            (part.getPath().toString(), part.getLen(), part.getModificationTime())
            for part in parts
        )
        digests[validate_month_format(month_regex.search(path)[1])] = hashlib.sha256(
            repr(listing).encode()
        ).hexdigest()
    return dict(sorted(digests.items()))


def conform(files: DataFrame) -> DataFrame:
    """Conform column names, types and order to the raw table's schema.

    Names match case-insensitively, missing columns become null, and extra columns are kept at the end.
    Timestamps marked as UTC are kept without time zone conversion, since meters record local time.
    """
    if tz_aware_cols := [
        field.name
        for field in files.schema
        if isinstance(field.dataType, TimestampType)
    ]:
        files = files.withColumns(
            {
                name: from_micros(f"unix_micros({quoted(name)})")
                for name in tz_aware_cols
            }
        )
    unmatched_cols = {name.lower(): quoted(name) for name in files.columns}
    cast_exprs = [
        f"CAST({unmatched_cols.pop(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in RAW_TRIPS
    ]
    return files.selectExpr(*cast_exprs, *unmatched_cols.values())


def union_layouts(*dfs: DataFrame) -> DataFrame:
    """Conform DataFrames with different schemas and union them by column name."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(conform, dfs),
    )


def list_source_months(files: DataFrame) -> list[str]:
    """Return the distinct source months, oldest first. Only one row per month is collected."""
    return sorted(
        validate_month_format(row.source_month)
        for row in files.select("source_month").distinct().collect()
    )


def filter_source_months(files: DataFrame, *months: str) -> DataFrame:
    """Filter to the given source months. The predicate is pushed down to the scan."""
    return files.filter(F.col("source_month").isin(list(months)))
