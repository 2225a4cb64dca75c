"""The landing area, where monthly files are partitioned by year and month before they are loaded.

Streaming queries treat every new file as new rows, so landed files are never overwritten. A month's first
delivery goes to ``trips``, and each later delivery with different content gets a numbered partition in ``reissues``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.session import run_concurrently
from cabyield.sources.manifests import Manifests, read_manifests
from cabyield.sources.tables import Partition, Table, unsorted_writes
from cabyield.sources.trip_files import (
    conform,
    filter_source_months,
    list_source_months,
)
from cabyield.sources.warehouse import Warehouse

_PARTITION_EXPRS = ("left(source_month, 4) AS year", "right(source_month, 2) AS month")


class _Delivery(NamedTuple):
    """The storage location of a landed file. Deliveries are numbered from 0."""

    number: int
    table: Table
    partition: Partition


def land_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Write every file in ``files`` to the landing area without a shuffle."""
    if warehouse.landed_trips.exists():
        land_months(warehouse, files, list_source_months(files))
    else:
        _write_landing_partitions(
            warehouse.landed_trips, _with_partition_columns(files)
        )


def land_months(
    warehouse: Warehouse, files: DataFrame, months: Sequence[str]
) -> Manifests:
    """Land the files for ``months`` that differ from their latest delivery, and return the manifests of all of them.

    The scheduled run fetches the same file every day of a month. Its partition is marked with its
    digest, so redeliveries are detected without reading the landed file. Months with no rows are skipped.
    """
    previous_deliveries = {
        month: _find_latest_delivery(warehouse, month) for month in months
    }
    actions = [partial(read_manifests, filter_source_months(files, *months))]
    if new_months := [month for month in months if previous_deliveries[month] is None]:
        actions.append(
            partial(
                _write_landing_partitions,
                warehouse.landed_trips,
                _with_partition_columns(filter_source_months(files, *new_months)),
            )
        )
    manifests = run_concurrently(warehouse.spark, *actions)[0]

    for month, manifest in manifests.items():
        latest = previous_deliveries[month] or _get_delivery(warehouse, month, 0)
        if previous_deliveries[month] and manifest.issue not in _get_delivery_digests(
            latest, like=files
        ):
            latest = _get_delivery(warehouse, month, latest.number + 1)
            reissue_df = _with_partition_columns(
                filter_source_months(files, month)
            ).withColumn("reissue", F.lit(latest.number))
            _write_landing_partitions(latest.table, reissue_df)
        latest.table.mark(latest.partition, manifest.issue)
    return manifests


def read_landed(
    warehouse: Warehouse, months: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Read the latest delivery for each of ``months``, with the declared schema or, if given, all columns of ``like``."""
    deliveries = list(
        filter(None, (_find_latest_delivery(warehouse, month) for month in months))
    )
    originals, reissues = (
        _read_landing_partitions(
            table,
            [delivery.partition for delivery in deliveries if delivery.table == table],
            like,
        )
        for table in (warehouse.landed_trips, warehouse.landed_reissues)
    )
    return originals.union(reissues)


def landing_inventory(warehouse: Warehouse, months: Sequence[str]) -> DataFrame:
    """Return the row count, pickup time range and cumulative row count of each landed month in ``months``."""
    # An unpartitioned window is safe here because its input has only one row per month.
    cumulative_window = Window.orderBy("year", "month")
    return (
        read_landed(warehouse, months)
        .selectExpr("tpep_pickup_datetime", *_PARTITION_EXPRS)
        .groupBy(
            F.expr("CAST(year AS BIGINT) AS year"),
            F.expr("CAST(month AS BIGINT) AS month"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(tpep_pickup_datetime) AS first_pickup"),
            F.expr("max(tpep_pickup_datetime) AS last_pickup"),
        )
        .withColumn("rows_so_far", F.sum("row_count").over(cumulative_window))
    )


def _write_landing_partitions(table: Table, rows: DataFrame) -> None:
    with unsorted_writes(rows) as unsorted_df:
        table.overwrite_partitions(unsorted_df)


def _with_partition_columns(files: DataFrame) -> DataFrame:
    return conform(files).selectExpr("*", *_PARTITION_EXPRS)


def _read_landing_partitions(
    table: Table, partitions: Sequence[Partition], like: DataFrame | None
) -> DataFrame:
    source_table = (
        table if like is None else replace(table, schema=conform(like).schema)
    )
    return source_table.read_partitions(partitions).drop(*table.partition_by)


def _get_delivery_digests(delivery: _Delivery, like: DataFrame) -> list[str]:
    """Return a landed file's digests from its partition markers, or compute them from its rows if it has none."""
    if markers := delivery.table.marks(delivery.partition):
        return markers
    return [
        manifest.issue
        for manifest in read_manifests(
            _read_landing_partitions(delivery.table, [delivery.partition], like)
        ).values()
    ]


def _get_delivery(warehouse: Warehouse, month: str, delivery_number: int) -> _Delivery:
    if delivery_number:
        return _Delivery(
            delivery_number,
            warehouse.landed_reissues,
            (*month.split("-"), str(delivery_number)),
        )
    return _Delivery(0, warehouse.landed_trips, tuple(month.split("-")))


def _find_latest_delivery(warehouse: Warehouse, month: str) -> _Delivery | None:
    delivery_numbers = [
        int(partition[-1])
        for partition in warehouse.landed_reissues.partitions(*month.split("-"), "*")
    ]
    latest = _get_delivery(warehouse, month, max(delivery_numbers, default=0))
    return latest if latest.table.file_count(latest.partition) else None
