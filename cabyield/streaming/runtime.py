"""Shared streaming utilities: the file source, query lifecycle helpers and a per-batch output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabyield.session import (
    SHUFFLE_PARTITIONS,
    changed_settings,
    core_count,
    read_in_small_splits,
)
from cabyield.sources.schemas import BIGINT, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_MIN_STATE_STORES = 8
_POLL_SECONDS = 5


def read_file_stream(
    table: Table, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema.

    Every new file is treated as new rows, so reissues use a separate landing area.
    Input splits are kept small because an aggregating task may have to hold all of its rows in memory.
    """

    def read_stream(spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(table.path)

    return read_in_small_splits(table.spark, read_stream).drop("year", "month")


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: BatchHandler,
    warehouse: Warehouse,
    job_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that calls ``batch_handler`` with each micro-batch and its batch ID.

    The query triggers every ``interval``; without one, it processes the available data and stops.
    """
    return _start_query(
        stream.writeStream.foreachBatch(batch_handler), warehouse, job_name, interval
    )


def start_running_totals(
    totals: DataFrame,
    batch_handler: BatchHandler,
    warehouse: Warehouse,
    job_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but run a small streaming aggregation in complete output mode.

    Spark creates one state store per shuffle partition, fixes that count in the checkpoint, and commits
    every store in every batch. A few thousand groups need no more than one store per core.
    """
    spark = totals.sparkSession
    num_state_stores = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        max(core_count(spark), _MIN_STATE_STORES),
    )
    with changed_settings(spark, {SHUFFLE_PARTITIONS: str(num_state_stores)}):
        return _start_query(
            totals.writeStream.outputMode("complete").foreachBatch(batch_handler),
            warehouse,
            job_name,
            interval,
        )


def await_all_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchOutput:
    """An idempotent sink partitioned by batch ID. A retried batch overwrites its own partition."""

    warehouse: Warehouse
    name: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the output of one batch."""
        self._table.overwrite_partitions(
            rows.selectExpr(*self.schema.names, f"{batch_id}L AS batch_id")
        )

    def read(self) -> DataFrame:
        """Read the output of all batches."""
        return self._table.read().select(*self.schema.names)

    @property
    def _table(self) -> Table:
        return self.warehouse.table(
            f"live/{self.name}", columns(self.schema, batch_id=BIGINT), "batch_id"
        )


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, interval: str | None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option(
        "checkpointLocation", warehouse.path(f"live/checkpoints/{job_name}")
    ).start()
