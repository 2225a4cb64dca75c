"""Parquet tables on any Hadoop file system.

All data changes go through Spark's writer and commit protocol, so task retries do not create
duplicate rows. The file system is accessed directly only to list paths and create directories.
An ownership marker is created before a table's first write; a non-empty directory without one is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from secrets import randbelow

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabyield.functions.names import quoted
from cabyield.session import (
    moved_to,
    create_isolated_session,
    run_concurrently,
    small_splits,
)
from cabyield.sources import storage

# Values of a table's leading partition columns, as they appear in directory names.
Partition = tuple[str, ...]

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "12"}
_COPY, _CURRENT = "table_copy", "current"
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}]")
_PLAIN_VALUE = re.compile(r"[A-Za-z0-9_-]+")


class PathConflictError(RuntimeError):
    """Raised when a table's path already contains data that this library did not write."""


class MissingTableError(LookupError):
    """Raised when a required table has not been loaded."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with an explicit schema.

    Writes do not shuffle: each task writes its own rows (use ``operators.spreading`` to repartition
    first). ``cluster_by`` sorts the rows within each file so that scans can skip row groups and
    pages. Sorting buffers all of a task's rows, so clustered writes read their input in small splits.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if _GLOB_CHARACTER.search(self.path):
            raise ValueError(f"Spark would take the folder {self.path} for a pattern")

    def exists(self) -> bool:
        """Return whether the table exists. Storage errors propagate instead of returning False."""
        return bool(self._glob(self.path))

    def require(self) -> Table:
        """Return this table, raising if it is missing so that it cannot be mistaken for an empty one."""
        if not self.exists():
            raise MissingTableError(f"{self.path} does not exist; load it first")
        return self

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._claim_folder()
        self._make_folder(self.path)

    def is_committed(self) -> bool:
        """Return whether the last full-table :meth:`overwrite` completed."""
        return bool(self._glob(f"{self.path}/_SUCCESS"))

    def partitions(self, *patterns: str) -> list[Partition]:
        """List the partitions whose leading values match the glob patterns, one pattern per level."""
        split_paths = (
            status.getPath().toString().split("/")
            for status in self._glob(self.folder(patterns))
        )
        return sorted(
            tuple(name.split("=", 1)[1] for name in segments[-len(patterns) :])
            for segments in split_paths
        )

    def file_count(self, partition: Partition = ()) -> int:
        """Return the number of data files in the table or in one partition."""
        return len(self._data_files(partition))

    def version(self, partition: Partition = ()) -> str | None:
        """Return the first data file's name, which changes on every write, or None if there are no files."""
        return next(
            (status.getPath().getName() for status in self._data_files(partition)), None
        )

    def mark(self, partition: Partition, label: str) -> None:
        """Add a marker to a partition. Overwriting the partition removes the marker."""
        self._make_folder(f"{self.folder(partition)}/_{label}")

    def marks(self, partition: Partition) -> list[str]:
        """List a partition's marker labels."""
        return [
            status.getPath().getName()[1:]
            for status in self._glob(f"{self.folder(partition)}/_*")
        ]

    def folder(self, partition: Partition) -> str:
        """Return the path of a partition."""
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.partition_by, partition)
                ),
            ]
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(0).to(self.schema.toNullable())

    def read(self) -> DataFrame:
        """Read the whole table, returning an empty DataFrame if it does not exist."""
        return self.read_partitions([()])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions. No others are listed, so the cost does not grow with table history."""
        matches = storage.look_up_concurrently(self._glob, map(self.folder, partitions))
        existing_paths = [path for path, statuses in matches.items() if statuses]
        if not existing_paths:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(
            *map(quoted, self.schema.names)
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        # Use a random attempt ID: the default staging directory would also commit files left by a killed append.
        writer = self._writer(rows, self.partition_by).option(
            _ATTEMPT_ID_SETTING, randbelow(2**31)
        )
        self._save(writer.mode("append"), self.path)

    def append_values(self, rows: Sequence[tuple]) -> None:
        """Append a few metadata rows as a single file, so the write is atomic."""
        self.append(values(self.spark, rows, self.schema).coalesce(1))

    def overwrite(self, rows: DataFrame, partition: Partition = ()) -> None:
        """Overwrite the whole table, or one partition, with ``rows``."""
        if len(partition) > len(self.partition_by) or not all(
            map(_PLAIN_VALUE.fullmatch, partition)
        ):
            raise ValueError(
                f"{partition!r} does not name one partition of {self.path}"
            )
        static_cols = self.partition_by[: len(partition)]
        dynamic_cols = self.partition_by[len(partition) :]
        writer = self._writer(rows.drop(*static_cols), dynamic_cols).option(
            "partitionOverwriteMode", "static"
        )
        self._save(writer.mode("overwrite"), self.folder(partition))

    def overwrite_partitions(
        self, rows: DataFrame, covering: Iterable[Partition] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``covering`` lists partitions that ``rows`` fully replaces. Any of them that receive no rows
        are truncated, whereas Spark's dynamic overwrite alone would leave them unchanged.
        """
        before = storage.look_up_concurrently(self.version, covering)
        writer = self._writer(rows, self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.mode("overwrite"), self.path)
        after = storage.look_up_concurrently(self.version, filter(before.get, before))
        self.truncate(
            partition
            for partition, version in after.items()
            if version == before[partition]
        )

    def truncate(self, partitions: Iterable[Partition] = ((),)) -> None:
        """Delete all rows from the given partitions, or from the whole table by default."""
        run_concurrently(
            self.spark,
            *(
                partial(self.overwrite, self.empty(), partition)
                for partition in partitions
            ),
        )

    def _writer(
        self, rows: DataFrame, partition_by: tuple[str, ...]
    ) -> DataFrameWriter:
        self._claim_folder()
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.cluster_by)
        return rows.write.partitionBy(*partition_by).option(
            _SUCCESS_MARKER_SETTING, "true"
        )

    def _save(self, writer: DataFrameWriter, output_path: str) -> None:
        with small_splits(self.spark) if self.cluster_by else nullcontext():
            writer.parquet(output_path)

    def _claim_folder(self) -> None:
        # Keep the ownership marker next to the table directory, since an overwrite replaces everything inside it.
        parent, _, name = self.path.rpartition("/")
        marker_path = f"{parent}/_{name}.cabyield"
        if self._glob(marker_path):
            return
        if self._glob(f"{self.path}/*") or self._is_file():
            raise PathConflictError(
                f"{self.path} holds data that cabyield did not write; choose another location"
            )
        self._make_folder(marker_path)

    def _make_folder(self, location: str) -> None:
        path, file_system = storage.locate(self.spark, location)
        file_system.mkdirs(path)

    def _is_file(self) -> bool:
        return any(status.isFile() for status in self._glob(self.path))

    def _data_files(self, partition: Partition) -> Sequence[JavaObject]:
        wildcards = ("*",) * (len(self.partition_by) - len(partition))
        return self._glob(f"{self.folder(partition + wildcards)}/*.parquet")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return storage.glob(self.spark, pattern)


class FullRefreshTable(Table):
    """An unpartitioned table that is always overwritten in full and keeps its data if the write fails.

    Spark deletes a table's data before a static overwrite, but a dynamic partition overwrite stages the new
    files and swaps them in only after every task succeeds. Rows are therefore stored in one constant partition.
    """

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self.version() is not None

    def is_committed(self) -> bool:
        """Return the same as :meth:`exists`, since partial writes are never visible."""
        return self.exists()

    def folder(self, partition: Partition = ()) -> str:
        """Return the directory containing the data files."""
        return f"{self.path}/{_COPY}={_CURRENT}"

    def overwrite(self, rows: DataFrame, partition: Partition = ()) -> None:
        """Overwrite the whole table with ``rows``."""
        previous_version = self.version()
        partitioned_table = Table(self.spark, self.path, self.schema, (_COPY,))
        partitioned_table.overwrite_partitions(rows.withColumn(_COPY, F.lit(_CURRENT)))
        if self.version() == previous_version:
            super().overwrite(self.empty(), partition)


@contextmanager
def unsorted_writes(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session that uses concurrent output writers instead of sorting by partition.

    A task that exceeds the writer limit sorts its remaining rows, so the input is read in small splits.
    The session is isolated because Spark reads the setting at both planning and execution time, and
    another thread's write would fail if the value changed in between.
    """
    spark = rows.sparkSession
    with moved_to(
        create_isolated_session(spark, _CONCURRENT_WRITER_SETTINGS), rows, "unsorted"
    ) as df, small_splits(spark):
        yield df


def values(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
