"""Test helpers for inspecting storage, injecting task failures and crashing jobs between writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from cabyield.sources import storage


class Crash(Exception):
    """Simulated crash of the driver process."""


def list_data_files(directory: str, substring: str = "") -> set[str]:
    """Recursively list the data files whose path contains ``substring``.

    Every write generates new file names, so an unchanged set means nothing was rewritten.
    """
    return {
        str(path) for path in Path(directory).rglob("part-*") if substring in str(path)
    }


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of every task after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def record_storage_accesses(job: Callable[[], object]) -> list[str]:
    """Run a job and return every path or glob pattern that it lists, opens or reads through Spark."""
    paths = []
    locate = storage.locate
    read = DataFrameReader.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            storage,
            "locate",
            lambda spark, path: paths.append(path) or locate(spark, path),
        )
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *args: paths.extend(args) or read(reader, *args),
        )
        job()
    return paths


def count_file_scans(spark: SparkSession, job: Callable[[], object]) -> Counter[str]:
    """Run a job and count how many collects and Parquet writes use each data file as input."""
    files, df_class = [], type(spark.range(0))
    collect = df_class.collect
    write = DataFrameWriter.parquet

    def record_inputs_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        files.extend(writer._df.inputFiles())
        write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "collect", lambda df: files.extend(df.inputFiles()) or collect(df)
        )
        patch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
        job()
    return Counter(files)


def crashes_before_write(
    job: Callable[[], object], should_crash: Callable[[int, str], bool]
) -> bool:
    """Run a job and inject a crash before the first write for which ``should_crash(index, path)`` is true.

    Return whether a crash was injected.
    """
    write = DataFrameWriter.parquet
    write_counter = count()

    def write_or_crash(writer: DataFrameWriter, path: str) -> None:
        if should_crash(next(write_counter), path):
            raise Crash(path)
        write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_crash)
        try:
            job()
        except Crash:
            return True
    return False


def retry_with_injected_crashes(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, injecting one crash before each write, and return the crash count.

    Writes are identified by path rather than index, because a retry may skip completed writes.
    """
    crashed_paths: list[str] = []
    while True:
        allowed, blocked = Counter(crashed_paths), []

        def is_new_write(
            _: int, path: str, allowed: Counter = allowed, blocked: list[str] = blocked
        ) -> bool:
            allowed[path] -= 1
            if allowed[path] < 0:
                blocked.append(path)
            return allowed[path] < 0

        if not crashes_before_write(job, is_new_write):
            return len(crashed_paths)
        crashed_paths.append(blocked[0])
