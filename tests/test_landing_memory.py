"""Tests that landing writes rows incrementally, without buffering a task's entire input."""

from __future__ import annotations

import glob
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.session import changed_settings
from cabyield.sources import landing
from cabyield.sources.tables import unsorted_writes
from tests.builders import raw_rows, trip
from tests.comparing import assert_same_rows

MONTHS = ["2023-01", "2023-02"]
COPIES = 20_000


def make_trips_requiring_early_write(
    spark: SparkSession, output_dir: Path | str
) -> DataFrame:
    """Build a single-partition DataFrame of trips from multiple months.

    The task fails unless it starts writing a file under ``output_dir`` before its input is exhausted.
    """
    pattern = f"{output_dir}/**/*.parquet"

    def wait_for_output_file(batches):
        yield from batches
        deadline = time.monotonic() + 10
        while not glob.glob(
            pattern.replace("**", "**/.spark-staging-*/**"), recursive=True
        ):
            assert time.monotonic() < deadline, "the task holds back all its rows"
            time.sleep(0.05)

    source_df = F.broadcast(raw_rows(spark, [trip(f"{month}-10") for month in MONTHS]))
    replicated_df = spark.range(0, COPIES, 1, 1).crossJoin(source_df).drop("id")
    return replicated_df.mapInArrow(wait_for_output_file, replicated_df.schema)


def test_landing_starts_writing_before_input_is_exhausted(spark, warehouse):
    landing.land_files(
        warehouse, make_trips_requiring_early_write(spark, warehouse.root)
    )
    assert [landing.read_landed(warehouse, [month]).count() for month in MONTHS] == [
        COPIES,
        COPIES,
    ]


def test_landing_writes_all_rows_when_months_exceed_concurrent_writer_limit(
    spark, warehouse
):
    months = [f"{year}-{month:02}" for year in (2021, 2022) for month in range(1, 13)]
    source_df = raw_rows(spark, [trip(f"{month}-10") for month in months] * 2).coalesce(
        1
    )
    landing.land_files(warehouse, source_df)
    assert_same_rows(
        landing.read_landed(warehouse, months).select(*source_df.columns), source_df
    )


def test_unsorted_writes_inherits_session_config_without_modifying_it(spark):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    time_zone_key = "spark.sql.session.timeZone"
    with changed_settings(spark, {time_zone_key: "Asia/Kathmandu"}), unsorted_writes(
        spark.range(3)
    ) as df:
        assert spark.conf.get(max_writers_key) == "0"
        assert [
            df.sparkSession.conf.get(key) for key in (max_writers_key, time_zone_key)
        ] == ["12", "Asia/Kathmandu"]
    assert not spark.catalog.listTables("global_temp", "unsorted_*")
