"""Test that the number of rows each task groups stays bounded regardless of micro-batch size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.session import changed_settings
from cabyield.sources.schemas import RAW_TRIPS
from cabyield.sources.tables import Table
from cabyield.streaming import matching
from cabyield.streaming.day_state import StoredDays
from cabyield.streaming.runtime import (
    read_file_stream,
    await_all_termination,
    start_foreach_batch,
)
from tests.builders import raw_rows, trip
from tests.comparing import rows

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
TRIP_COUNT = 1_100_000


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in rows(df.groupBy(F.spark_partition_id()).count())]


@pytest.fixture(autouse=True)
def full_tasks(spark):
    """Maximize partition sizes to simulate data that is very large for the available cores and shuffle partitions."""
    min_partition_keys = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    )
    for key in min_partition_keys:
        spark.conf.set(key, "1")
    with changed_settings(spark, {PARTITIONS: "1"}):
        yield
    for key in min_partition_keys:
        spark.conf.unset(key)


@pytest.fixture
def distinct_trips(spark, warehouse) -> Table:
    table = warehouse.table("feed", RAW_TRIPS)
    replicated_df = spark.range(TRIP_COUNT).crossJoin(
        F.broadcast(raw_rows(spark, [trip()]))
    )
    table.append(
        replicated_df.withColumn("total_amount", F.expr("(id + 1) / 100")).drop("id")
    )
    return table


@pytest.fixture
def matched_shares(spark, monkeypatch) -> list[int]:
    """Record each matching task's state row count, asserting that the caller's shuffle partition setting is unchanged."""
    partition_sizes, original_add = [], StoredDays.add

    def count_and_add(stored_days, new_df, *args):
        assert spark.conf.get(PARTITIONS) == "1"
        partition_sizes.extend(count_rows_per_partition(new_df))
        original_add(stored_days, new_df, *args)

    monkeypatch.setattr(StoredDays, "add", count_and_add)
    return partition_sizes


def test_batch_splits_large_file_across_partitions(spark, warehouse, tmp_path):
    digests_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "sha2(string(id), 512) AS digest"
    )
    digests_df.write.option("parquet.block.size", 2**20).parquet(
        str(tmp_path / "large"), compression="none"
    )
    partition_sizes = []
    original_split_size = spark.conf.get(SPLIT_SIZE)

    stream_df = read_file_stream(
        Table(spark, str(tmp_path / "large"), digests_df.schema)
    )
    await_all_termination(
        start_foreach_batch(
            stream_df,
            lambda batch_df, _: partition_sizes.extend(
                count_rows_per_partition(batch_df)
            ),
            warehouse,
            "digests",
            None,
        )
    )

    assert sum(partition_sizes) == 400_000 and max(partition_sizes) <= 150_000
    assert (
        stream_df.sparkSession is spark
        and spark.conf.get(SPLIT_SIZE) == original_split_size
    )


def test_deduplication_splits_large_batch_across_tasks(
    warehouse, distinct_trips, matched_shares
):
    await_all_termination(
        matching.start_deduplication(warehouse, read_file_stream(distinct_trips))
    )
    assert sum(matched_shares) == TRIP_COUNT and max(matched_shares) <= 800_000


def test_refund_matching_splits_large_batch_across_tasks(
    warehouse, distinct_trips, matched_shares
):
    await_all_termination(
        matching.start_refund_alerts(warehouse, read_file_stream(distinct_trips))
    )
    assert sum(matched_shares) == TRIP_COUNT and max(matched_shares) <= 800_000
