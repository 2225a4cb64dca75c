"""Tasks that sort rows for a write receive a bounded number of rows, regardless of core count."""

from __future__ import annotations

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from cabyield import session
from cabyield.operators import spreading
from tests.comparing import rows

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def full_splits(spark):
    """Force maximum-size input splits to simulate a large dataset on few cores."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_repartition_by_day_bounds_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(spreading, "core_count", lambda _: 1)
    trips = spark.range(3_000_000).selectExpr(
        "id AS at", "date_add(DATE '2023-01-01', int(id % 30)) AS pickup_date"
    )

    repartitioned = spreading.repartition_by_day(
        trips, spreading.rows_per_day(trips), "at"
    )

    rows_per_partition = [
        count
        for _, count in rows(repartitioned.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 3_000_000 and max(rows_per_partition) <= 600_000


@pytest.mark.usefixtures("full_splits")
@pytest.mark.parametrize("write", ["append", "overwrite", "overwrite_partitions"])
def test_clustered_write_splits_large_file_across_tasks(
    spark, warehouse, tmp_path, write
):
    source_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "sha2(string(id), 512) AS digest", "'a' AS part"
    )
    source_df.write.option("parquet.block.size", 2**20).parquet(
        str(tmp_path / "large"), compression="none"
    )
    table = warehouse.table("digests", source_df.schema, "part", cluster_by=("digest",))

    getattr(table, write)(spark.read.parquet(str(tmp_path / "large")))

    rows_per_file = [
        count for _, count in rows(table.read().groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_file) == 400_000 and max(rows_per_file) <= 150_000


@pytest.mark.parametrize(
    ("configured", "used"), [("1m", 2**20), ("4096", 4096), ("1GB", 2**24)]
)
def test_small_splits_never_increases_split_size(spark, configured, used):
    with session.changed_settings(spark, {SPLIT_SIZE_KEY: configured}):
        with session.small_splits(spark):
            assert int(spark.conf.get(SPLIT_SIZE_KEY)) == used
        assert spark.conf.get(SPLIT_SIZE_KEY) == configured


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    original_split_size = spark.conf.get(SPLIT_SIZE_KEY)
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(session.changed_settings(spark, {SPLIT_SIZE_KEY: "1m"}))
        first.close()
        assert spark.conf.get(SPLIT_SIZE_KEY) == "1m"
    assert spark.conf.get(SPLIT_SIZE_KEY) == original_split_size
