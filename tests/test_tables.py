"""Test table storage, write partitioning and the shared scratch directory."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabyield import session
from cabyield.functions.fingerprints import fingerprints
from cabyield.functions.months import InvalidMonthError
from cabyield.operators import spreading
from cabyield.operators.cleaning import with_pickup_date
from cabyield.plans import building, loading
from cabyield.sources import storage
from cabyield.sources.schemas import BIGINT, STRING, columns
from cabyield.sources.tables import PathConflictError, MissingTableError, values
from tests.builders import make_edge_case_rows, raw_rows, trip, zone_rows
from tests.comparing import assert_same_rows, rows
from tests.storage import list_data_files, fail_first_task_attempt

NUMBER_SCHEMA = columns(number=BIGINT, part=STRING)


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    table = warehouse.table("numbers", NUMBER_SCHEMA, "part")
    assert not table.exists() and not table.is_committed()
    assert table.read().columns == NUMBER_SCHEMA.names and not rows(table.read())


def test_overwrite_clears_covered_partitions_without_new_rows(spark, warehouse):
    table = warehouse.table("numbers", NUMBER_SCHEMA, "part")
    table.overwrite(values(spark, [(1, "a"), (2, "b"), (3, "c")], NUMBER_SCHEMA))

    table.overwrite_partitions(
        values(spark, [(4, "a"), (5, "d")], NUMBER_SCHEMA),
        covering=[("a",), ("b",), ("e",)],
    )

    assert rows(table.read()) == [(3, "c"), (4, "a"), (5, "d")]
    assert table.is_committed()


@pytest.mark.parametrize("partition", [("a/../..",), ("*",), ("",), ("a", "b")])
def test_overwrite_rejects_invalid_partition_spec(warehouse, partition):
    table = warehouse.table("numbers", NUMBER_SCHEMA, "part")
    with pytest.raises(ValueError, match="partition"):
        table.overwrite(table.empty(), partition)


@pytest.mark.parametrize("name", ["zones/notes.txt", "zones/.hidden", "zones"])
def test_unmanaged_files_are_never_overwritten(spark, warehouse, name):
    unmanaged_file = Path(warehouse.path(name))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not a table")

    for write in (
        warehouse.zones.truncate,
        lambda: warehouse.zones.overwrite(zone_rows(spark)),
    ):
        with pytest.raises(PathConflictError):
            write()
    warehouse.store("beside_it", zone_rows(spark))

    assert unmanaged_file.read_text() == "not a table" and not list_data_files(
        warehouse.zones.path
    )


def test_writes_to_existing_empty_directory(spark, warehouse):
    Path(warehouse.zones.path).mkdir(parents=True)
    assert_same_rows(warehouse.store("zones", zone_rows(spark)), zone_rows(spark))


def test_failed_write_leaves_zones_and_mart_unchanged(spark, warehouse):
    zone_expr = "if(id = 7500, raise_error('this row fails on purpose'), 'new') AS zone"
    failing_df = spark.range(0, 8000, 1, 8).selectExpr(
        "id AS locationid", "'new' AS borough", zone_expr, "'' AS service_zone"
    )
    writers = (
        warehouse.zones.overwrite,
        lambda df: warehouse.store_mart("airport_runs", df),
    )
    with pytest.raises(PySparkException, match="on purpose"):
        warehouse.zones.overwrite(failing_df)
    with pytest.raises(MissingTableError):
        warehouse.zones.require()

    for write, read in zip(
        writers, (warehouse.zones.read, lambda: warehouse.mart("airport_runs"))
    ):
        write(zone_rows(spark))
        with pytest.raises(PySparkException, match="on purpose"):
            write(failing_df)
        assert_same_rows(read(), zone_rows(spark))
        write(zone_rows(spark).limit(0))
        assert not rows(read())


def test_malformed_source_month_leaves_existing_files_unchanged(spark, warehouse):
    loading.replace_files(warehouse, raw_rows(spark, [trip()]))
    files_before = list_data_files(warehouse.root)
    with pytest.raises(InvalidMonthError):
        loading.replace_files(warehouse, raw_rows(spark, [trip(source_month="*")]))
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("pickup", ["'2023-01-10 08:00'", "NULL"])
def test_repartition_splits_day_skewed_by_duplicates_but_not_small_days(
    spark, monkeypatch, pickup
):
    monkeypatch.setattr(spreading, "MAX_ROWS_PER_TASK", 100_000)
    small_days_df = raw_rows(
        spark,
        [trip(datetime(2023, 2, 1) + timedelta(hours=hour)) for hour in range(240)],
    )
    duplicates_df = spark.range(0, 600_000, 1, 60).selectExpr(
        f"CAST({pickup} AS TIMESTAMP_NTZ)"
    )
    raw_df = with_pickup_date(
        small_days_df.select("tpep_pickup_datetime").union(duplicates_df)
    )

    repartitioned_df = spreading.repartition_by_day(
        raw_df, spreading.rows_per_day(raw_df), "tpep_pickup_datetime"
    )

    assignments_df = repartitioned_df.selectExpr(
        "spark_partition_id() AS task", "pickup_date"
    )
    task_day_counts = rows(assignments_df.groupBy("task", "pickup_date").count())
    assert sum(count for _, _, count in task_day_counts) == 600_240
    assert max(count for _, _, count in task_day_counts) <= 200_000
    assert {
        Counter(day for _, day, _ in task_day_counts)[date(2023, 2, day)]
        for day in range(1, 11)
    } == {1}


def test_repartition_preserves_rows_when_size_estimates_are_wrong(spark):
    raw_df = with_pickup_date(raw_rows(spark, make_edge_case_rows("2023-01", 200)))
    for row_counts in ({}, {date(2023, 1, 10): 10**8, date(1999, 1, 1): 5}):
        assert_same_rows(
            spreading.repartition_by_day(raw_df, row_counts, "tpep_pickup_datetime"),
            raw_df,
        )


def test_append_ignores_staged_files_from_killed_write(spark, warehouse):
    table = warehouse.table("numbers", columns(id=BIGINT))
    table.append(spark.range(1))
    spark.range(5, 9).write.parquet(
        f"{table.path}/_temporary/0/task_202301100800_0001_m_000000"
    )

    table.append(spark.range(1, 2))

    assert rows(table.read()) == [(0,), (1,)]


def test_partitions_are_listed_concurrently(warehouse, monkeypatch):
    partitions = [(f"2023-01-{day:02}",) for day in range(1, 9)]
    barrier = Barrier(len(partitions), timeout=30)
    original_glob = storage.glob

    def glob_after_barrier(spark, pattern):
        if "pickup_date=" in pattern:
            barrier.wait()
        return original_glob(spark, pattern)

    monkeypatch.setattr(storage, "glob", glob_after_barrier)
    warehouse.clean_trips.overwrite_partitions(
        warehouse.clean_trips.empty(), covering=partitions
    )
    assert warehouse.clean_trips.read_partitions(partitions).isEmpty()


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    raw_df = raw_rows(spark, make_edge_case_rows("2023-01", 200)).coalesce(2)
    building.replace_clean(warehouse, raw_df)
    expected_df = session.checkpoint(warehouse.clean_trips.read())

    building.replace_clean(warehouse, fail_first_task_attempt(raw_df))
    assert_same_rows(warehouse.clean_trips.read(), expected_df)
    warehouse.clean_trips.overwrite_partitions(fail_first_task_attempt(expected_df))
    assert_same_rows(warehouse.clean_trips.read(), expected_df)


def test_split_day_preserves_rows_when_shuffle_output_is_lost(spark):
    numbered_df = (
        spark.range(3000)
        .repartition(4, "id")
        .selectExpr("id", "TIMESTAMP_NTZ '2023-01-10 08:00' AS at")
    )
    single_day_df = numbered_df.withColumn("pickup_date", F.lit(date(2023, 1, 10)))
    repartitioned_df = spreading.repartition_by_day(
        single_day_df, {date(2023, 1, 10): 10**8}, "at"
    ).selectExpr("id", "spark_partition_id()")
    spark_env = spark.sparkContext._jsc.sc().env()

    seen_ids, seen_partitions = [], set()
    for row_id, partition_id in repartitioned_df.toLocalIterator():
        if partition_id not in seen_partitions:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        seen_ids.append(row_id)
        seen_partitions.add(partition_id)

    assert len(seen_partitions) > 1 and sorted(seen_ids) == list(range(3000))


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    datasets = {
        "plain": [(1, None), (2, 2), (2, 2)],
        "reordered": [(2, 2), (1, None), (2, 2)],
        "other pair": [(1, None), (3, 3), (3, 3)],
        "moved null": [(None, 1), (2, 2), (2, 2)],
    }
    schema = columns(a=BIGINT, b=BIGINT)
    fingerprint_by_name = {
        name: fingerprints(values(spark, records, schema)).first()
        for name, records in datasets.items()
    }
    assert (
        fingerprint_by_name["plain"] == fingerprint_by_name["reordered"]
        and len(set(fingerprint_by_name.values())) == 3
    )


def test_fingerprint_is_unchanged_by_new_all_null_column(spark):
    original_df = spark.range(9)
    widened_df = original_df.selectExpr("double(NULL) AS `odd ``name`", "id")
    assert fingerprints(widened_df).first() == fingerprints(original_df).first()


def test_rejects_table_name_with_glob_characters(warehouse):
    with pytest.raises(ValueError, match="pattern"):
        warehouse.table("numbers[1]", NUMBER_SCHEMA)


def test_scratch_directories_are_unique_and_under_shared_directory(spark):
    first_dir, second_dir = (session.scratch_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_shared_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
