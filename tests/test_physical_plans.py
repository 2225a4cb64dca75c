"""The plans have the shape that they need at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame

from cabyield.analysis import queries as analysis
from cabyield.catalog import discover_queries
from cabyield.marts import queries as marts
from cabyield.operators import joins, timeline
from cabyield.operators.queries import enriched_trips
from cabyield.plans import building, loading, runs
from cabyield.session import changed_settings
from cabyield.sources.tables import Table
from tests.builders import raw_rows, trip, zone_rows
from tests.comparing import assert_same_table

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
READ_ONLY_QUERIES = discover_queries("audits") | discover_queries("analysis")


def plan(frame: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as text:
        frame.explain(mode)
    return text.getvalue()


@pytest.fixture
def written(monkeypatch):
    """The DataFrames that get written, by the name of their table."""
    frames, make_writer = {}, Table._writer

    def record(table, rows, partition_by):
        frames[table.path.rsplit("/", 1)[-1]] = rows
        return make_writer(table, rows, partition_by)

    monkeypatch.setattr(Table, "_writer", record)
    return frames


def test_validity_rules_reach_the_scan_and_unused_columns_are_not_read(
    spark, city_extract
):
    text = plan(marts.top_zone_hours(spark, city_extract), "formatted")
    pushed, read = (
        " ".join(re.findall(f"{label}: (.*)", text))
        for label in ("PushedFilters", "ReadSchema")
    )

    assert all(
        rule in pushed
        for rule in (
            "LessThan(trip_distance,200.0)",
            "In(payment_type",
            "(fare_amount,0.0)",
        )
    )
    assert not any(
        column in read
        for column in (
            "tip_amount",
            "dolocationid",
            "store_and_fwd_flag",
            "source_month",
        )
    )
    assert "TakeOrderedAndProject" in text


def test_enrichment_broadcasts_the_zones_only_while_they_are_small(
    spark, odd_extract, monkeypatch
):
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST):
        small = enriched_trips(spark, odd_extract)
        assert plan(small).count(
            "BuildRight"
        ) == 2 and "Exchange hashpartitioning" not in plan(small)

        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        large = enriched_trips(spark, odd_extract)
        assert "Broadcast" not in plan(large)
        assert_same_table(large.toArrow(), small.toArrow())


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_audit_or_analysis_pairs_all_rows_or_leaves_the_jvm(
    spark, odd_extract, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        plan(READ_ONLY_QUERIES[name](spark, odd_extract)),
    )


def test_duplicates_are_found_without_shuffling_whole_rows(spark, odd_extract):
    steps = plan(READ_ONLY_QUERIES["duplicate_trips"](spark, odd_extract)).splitlines()
    assert not any(
        "passenger_count" in step
        for step in steps
        if "Exchange" in step or "Aggregate" in step
    )


@pytest.mark.parametrize(
    "name",
    [
        "zone_queue_wait",
        "next_pickup_wait",
        "wait_adjusted_earnings",
        "cab_shift_earnings",
        "next_hour_earnings",
    ],
)
def test_analyses_of_waiting_scan_the_trips_once(spark, odd_extract, name):
    result = getattr(analysis, name)(spark, odd_extract)
    result.collect()
    assert plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("name", ["next_pickup_wait", "wait_adjusted_earnings"])
def test_waits_are_merged_in_tasks_whose_number_follows_the_input(
    spark, odd_extract, monkeypatch, name
):
    def tasks_for(size):
        monkeypatch.setattr(timeline, "estimated_bytes", lambda _: size)
        text = plan(getattr(analysis, name)(spark, odd_extract))
        assert not re.search("Aggregate|Sort", text.rpartition("Exchange")[2])
        return [
            int(count)
            for count in re.findall(r"hashpartitioning\(.*block.*, (\d+)\)", text)
        ]

    assert (tasks_for(2**31), tasks_for(6 * 2**31)) == ([512, 512], [3072, 3072])


def test_the_clean_table_is_built_from_the_raw_table_without_a_shuffle(
    spark, warehouse, written
):
    loading.replace_files(warehouse, raw_rows(spark, [trip()]))
    building.replace_clean(warehouse)
    assert "Exchange" not in plan(written["clean_trips"])


def test_a_scheduled_run_reads_no_trip_of_earlier_months(spark, warehouse, written):
    files = raw_rows(spark, [trip("2023-01-10"), trip("2023-02-10")])
    runs.bootstrap_warehouse(warehouse, files, zone_rows(spark))

    runs.run_scheduled(warehouse, files, date(2023, 4, 1))

    for table in ("clean_trips", "mart_totals"):
        assert {file.split("/")[-2] for file in written[table].inputFiles()} == {
            "pickup_date=2023-02-10"
        }
