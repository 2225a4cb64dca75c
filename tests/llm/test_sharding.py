"""Test that the shard lookup table is balanced and stable, and that each document is written exactly once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_digest

from cabyield.llm import queries
from cabyield.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    repartition_by_shard,
    build_lookup_table,
    write_shards,
)
from tests.comparing import rows
from tests.llm.corpus import stored


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 1009), (64, TABLE_SIZE)]
)
def test_slots_are_evenly_distributed_across_shards(shards, size):
    slot_counts = Counter(build_lookup_table(shards, size))
    assert (
        sorted(slot_counts) == list(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("changed", [set(range(20)) - {7}, set(range(21))])
def test_adding_or_removing_shard_reassigns_few_slots_between_other_shards(changed):
    reassignments = [
        (old, new)
        for old, new in zip(build_lookup_table(20), build_lookup_table(changed))
        if old != new
    ]
    assert (
        sum(old in changed and new < 20 for old, new in reassignments)
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(("shards", "size"), [(0, 7), (8, 7), (2, 9)])
def test_invalid_shard_count_or_table_size_raises(shards, size):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(shards, size)


def test_document_shards_query_returns_each_document_in_its_assigned_shard(
    spark, small_extract
):
    lookup = build_lookup_table()

    def get_shard(doc_id):
        return lookup[
            int.from_bytes(
                xxh64_digest(doc_id.to_bytes(8, "little"), 42), "big", signed=True
            )
            % TABLE_SIZE
        ]

    expected = [
        (*row.values(), get_shard(row["doc_id"])) for row in stored(small_extract)
    ]
    assert rows(queries.document_shards(spark, small_extract)) == expected


def test_existing_shards_are_not_overwritten(spark, tmp_path):
    assigned_df = assign_shards(spark.range(20).toDF("doc_id"), 3, table_size=101)
    shards = write_shards(assigned_df, str(tmp_path / "shards"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assigned_df.filter("doc_id < 5"), shards.path)
    assert rows(shards.read()) == rows(assigned_df)


def test_assignment_avoids_shuffle_and_repartitioning_preserves_order(spark):
    assigned_df = assign_shards(
        spark.range(500, 0, -1, 4).toDF("doc_id"), 3, table_size=101
    )
    assert (
        "Exchange hashpartitioning"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )

    repartitioned_rows = repartition_by_shard(assigned_df).collect()
    for shard in range(3):
        ids = [row.doc_id for row in repartitioned_rows if row.shard == shard]
        assert len(ids) > 120 and ids == sorted(ids, reverse=True)
