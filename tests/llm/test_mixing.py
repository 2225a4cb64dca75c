"""Test that every prefix of a source mixture stays within one block of its target weights."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from cabyield.llm import mixing, pfair, queries
from cabyield.llm.mixing import (
    balanced_weights,
    mix_sources,
    pfair_period,
    whole_tickets,
)
from cabyield.operators import joins
from cabyield.session import changed_settings
from tests.comparing import rows
from tests.llm.corpus import MULTI_TASK_CONF, table
from tests.storage import fail_first_task_attempt


def make_source_documents(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark,
        ((*row, 10) for row in enumerate(sources)),
        "doc_id long, source string, n_chars long",
    )


def largest_deviation(order, weights):
    counts = Counter()
    max_deviation = 0
    total_weight = sum(map(Fraction, weights.values()))
    for prefix_length, source in enumerate(order, 1):
        counts[source] += 1
        target_counts = {
            name: Fraction(weight) * prefix_length / total_weight
            for name, weight in weights.items()
        }
        max_deviation = max(
            max_deviation,
            *(abs(counts[name] - target) for name, target in target_counts.items()),
        )
    return max_deviation


def test_random_tickets_are_scheduled_within_pfair_windows():
    for seed in range(60):
        rng = random.Random(seed)
        tickets = [1, *(rng.choice([0, 1, 2, 7, 40]) for _ in range(rng.randrange(8)))]
        period = list(pfair_period(tickets))
        assert all(entry.release <= entry.slot < entry.deadline for entry in period)
        assert (
            largest_deviation(
                [entry.stream for entry in period] * 2, dict(enumerate(tickets))
            )
            < 1
        )


def test_weights_reduce_to_smallest_integer_tickets():
    assert whole_tickets([0.5, 0.3, 0, 0.2]) == [5, 3, 0, 2]
    assert whole_tickets([1 / 3] * 3) == [1, 1, 1]
    assert whole_tickets([1, 1e-9]) == [10**9, 1]


def test_computes_block_counts_before_any_slot_without_replaying_schedule():
    for seed in range(100):
        rng = random.Random(seed)
        tickets = [
            1,
            *(
                rng.choice([0, 1, 2, 3, 7, rng.randrange(60)])
                for _ in range(rng.randrange(14))
            ),
        ]
        scheduled_counts = [0] * len(tickets)
        for entry in pfair_period(tickets):
            assert (
                pfair._scheduled_before(
                    tickets,
                    entry.slot,
                    pfair._last_slot_by_backlog_level(tickets, 0, entry.slot),
                )
                == scheduled_counts
            )
            scheduled_counts[entry.stream] += 1


def test_parallel_schedule_matches_sequential_schedule(spark, monkeypatch):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 17)
    tickets = [1, 400, 0, 3, 251, 2, 1, 97, 97, 13, 1]
    assert rows(pfair.pfair_schedule(spark, tickets, 860)) == sorted(
        list(pfair_period(tickets))[:860]
    )


def test_large_mixture_meets_source_quotas_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 1000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    source_sizes = {f"site{i}": 3 + i for i in range(170)}
    quotas = {source: min(size, 88) for source, size in source_sizes.items()}
    docs_df = make_source_documents(spark, source_sizes)

    with changed_settings(spark, MULTI_TASK_CONF):
        weights = balanced_weights(docs_df)
        positions, doc_ids, sources = zip(
            *rows(mix_sources(docs_df, weights), "position", "doc_id", "source")
        )

    assert weights == quotas == Counter(sources[: sum(quotas.values())])
    assert positions == tuple(range(len(set(doc_ids))))


def test_supports_weight_ratios_exceeding_64_bits(spark):
    weights = {"books": 1 / 7, "rare": 1e-30, "web": 2 / 3}
    mixed_df = mix_sources(
        make_source_documents(spark, {"books": 20, "rare": 5, "web": 200}), weights
    )
    positions, sources = zip(*rows(mixed_df, "position", "source"))
    assert positions == tuple(range(len(sources)))
    assert sources.count("books") == 20 and largest_deviation(sources, weights) < 1


def test_mixture_follows_weights_until_a_source_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_LANES", 16)
    docs_df = make_source_documents(
        spark, {"web": 900, "books": 61, "code": 40, "forum": 30, None: 30, "tiny": 1}
    )
    weights = {"web": 5, "books": 3, None: 2}

    mixed_df = mix_sources(
        docs_df, weights | {"code": 0, "tiny": 1, "absent": 4}, block_size=2
    )

    positions, doc_ids, sources = zip(
        *rows(mixed_df, "position", "doc_id", "nullif(source, 'forum')")
    )
    assert (
        positions == tuple(range(len(set(doc_ids)))) and sources[::2] == sources[1::2]
    )
    assert (
        Counter(sources)["books"] == 60 and largest_deviation(sources[::2], weights) < 1
    )


def test_small_source_is_upsampled_evenly_and_order_is_independent_of_partitioning(
    spark,
):
    docs_df = make_source_documents(spark, {"web": 100, "rare": 4, "unnamed": 9})
    mixtures = (
        mix_sources(
            docs_df.repartition(n), {"web": 1, "rare": 1}, epochs=5, max_blocks=20
        )
        for n in (1, 5)
    )
    first, second = (
        rows(mixed_df, "position", "doc_id", "source", "epoch") for mixed_df in mixtures
    )
    assert first == second
    assert Counter(row[2:] for row in first) == {
        ("web", 0): 10,
        ("rare", 0): 4,
        ("rare", 1): 4,
        ("rare", 2): 2,
    }


def test_salts_null_and_duplicate_ids_and_keeps_all_rows_after_task_retries(spark):
    doc_ids = [None] * 400 + [-1] * 400 + list(range(400))
    records = (
        (doc_id, ("web", "books")[serial % 2], serial)
        for serial, doc_id in enumerate(doc_ids)
    )
    docs_df = table(spark, records, "doc_id long, source string, serial long")

    salted_df = mixing._salt_skewed_sort_keys(
        mixing._assign_streams(docs_df, [None], seed=0), lane_size=128
    )
    assert max(Counter(rows(salted_df, "pmod(lot, 10)")).values()) < 200

    mixed_df = mix_sources(
        fail_first_task_attempt(docs_df.coalesce(2)), {"web": 1, "books": 1}
    )
    positions, sources, serials = zip(*rows(mixed_df, "position", "source", "serial"))
    assert (
        list(positions) == sorted(serials) == list(range(len(doc_ids)))
        and sources == ("books", "web") * 600
    )


def test_balanced_weights_cap_large_sources_and_preserve_small_ones(spark):
    docs_df = make_source_documents(
        spark, {"hot": 240, "usual": 48, "a": 4, "b": 4, None: 4}
    )
    assert balanced_weights(docs_df) == {
        "hot": 60,
        "usual": 48,
        "a": 4,
        "b": 4,
        None: 4,
    }


@pytest.mark.parametrize("rare", ["rare", None])
def test_single_document_source_is_sampled_alongside_large_sources(spark, rare):
    docs_df = make_source_documents(spark, {"books": 9000, "web": 9000, rare: 1})
    mixed_df = mix_sources(docs_df, balanced_weights(docs_df))
    assert rows(mixed_df.filter("doc_id = 18000"), "source", "weight") == [
        (rare, 1 / 12_003)
    ]


def test_keeps_per_source_weights_at_high_cardinality(spark):
    source_sizes = {f"site{i}": 1 for i in range(10_050)}
    docs_df = make_source_documents(spark, source_sizes)
    weights = balanced_weights(docs_df)
    assert weights == source_sizes and rows(
        mix_sources(docs_df, weights), "doc_id"
    ) == rows(docs_df, "doc_id")


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_source_documents(spark, {}), {"web": weight})


def test_query_mixture_matches_reported_weights(spark, small_extract):
    mixed_rows = rows(
        queries.source_mixture(spark, small_extract), "position", "source", "weight"
    )
    weights = {source: weight for _, source, weight in mixed_rows}
    assert (
        len(set(weights.values())) > 1
        and largest_deviation([source for _, source, _ in mixed_rows], weights) < 1
    )
