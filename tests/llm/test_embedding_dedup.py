"""Test random-hyperplane LSH deduplication against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cabyield.llm import queries
from cabyield.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.comparing import rows
from tests.llm.corpus import find_connected_components, stored, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def deduplicate_brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_query_matches_brute_force_reference(spark, city_extract):
    vectors = np.array([row["embedding"] for row in stored(city_extract, "embeddings")])
    assert rows(
        queries.embedding_groups(spark, city_extract)
    ) == deduplicate_brute_force(vectors)


def test_small_blocks_give_exact_counts_for_dense_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(120, 16))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:5], [cluster[0]] * 50, chain, rng.normal(size=(100, 16))]
        )
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)

    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, block_size=16
    )

    assert rows(result_df) == deduplicate_brute_force(vectors)


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9501] * 1500 + [0.9499] * 500:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors += [
            base.tolist(),
            (3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)).tolist(),
        ]

    neighbour_counts = [
        row[1]
        for row in rows(
            find_near_duplicate_vectors(
                table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
            )
        )
    ]

    assert (
        np.mean(neighbour_counts[:3000]) >= 0.98
        and max(neighbour_counts) == 1
        and not any(neighbour_counts[3000:])
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid_records = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, -2.0]),
        (23, [-1.0, -2.0]),
    ]
    embeddings_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_records, (None, [1.0, 0.0])],
        EMBEDDING_SCHEMA,
    )

    assert rows(
        find_near_duplicate_vectors(
            embeddings_df.selectExpr("*", "'x' AS vector", "'x' AS node", "'x' AS kept")
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows(find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)))


@pytest.mark.parametrize("vectors", [0, 10**5, 10**11])
def test_meets_target_recall_at_any_dataset_size(vectors):
    hyperplanes = Hyperplanes.for_recall(vectors, 0.95, 0.995)
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** hyperplanes.bits
    ) ** hyperplanes.tables <= 0.005
