"""Test distributed connected components against a set-union reference implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from cabyield.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from cabyield.session import changed_settings
from tests.comparing import rows
from tests.llm.corpus import MULTI_TASK_CONF, find_connected_components, table


def test_resolves_long_chain_star_self_loop_and_duplicate_edges_across_tasks(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
        (2001, 2000),
        (2000, 2001),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    with changed_settings(spark, MULTI_TASK_CONF):
        actual = rows(connected_components(table(spark, edges, EDGE_SCHEMA)))

    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_roots_match_reference_on_random_graphs():
    for seed in range(30):
        left, right = np.random.default_rng(seed).integers(60, size=(2, 2 * seed))
        assert dict(
            enumerate(find_local_roots(60, left, right))
        ) == find_connected_components(range(60), zip(left, right))
