"""Vectorized BK-trees over 64-bit keys under Hamming distance, stored in flat arrays.

A node has at most one child per distance. By the triangle inequality, if a query is at distance ``d``
from a node, only subtrees on edges ``d - radius .. d + radius`` can contain keys within ``radius`` of the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cabyield.llm.arrays import concat_ranges

_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 2**16


@dataclass(frozen=True)
class BKForest:
    """BK-trees where node ``i`` stores ``keys[i]`` at distance ``edges[i]`` from ``parents[i]``. A root is its own parent."""

    keys: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, roots: np.ndarray) -> BKForest:
        """Build the forest level by level, inserting ``keys[i]`` under ``roots[i]``. Keys must be unique per tree."""
        parents = roots.copy()
        edges = np.zeros(len(keys), np.int8)
        pending = np.flatnonzero(parents != np.arange(len(keys)))
        while len(pending):
            edges[pending] = _hamming_distance(keys[pending], keys[parents[pending]])
            slots = parents[pending] * _NUM_DISTANCES + edges[pending]
            _, first_idx, slot_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            slot_nodes = pending[first_idx][slot_idx]
            has_collision = slot_nodes != pending
            pending = pending[has_collision]
            parents[pending] = slot_nodes[has_collision]
        return cls(keys, parents, edges)

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and node indices for matches within ``radius``, searching tree ``roots[i]`` for ``queries[i]``."""
        slots = self.parents * _NUM_DISTANCES + self.edges
        children = np.argsort(slots)
        slots = slots[children]
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _VISITS_AT_ONCE:
                stack += zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2))
                continue
            distance = _hamming_distance(queries[query_idx], self.keys[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            starts = np.searchsorted(
                slots, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 1)
            )
            ends = np.searchsorted(
                slots,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            if (child_counts := ends - starts).any():
                stack.append(
                    (
                        np.repeat(query_idx, child_counts),
                        children[concat_ranges(starts, child_counts)],
                    )
                )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
