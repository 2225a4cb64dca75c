"""Distributed connected components for graphs too large for a single machine.

Each iteration first contracts edges locally within each task. Every node then takes its smallest
neighbour as its parent, parent edges are shortcut to grandparents, and all other edges are rewired to their
endpoints' parents (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
Path lengths halve each iteration. Edges of high-degree nodes are combined map-side and split by Spark in skew joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.llm.arrays import portions
from cabyield.llm.frames import checkpoint_and_release_shuffles

EDGE_SCHEMA = "node long, target long"

_EDGE_BATCH_SIZE = 2**19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest node in its component.

    ``edges_df`` must have non-null ``node`` and ``target`` columns. Edges are undirected and may be duplicated.
    """
    while True:
        edges_df = checkpoint_and_release_shuffles(
            edges_df.select("node", "target")
            .distinct()
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        parents_df = checkpoint_and_release_shuffles(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("target", "beyond"), "target", "left"
        )
        is_parent_edge = F.col("target") == F.col("parent")
        edges_df = checkpoint_and_release_shuffles(
            joined_df.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("beyond", "target").alias("target"),
                (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
            )
        )
        if edges_df.filter("moved").isEmpty():
            return parents_df.withColumnRenamed("parent", "component_id")


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node ``0..num_nodes-1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def build_spanning_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges with star graphs that preserve connectivity, reducing cliques to trees."""
    for batch in portions(edges, lambda endpoints: len(endpoints[0]), _EDGE_BATCH_SIZE):
        nodes, endpoint_idx = np.unique(
            np.concatenate(batch, axis=1).ravel(), return_inverse=True
        )
        targets = nodes[find_local_roots(len(nodes), *np.split(endpoint_idx, 2))]
        is_non_root = nodes != targets
        yield pa.record_batch(
            {"node": nodes[is_non_root], "target": targets[is_non_root]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_spanning_edges(
        (batch["node"].to_numpy(), batch["target"].to_numpy()) for batch in batches
    )
