"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates become a single node. The 64 bits are split into
blocks; fingerprints within Hamming distance ``max_distance`` differ in at most that many blocks, so they
share a bucket for some combination of blocks. Each bucket is indexed as BK-trees of bounded size and
queried only with its own members. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cabyield.llm.arrays import list_bounds
from cabyield.llm.bk_trees import BKForest
from cabyield.llm.buckets import split_skewed_buckets
from cabyield.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from cabyield.llm.frames import (
    pack,
    checkpoint_and_release_shuffles,
    spread,
    unpack_rows,
    text_or_empty,
)
from cabyield.operators.joins import broadcast_if_few_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 512
MAX_BROADCAST_NODES = 250_000

_SEED = 42
_MEAN_BUCKET_SIZE = 64
_SHINGLE_BATCH_SIZE = 2**16
_TREE_SCHEMA = "bucket long, part long, keys array<long>, nodes array<long>, parents array<int>, edges array<byte>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    The component id is the smallest id reachable through fingerprints within Hamming distance ``max_distance``.
    Null and blank texts have fingerprint 0 and are matched normally. Each id is assumed to identify one text,
    so duplicate rows get the same result. Rows with a null id add no edges and get a null component id.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint_and_release_shuffles(
        spread(docs).select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    has_id = F.col("doc_id").isNotNull()
    nodes = checkpoint_and_release_shuffles(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, shard_size)
    )
    labelled = fingerprints.join(
        nodes.join(components, "node", "left"), "fingerprint", "left"
    )
    component_id = F.when(has_id, F.coalesce("component_id", "node"))
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id. Rows with a null id are kept."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.expr("any(doc_id = component_id) AS leads")
    )
    duplicate_ids = broadcast_if_few_rows(id_stats.filter("rows > 1 OR NOT leads"))
    packed_docs = pack(docs, doc_id=F.col("doc_id"))
    deduplicated = packed_docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("leads")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            packed_docs.join(
                repeated_canonical_ids, "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return unpack_rows(deduplicated)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in over half its word shingles' XXH64 hashes.

    Lowercases A-Z and splits words on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return enough edges to connect each ``node`` to all whose distinct ``fingerprint`` is within ``max_distance``.

    The trees are broadcast if they hold at most ``MAX_BROADCAST_NODES`` nodes in total. Otherwise, a
    shuffle join sends each tree only to the tasks that search it.
    """
    num_nodes = nodes.count()
    masks = build_block_masks(num_nodes, max_distance)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    members = split_skewed_buckets(
        nodes.withColumn("bucket", F.explode(F.array(*bucket_keys))), shard_size
    )
    shards = members.groupBy("bucket", "part", "parts").agg(
        F.expr("collect_list((fingerprint, node)) AS members")
    )
    shards = shards.filter("parts > 1 OR size(members) > 1")
    shards = shards.selectExpr(
        "bucket", "part", "members.fingerprint AS keys", "members.node AS nodes"
    )
    trees = checkpoint_and_release_shuffles(
        shards.mapInArrow(_build_trees, _TREE_SCHEMA)
    )
    probes = trees.selectExpr(
        "bucket",
        "explode(sequence(0, part)) AS part",
        "keys AS probes",
        "nodes AS probers",
    )
    if num_nodes * len(masks) <= MAX_BROADCAST_NODES:
        probes = probes.repartition("bucket", "part")
        trees = F.broadcast(trees)
    edges = probes.join(trees, ["bucket", "part"]).mapInArrow(
        partial(_search_trees, radius=max_distance), EDGE_SCHEMA
    )
    # A retried task may emit different spanning edges, so a shuffle must not mix output from different attempts.
    return checkpoint_and_release_shuffles(edges)


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more and wider masks, which keeps buckets small without changing the matches.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(f"max_distance must be between 0 and 8, not {max_distance}")
    num_blocks = max_distance + 1
    while num_fingerprints > _MEAN_BUCKET_SIZE * 2 ** (
        64 * (num_blocks - max_distance) // num_blocks
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(shingle_size)
            )
        )
        hashes = b"".join(
            [xxh64_digest(shingle, _SEED) for shingle in map(b" ".join, shingles)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, sizes = list_bounds(batch["keys"])
        roots = np.repeat(starts, sizes)
        forest = BKForest.grow(batch["keys"].flatten().to_numpy(), roots)
        offsets = np.append(starts, len(roots))
        parents = pa.ListArray.from_arrays(
            offsets, (forest.parents - roots).astype(np.int32)
        )
        edges = pa.ListArray.from_arrays(offsets, forest.edges)
        yield batch.append_column("parents", parents).append_column("edges", edges)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    return build_spanning_edges(
        endpoints for batch in batches for endpoints in _find_matches(batch, radius)
    )


def _find_matches(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, nodes, parents, edges, probe_keys, probe_nodes = (
        batch[name].flatten().to_numpy()
        for name in ("keys", "nodes", "parents", "edges", "probes", "probers")
    )
    roots, sizes = list_bounds(batch["keys"])
    _, probe_counts = list_bounds(batch["probes"])
    forest = BKForest(keys, parents + np.repeat(roots, sizes), edges)
    for probe_indices, match_indices in forest.search(
        probe_keys, np.repeat(roots, probe_counts), radius
    ):
        yield probe_nodes[probe_indices], nodes[match_indices]
