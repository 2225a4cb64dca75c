"""Embedding deduplication using random-hyperplane LSH, exact cosine similarity and connected components.

Two vectors at an angle ``a`` lie on the same side of a random hyperplane with probability
``1 - a / pi``. Each hash table buckets vectors by their sign bits for several hyperplanes, and enough
tables are used to reach the target recall at the threshold. Identical vectors are merged first.

Candidates are generated from 32-byte *sketches*, the sign bits for 248 additional hyperplanes. A full
vector is shuffled only to buckets that contain a similar sketch. Skewed buckets are split into blocks and
compared in separate tasks, which return link counts and spanning trees rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.fingerprints import row_hashes
from cabyield.llm.buckets import split_skewed_buckets
from cabyield.llm.components import connected_components, find_local_roots
from cabyield.llm.frames import checkpoint_and_release_shuffles
from cabyield.operators.joins import broadcast_if_within_limit

MIN_COSINE = 0.95
RECALL = 0.995
BLOCK_SIZE = 512
# Limits how many hash tables have shuffle files on disk at once.
TABLES_PER_PASS = 4

_MEAN_BUCKET_SIZE = 128
_MIN_BITS, _MAX_BITS = 4, 31
_SKETCH_WORDS = 8
# Fraction of the false-negative budget (1 - recall) allocated to sketch filtering; the hash tables get the rest.
_SKETCH_MISS_RATE = 0.02


@dataclass(frozen=True)
class Hyperplanes:
    """``tables`` independent sets of ``bits`` random hyperplanes each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> Hyperplanes:
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` at the threshold."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
        bits = min(
            max((num_vectors // _MEAN_BUCKET_SIZE).bit_length(), _MIN_BITS), _MAX_BITS
        )
        bucket_collision_prob = _collision_probability(min_cosine) ** bits
        miss_rate = (1 - recall) * (1 - _SKETCH_MISS_RATE)
        return cls(
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-bucket_collision_prob)),
            seed,
        )

    def most_between(self, min_cosine: float, miss_rate: float) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
        collision_prob = _collision_probability(min_cosine)
        binomial_pmf = reduce(
            np.convolve,
            [(collision_prob, 1 - collision_prob)] * (self.bits * self.tables),
        )
        return int(np.searchsorted(np.cumsum(binomial_pmf), 1 - miss_rate))

    def signatures(self, vector: Column) -> Column:
        """Return one signature per table: the vector's hyperplane sign bits packed into an integer."""

        @F.arrow_udf("array<int>")
        def compute_signatures(vectors: pa.Array) -> pa.Array:
            dimensions = vectors.value_lengths().to_numpy()
            sign_bits = np.zeros((len(vectors), self.tables), np.int32)
            for dimension in np.unique(dimensions):
                row_mask = dimensions == dimension
                matrix = _to_scaled_matrix(vectors.filter(row_mask))
                rng = np.random.default_rng([self.seed, dimension])
                for table in range(self.tables):
                    is_positive = (
                        matrix @ rng.standard_normal((dimension, self.bits)) > 0
                    )
                    sign_bits[row_mask, table] = is_positive @ (
                        1 << np.arange(self.bits)
                    )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * self.tables, sign_bits.ravel()
            )

        return compute_signatures(vector)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Pairs below ``min_cosine`` are never linked, and a pair at or above it is found with probability at least
    ``recall``. Each component is identified by its smallest id, which is the one kept. Vectors that are null,
    empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of different
    dimensions. Duplicate rows are linked to each other. A row with a null id has no links and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    valid_vector = F.when(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding")),
        F.col("embedding"),
    )
    rows = embeddings.select("vec_id", valid_vector.alias("vector")).withColumn(
        "digest", F.struct(*row_hashes(["vector"]))
    )
    by_vector = rows.filter("vector IS NOT NULL").groupBy("digest", "vector")
    nodes = by_vector.agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
    )
    lsh_planes = Hyperplanes.for_recall(embeddings.count(), min_cosine, recall, seed)
    sketch_planes = Hyperplanes(_MAX_BITS, _SKETCH_WORDS, seed + 1)
    hash_columns = {
        "signatures": lsh_planes.signatures(F.col("vector")),
        "sketch": sketch_planes.signatures(F.col("vector")),
    }
    vectors = checkpoint_and_release_shuffles(
        nodes.withColumns({**hash_columns, "dimension": F.size("vector")})
    )
    nodes = checkpoint_and_release_shuffles(vectors.drop("vector"))

    max_distance = sketch_planes.most_between(
        min_cosine, (1 - recall) * _SKETCH_MISS_RATE
    )
    candidates = _find_candidates(nodes, lsh_planes.tables, max_distance, block_size)
    edges = _build_verified_edges(
        vectors, candidates, lsh_planes.tables, min_cosine, block_size
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.filter("node != target"))
    labelled_nodes = nodes.join(
        degrees.join(components, "node", "left"), "node", "left"
    )

    component_id = F.coalesce("component_id", "node", "vec_id")
    return rows.join(labelled_nodes, "digest", "left").select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)


def _find_candidates(
    nodes: DataFrame, num_tables: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each ``node`` that shares a bucket with a similar sketch, and the ``tables`` in which it does."""
    entries = nodes.select(
        "node", "sketch", "dimension", F.posexplode("signatures").alias("table", "cell")
    )
    matches = _compare_within_buckets(
        entries,
        num_tables,
        block_size,
        lambda block: _filter_by_sketch_distance(block, max_distance),
        "node long, table int",
    )
    return checkpoint_and_release_shuffles(
        matches.groupBy("node").agg(F.collect_set("table").alias("tables"))
    )


def _build_verified_edges(
    vectors: DataFrame,
    candidates: DataFrame,
    num_tables: int,
    min_cosine: float,
    block_size: int,
) -> DataFrame:
    """Return a row per linked node and block, with its count of new ``links`` and its local root as ``target``."""
    num_candidates = candidates.count()
    candidate_vectors = vectors.join(
        broadcast_if_within_limit(candidates.select("node"), num_candidates),
        "node",
        "left_semi",
    )
    entries = checkpoint_and_release_shuffles(
        candidate_vectors.join(candidates, "node")
    ).withColumn("table", F.explode("tables"))
    # Few candidates remain per bucket, so combine several buckets into one cell to amortize UDF call overhead.
    cell = F.expr(
        f"pmod(hash(signatures[`table`]), {num_candidates // _MEAN_BUCKET_SIZE + 1}) AS cell"
    )
    signature_prefix = F.expr("slice(signatures, 1, `table` + 1) AS signatures")
    entries = entries.select(
        "node", "copies", "vector", "dimension", "table", cell, signature_prefix
    )
    schema = "node long, target long, links long"
    return _compare_within_buckets(
        entries,
        num_tables,
        block_size,
        lambda block: _verify_cosine_pairs(block, min_cosine),
        schema,
    )


def _compare_within_buckets(
    entries: DataFrame,
    num_tables: int,
    block_size: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split each (dimension, table, cell) bucket into parts and apply ``compare`` to every part and pair of parts."""
    bucket_key = F.expr(
        "shiftleft(bigint(dimension), 44) + shiftleft(bigint(`table`), 31) + cell"
    )
    pass_results = []
    for first_table in range(0, num_tables, TABLES_PER_PASS):
        pass_entries = entries.filter(
            F.col("table").between(first_table, first_table + TABLES_PER_PASS - 1)
        ).withColumn("bucket", bucket_key)
        replicated = split_skewed_buckets(pass_entries, block_size).withColumn(
            "other", F.expr("explode(sequence(0, parts - 1))")
        )
        replicated = replicated.withColumn(
            "meeting", F.expr("least(part, other) * parts + greatest(part, other)")
        )
        blocks = replicated.drop("dimension", "cell", "parts").groupBy(
            "bucket", "meeting"
        )
        pass_results.append(
            checkpoint_and_release_shuffles(blocks.applyInArrow(compare, schema))
        )
    return reduce(DataFrame.union, pass_results)


def _filter_by_sketch_distance(block: pa.Table, max_distance: int) -> pa.Table:
    """Return the entries whose sketch is within Hamming distance ``max_distance`` of another entry's."""
    left_rows, right_rows = _split_block_sides(block)
    words = _transpose_lists(block["sketch"])
    hamming_distances = sum(
        np.bitwise_count(word[left_rows, None] ^ word[right_rows]) for word in words
    )
    return block.select(["node", "table"]).take(
        np.union1d(
            *_extract_unique_pairs(
                left_rows, right_rows, hamming_distances <= max_distance
            )
        )
    )


def _verify_cosine_pairs(block: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a block's candidate pairs using exact cosine similarity."""
    nodes = block["node"].to_numpy()
    copies = block["copies"].to_numpy()
    vectors = _to_scaled_matrix(block["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    left_rows, right_rows = _split_block_sides(block)
    cosines = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
    )
    left, right = _extract_unique_pairs(left_rows, right_rows, cosines >= min_cosine)

    # Count a pair only in the first table where it collides. The last signature belongs to this block's table.
    signatures = _transpose_lists(block["signatures"])
    for table_offset, signature in enumerate(signatures[::-1]):
        keep_mask = (signature[left] == signature[right]) == (table_offset == 0)
        left, right = left[keep_mask], right[keep_mask]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    targets = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "target": targets, "links": link_counts}).filter(
        link_counts > 0
    )


def _split_block_sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the two parts compared in a block, which may be the same part."""
    part = block["part"].to_numpy()
    other_part = block["other"].to_numpy()
    return np.flatnonzero(part == part[0]), np.flatnonzero(part == other_part[0])


def _extract_unique_pairs(
    left_rows: np.ndarray, right_rows: np.ndarray, match_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair selected by ``match_mask``."""
    rows, columns = np.nonzero(
        np.triu(match_mask, 1) if np.array_equal(left_rows, right_rows) else match_mask
    )
    return left_rows[rows], right_rows[columns]


def _transpose_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Transpose equal-length lists into a matrix with one row per list position."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1).T


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled by powers of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
