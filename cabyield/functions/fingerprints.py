"""Hashes and checksums for comparing rows and datasets without shuffling every column.

Null equals null and NaN equals NaN. Null columns do not affect a hash, so hashes stay stable when
columns are added to a schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.names import quoted


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns."""
    # Spark's hash skips nulls, so also hash which columns are non-null to distinguish (x, null) from (null, x).
    non_null_signature = " + ".join(
        f"IF({quoted(name)} IS NULL, 0, {crc32(name.encode())}L)" for name in columns
    )
    return F.expr(
        f"xxhash64({seed}, {', '.join(map(quoted, columns))}, {non_null_signature})"
    )


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two hashes to use as a grouping key. At 128 bits, collision risk is negligible for trillions of rows."""
    return [row_hash(columns, seed).alias(f"identity_{seed}") for seed in range(2)]


def fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and two order-independent checksums for each group.

    ``parity`` is the XOR of the full 64-bit row hashes, so pairs of duplicate rows cancel out.
    ``weight`` includes every duplicate, summing truncated hashes so trillions of rows do not overflow.
    """
    hashed_df = df.select(*keys, row_hash(df.columns).alias("hash"))
    return hashed_df.groupBy(*keys).agg(*_checksums(F.col("hash")))


def fingerprint_where(condition: Column, columns: Sequence[str]) -> Column:
    """Aggregate ``columns`` of the rows matching ``condition`` into a struct of :func:`fingerprints` values."""
    return F.struct(*_checksums(F.when(condition, row_hash(columns))))


def _checksums(hashes: Column) -> list[Column]:
    return [
        F.count(hashes).alias("row_count"),
        F.bit_xor(hashes).alias("parity"),
        F.sum(F.shiftright(hashes, 44)).alias("weight"),
    ]
