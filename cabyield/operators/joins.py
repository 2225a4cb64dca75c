"""Join helpers that check a DataFrame's size before broadcasting it.

Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.session import checkpoint, estimated_bytes

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small_on_disk(df: DataFrame) -> DataFrame:
    """Mark a file-backed table for broadcast if its files are small. Does not trigger a Spark job."""
    return F.broadcast(df) if estimated_bytes(df) <= MAX_BROADCAST_BYTES else df


def broadcast_if_within_limit(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if a known upper bound on its row count is within the limit."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate and mark it for broadcast if its row count is within the limit.

    Otherwise, Spark learns the size only after it has started shuffling the other side of the join.
    """
    df = checkpoint(df)
    return broadcast_if_within_limit(df, df.count())


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
