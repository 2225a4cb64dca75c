"""Document sharding with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take their next
free slot in round-robin order (Eisenbud et al., 2016). Slot counts therefore differ by at most one, and
adding or removing a shard moves few documents between the other shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabyield.llm.frames import pack, unpack_rows
from cabyield.operators.joins import MAX_BROADCAST_ROWS
from cabyield.sources.tables import Table

SHARDS = 64
TABLE_SIZE = 65_537


def build_lookup_table(
    shards: int | Iterable[int] = SHARDS, table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is either the ids or a shard count, with ids starting at 0."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= table_size <= MAX_BROADCAST_ROWS or not _is_prime(
        table_size
    ):
        raise ValueError(
            f"need 1 to table_size shards, and a prime table_size of at most {MAX_BROADCAST_ROWS}"
        )
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key`` into a broadcast lookup table, without a shuffle.

    Rows with equal keys, including null, get the same shard. Other columns do not affect the assignment
    and pass through, except that an existing ``shard`` is replaced. Empty input returns no rows.
    """
    shard_by_slot = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_table = docs.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": shard_by_slot})
    )
    packed_docs = pack(docs, slot=F.pmod(F.xxhash64(key), F.lit(table_size)))
    return unpack_rows(packed_docs.join(F.broadcast(lookup_table), "slot"), "shard")


def repartition_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Repartition rows by shard, preserving read order within each partition. Spark splits large shards."""
    packed_docs = pack(
        sharded_docs, shard=F.col("shard"), read_order=F.monotonically_increasing_id()
    )
    return unpack_rows(
        packed_docs.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "read_order"
        ),
        "shard",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> Table:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    Fails without modifying ``path`` if it already exists, since a training run may be reading those shards.
    """
    repartitioned = repartition_by_shard(sharded_docs)
    table = Table(
        sharded_docs.sparkSession, path, repartitioned.schema, partition_by=("shard",)
    )
    repartitioned.write.partitionBy(*table.partition_by).mode("errorifexists").parquet(
        path
    )
    return table


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Generate a shard's slot order by double hashing. Any step covers all slots because the size is prime."""
    name = f"shard-{shard}".encode()
    start = xxh64_intdigest(name, 1) % table_size
    step = xxh64_intdigest(name, 2) % (table_size - 1) + 1
    return ((start + i * step) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
