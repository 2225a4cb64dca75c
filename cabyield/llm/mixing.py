"""Interleave sources in target proportions using Pfair scheduling.

Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot
``ceil((k + 1) / w)``. Scheduling released blocks earliest deadline first meets every deadline
(Baruah et al., 1996), so after any ``t`` slots a source's block count differs from ``w * t`` by less
than one. With integer weights (tickets), the schedule repeats with a period equal to their sum.
Only the required part of one period is computed, in parallel, and each document looks up its position
by its rank within its source. Weights are never rounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabyield.llm.frames import pack, checkpoint_and_release_shuffles, unpack_rows
from cabyield.llm.pfair import Turn, pfair_period, pfair_schedule
from cabyield.operators.joins import broadcast_if_within_limit
from cabyield.sources.tables import values

__all__ = ["Turn", "balanced_weights", "mix_sources", "pfair_period", "whole_tickets"]

# Ranking uses up to this many hash buckets (lanes) in total, to avoid sorting a whole source in one task.
_LANES = 2**15
_MIN_BUCKET_SIZE = 128


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 1,
    epochs: int = 1,
    max_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample blocks of ``block_size`` documents from each ``source`` in proportion to ``weights``.

    The ``None`` key weights all unlisted sources as one group, including null; without it they are
    excluded. Sources too small to fill one block are skipped. Each source is shuffled by ``seed`` and
    ``doc_id`` and read up to ``epochs`` times. Rows with a duplicate or null id are separate documents
    whose relative order is unspecified. The mixture ends at ``max_blocks`` or at the first block that
    cannot be filled, so every prefix preserves the proportions.

    Adds ``position`` (zero-based and contiguous), ``epoch``, ``weight`` (the source's normalised weight),
    and the block's ``slot``, ``release`` and ``deadline``. Deadline ties are broken by source name. Empty
    input returns no rows. The text is not used. All input columns pass through, unless replaced by an
    added column of the same name.
    """
    if (
        block_size < 1
        or epochs < 1
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "block_size and epochs must be positive, and weights finite and not negative"
        )
    names = sorted(weights, key=lambda name: (name is None, name))
    rows = _assign_streams(docs, names, seed)
    sizes = dict(rows.groupBy("stream").count().collect())
    block_counts = [
        sizes.get(stream, 0) * epochs // block_size for stream in range(len(names))
    ]
    tickets = whole_tickets(
        [
            weights[name] if n_blocks else 0
            for name, n_blocks in zip(names, block_counts)
        ]
    )
    period = sum(tickets)
    max_slots = min(
        _slot_upper_bound(tickets, block_counts),
        math.inf if max_blocks is None else max(0, max_blocks),
    )
    # A mixture that ends within its first period never repeats, so its tickets need not fit in 64 bits.
    n_scheduled = min(period, max_slots)
    schedule = checkpoint_and_release_shuffles(
        pfair_schedule(docs.sparkSession, tickets, n_scheduled)
    )
    n_slots = _first_unfilled_slot(schedule, tickets, block_counts, max_slots)

    lane_size = max(_MIN_BUCKET_SIZE, sum(sizes.values()) // _LANES)
    streams = [
        (
            stream,
            min(weight, n_scheduled),
            weight / period,
            sizes[stream],
            sizes[stream] // lane_size + 1,
            n_samples,
        )
        for stream, weight in enumerate(tickets)
        if weight and (n_samples := -(-n_slots * weight // period) * block_size)
    ]
    streams = _table(
        docs,
        streams,
        "stream int, tickets long, weight double, size long, lanes long, wanted long",
    )
    ranked = _rank_within_streams(
        _salt_skewed_sort_keys(rows, lane_size).join(streams, "stream")
    )
    samples = ranked.withColumn(
        "draw", F.expr("explode(sequence(rank, wanted - 1, size))")
    )
    blocks = samples.withColumn("block", F.expr(f"draw DIV {block_size}")).withColumn(
        "turn", F.expr("block % tickets")
    )
    period_offset = F.expr("block DIV tickets") * n_scheduled
    mixed = blocks.join(
        broadcast_if_within_limit(schedule, n_scheduled), ["stream", "turn"]
    )
    mixed = mixed.withColumns(
        {name: F.col(name) + period_offset for name in ("slot", "release", "deadline")}
    )
    mixed = mixed.filter(F.col("slot") < n_slots).withColumns(
        {
            "position": F.col("slot") * block_size + F.col("draw") % block_size,
            "epoch": F.expr("draw DIV size"),
        }
    )
    return unpack_rows(
        mixed, "position", "epoch", "weight", "slot", "release", "deadline"
    )


def balanced_weights(
    docs: DataFrame, size_column: str = "n_chars"
) -> dict[str | None, int]:
    """Compute weights that keep small sources in full and downsample larger ones to the mean source size.

    A null size counts as zero. Each weight is the source's document quota, which the first ``sum(weights)``
    documents of a mixture meet exactly. Every source has an entry, however rare; the null source is ``None``.
    """
    total_size = F.sum(F.greatest(size_column, F.lit(0)))
    source_stats = checkpoint_and_release_shuffles(
        docs.groupBy("source").agg(
            F.count("*").alias("documents"), total_size.alias("size")
        )
    )
    mean_size = source_stats.agg(F.avg("size")).first()[0]
    sample_fraction = F.least(F.try_divide(F.lit(mean_size or 0.0), "size"), F.lit(1.0))
    return dict(
        source_stats.select(
            "source", F.ceil(F.col("documents") * sample_fraction)
        ).collect()
    )


def whole_tickets(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers with the same proportions."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    proportions = [weight / total for weight in exact_weights]
    period = math.lcm(*(proportion.denominator for proportion in proportions))
    return [int(proportion * period) for proportion in proportions]


def _slot_upper_bound(tickets: Sequence[int], block_counts: Sequence[int]) -> int:
    """Bound the mixture length by the total block count and the earliest deadline of a missing block."""
    period = sum(tickets)
    deadlines = (
        -(-(n_blocks + 1) * period // weight)
        for weight, n_blocks in zip(tickets, block_counts)
        if weight
    )
    return min(sum(block_counts), min(deadlines, default=0))


def _first_unfilled_slot(
    schedule: DataFrame,
    tickets: Sequence[int],
    block_counts: Sequence[int],
    max_slots: int,
) -> int:
    period = sum(tickets)
    missing = [
        (stream, n_blocks % weight, min(n_blocks // weight * period, max_slots))
        for stream, (weight, n_blocks) in enumerate(zip(tickets, block_counts))
        if weight
    ]
    unfilled = schedule.join(
        _table(schedule, missing, "stream int, turn long, elapsed long"),
        ["stream", "turn"],
    )
    return unfilled.agg(
        F.least(F.min(F.col("elapsed") + F.col("slot")), F.lit(max_slots))
    ).first()[0]


def _assign_streams(
    docs: DataFrame, names: Sequence[str | None], seed: int
) -> DataFrame:
    """Assign each document a stream id (null if unmatched) and a pseudorandom sort key, ``lot``."""
    stream_ids = _table(docs, list(enumerate(names)), "stream int, source string")
    default_stream = F.lit(names.index(None) if None in names else None)
    packed = pack(docs, source=F.col("source"), lot=F.xxhash64(F.lit(seed), "doc_id"))
    return packed.join(stream_ids, "source", "left").withColumn(
        "stream", F.coalesce("stream", default_stream)
    )


def _salt_skewed_sort_keys(rows: DataFrame, lane_size: int) -> DataFrame:
    """Salt sort keys shared by more than ``lane_size`` rows because of duplicate or null ids.

    At most ``_LANES`` keys can be that skewed. Salted rows are checkpointed so later reads see the same keys.
    """
    skewed_keys = F.broadcast(
        checkpoint_and_release_shuffles(
            rows.groupBy("lot").count().filter(F.col("count") > lane_size)
        )
    )
    if skewed_keys.isEmpty():
        return rows
    salted_key = F.xxhash64("lot", F.monotonically_increasing_id())
    salted = rows.join(skewed_keys, "lot", "left_semi").withColumn("lot", salted_key)
    return rows.join(skewed_keys, "lot", "left_anti").unionByName(
        checkpoint_and_release_shuffles(salted)
    )


def _rank_within_streams(rows: DataFrame) -> DataFrame:
    """Rank the first ``wanted`` documents of each stream from 0, pruning later buckets before the shuffle."""
    rows = rows.withColumn("lane", F.pmod("lot", "lanes"))
    offset = F.sum("count").over(Window.partitionBy("stream").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        rows.groupBy("stream", "lane")
        .count()
        .select("stream", "lane", offset.alias("ahead"))
    )
    candidates = rows.join(F.broadcast(bucket_offsets), ["stream", "lane"]).filter(
        "ahead < wanted"
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stream", "lane").orderBy("lot")
    )
    return candidates.withColumn("rank", F.col("ahead") + rank_in_bucket - 1).filter(
        "rank < wanted"
    )


def _table(df: DataFrame, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a lookup table with at most one row per weight, and broadcast it if it is small enough."""
    return broadcast_if_within_limit(
        values(df.sparkSession, rows, StructType.fromDDL(schema)), len(rows)
    )
