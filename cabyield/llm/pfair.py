"""Earliest-deadline-first scheduling of streams with integer weights (tickets), computed in parallel chunks.

Scheduling a chunk requires knowing which released blocks are still pending at its start. The backlog, the
number pending before a slot, depends only on the tickets. If it was last at most ``n`` before some slot, then
at most ``n`` of the currently pending blocks were released before that slot. Within these bounds, the pending
blocks are those with the latest deadlines.

The first pass finds when the backlog was last at or below each level, and the second schedules the chunks.
The result is identical to sequential scheduling. Tickets are Python integers, so they are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabyield.session import core_count

STRETCH_SLOTS = 2**16

_TASKS_PER_CORE = 4
_SCHEDULE_SCHEMA = "stream int, turn long, release long, deadline long, slot long"
_MAX_SLOT = 2**63 - 1


class Turn(NamedTuple):
    """The release time, deadline and assigned slot of a stream's ``turn``-th block within a period."""

    stream: int
    turn: int
    release: int
    deadline: int
    slot: int


def pfair_period(
    tickets: Sequence[int], scheduled: Sequence[int] | None = None
) -> Iterator[Turn]:
    """Yield one period, with one slot per ticket, optionally resuming after ``scheduled`` blocks per stream."""
    period, scheduled = sum(tickets), scheduled or [0] * len(tickets)
    release_queue = sorted(
        (turn * period // weight, stream, turn)
        for stream, (weight, turn) in enumerate(zip(tickets, scheduled))
        if weight
    )
    ready_queue: list[tuple[int, int, int, int]] = []
    for slot in range(sum(scheduled), period):
        while release_queue and release_queue[0][0] <= slot:
            release, stream, turn = heappop(release_queue)
            heappush(
                ready_queue,
                (-(-(turn + 1) * period // tickets[stream]), stream, turn, release),
            )
        deadline, stream, turn, release = heappop(ready_queue)
        yield Turn(stream, turn, release, min(deadline, _MAX_SLOT), slot)
        heappush(
            release_queue, ((turn + 1) * period // tickets[stream], stream, turn + 1)
        )


def pfair_schedule(
    spark: SparkSession, tickets: Sequence[int], slots: int
) -> DataFrame:
    """Compute the first ``slots`` turns of :func:`pfair_period`. A task keeps the tickets and one chunk in memory."""
    chunk_size = max(STRETCH_SLOTS, len(tickets))
    n_tasks = min(slots // chunk_size + 1, _TASKS_PER_CORE * core_count(spark))

    def scan_backlog(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in batch["id"].tolist():
                since = _last_slot_by_backlog_level(
                    tickets, max(0, start - chunk_size), start
                )
                yield pd.DataFrame(
                    {"start": start, "level": np.arange(len(tickets)), "since": since}
                )

    def schedule_chunk(levels: pd.DataFrame) -> pd.DataFrame:
        start = int(levels["start"].iat[0])
        scheduled = _scheduled_before(
            tickets, start, levels.sort_values("level")["since"].tolist()
        )
        return pd.DataFrame(
            islice(pfair_period(tickets, scheduled), min(chunk_size, slots - start))
        )

    levels = spark.range(0, slots, chunk_size, n_tasks).mapInPandas(
        scan_backlog, "start long, level long, since long"
    )
    levels = levels.withColumn(
        "since", F.max("since").over(Window.partitionBy("level").orderBy("start"))
    )
    return (
        levels.repartition(n_tasks, "start")
        .groupBy("start")
        .applyInPandas(schedule_chunk, _SCHEDULE_SCHEMA)
    )


def _released_before(tickets: Sequence[int], slot: int) -> list[int]:
    period = sum(tickets)
    return [-(-slot * weight // period) for weight in tickets]


def _last_slot_by_backlog_level(
    tickets: Sequence[int], start: int, end: int
) -> np.ndarray:
    """For each level, return the last slot in ``(start, end]`` that begins with at most that backlog, or 0 if none."""
    period = sum(tickets)
    released = _released_before(tickets, start)
    turn_ranges = map(range, released, _released_before(tickets, end))
    offsets = (
        turn * period // weight - start
        for weight, turns in zip(tickets, turn_ranges)
        for turn in turns
    )
    backlog = (
        sum(released)
        - start
        + np.cumsum(
            np.bincount(np.fromiter(offsets, np.int64), minlength=end - start) - 1
        )
    )
    suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
    last_offsets = np.searchsorted(suffix_min, np.arange(len(tickets)), side="right")
    return np.where(last_offsets > 0, start + last_offsets, 0)


def _scheduled_before(
    tickets: Sequence[int], slot: int, since: Sequence[int]
) -> list[int]:
    """Count each stream's blocks scheduled before ``slot``. ``since`` holds the last slot for each backlog level."""
    period = sum(tickets)
    counts = _released_before(tickets, slot)
    last_releases = sorted(
        ((n - 1) * period // tickets[stream], stream)
        for stream, n in enumerate(counts)
        if n
    )
    deadline_max_heap: list[tuple[int, int]] = []
    for level in reversed(range(sum(counts) - slot)):
        while last_releases and last_releases[-1][0] >= since[level]:
            _, stream = last_releases.pop()
            heappush(
                deadline_max_heap,
                (-counts[stream] * period // tickets[stream], -stream),
            )
        counts[-heappop(deadline_max_heap)[1]] -= 1
    return counts
