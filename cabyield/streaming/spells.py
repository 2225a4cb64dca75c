"""Pickup sessions (busy spells) per location, which arbitrarily late trips can extend or merge.

Every session, however short, is stored as one row partitioned by its start date. A new pickup can only
affect sessions that start within one day of its date, or the few that extend past the day after their
start. These long sessions are stored in a sentinel date partition that every batch reads.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.functions.exact import dollars, sum_columns
from cabyield.functions.wall_clock import DAY, SECOND, date_of, floor_time, to_micros
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.operators.spreading import rows_per_day
from cabyield.operators.timeline import before, cumulative_window
from cabyield.session import checkpoint
from cabyield.sources.schemas import BIGINT, DATE, TIMESTAMP_NTZ, columns
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.day_state import DayStateStore
from cabyield.streaming.runtime import start_foreach_batch

MAX_GAP = 600 * SECOND
MIN_SESSION_TRIPS = 3

_LONG_SESSIONS_PARTITION = date(1900, 1, 1)
_SESSION_SCHEMA = columns(
    pu_location_id=BIGINT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trip_count=BIGINT,
)


def live_spells(warehouse: Warehouse) -> DataFrame:
    """Return the sessions with at least ``MIN_SESSION_TRIPS`` trips as of the latest batch."""
    sessions = (
        _session_state_store(warehouse)
        .read()
        .filter(F.col("trip_count") >= MIN_SESSION_TRIPS)
    )
    return sessions.select(
        *_SESSION_SCHEMA.names, dollars("total_cents").alias("total_earnings")
    )


def start_busy_spells(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the stored sessions. Batch cost scales with the days affected."""

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = checkpoint(_build_partial_sessions(batch_df))
        if sizes := rows_per_day(new_sessions):
            stored = _session_state_store(warehouse).before(
                batch_id, {_LONG_SESSIONS_PARTITION, *_with_adjacent_days(sizes)}
            )
            stored.replace(
                _add_partition_date(
                    _merge_adjacent_runs(stored.read().unionByName(new_sessions))
                ),
                {_LONG_SESSIONS_PARTITION: 0, **sizes},
                batch_id,
            )

    stream = with_measures(clean(raw)).filter("pu_location_id IS NOT NULL")
    return start_foreach_batch(
        stream, update_sessions, warehouse, "busy_spells", interval
    )


def _session_state_store(warehouse: Warehouse) -> DayStateStore:
    return DayStateStore(
        warehouse,
        "busy_spells",
        columns(_SESSION_SCHEMA, total_cents=BIGINT, pickup_date=DATE),
        "first_pickup",
    )


def _with_adjacent_days(days: Collection[date]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _build_partial_sessions(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips into time buckets too short to contain a session gap: at most 144 per location and day."""
    buckets = trips.groupBy(
        "pu_location_id", floor_time("pickup_at", MAX_GAP).alias("period")
    ).agg(
        F.expr("min(pickup_at) AS first_pickup"),
        F.expr("max(pickup_at) AS last_pickup"),
        F.expr("count(*) AS trip_count"),
        *sum_columns("total_cents"),
    )
    return buckets.withColumn("pickup_date", date_of("period")).drop("period")


def _merge_adjacent_runs(sessions: DataFrame) -> DataFrame:
    """Merge sessions in the same location that overlap or are at most ``MAX_GAP`` apart."""
    location_window = Window.partitionBy("pu_location_id").orderBy(
        "first_pickup", "last_pickup"
    )
    gap = to_micros("first_pickup") - F.max(to_micros("last_pickup")).over(
        before(location_window)
    )
    return (
        sessions.withColumn("after_gap", gap > MAX_GAP)
        .withColumn(
            "spell", F.count_if("after_gap").over(cumulative_window(location_window))
        )
        .groupBy("pu_location_id", "spell")
        .agg(
            F.expr("min(first_pickup) AS first_pickup"),
            F.expr("max(last_pickup) AS last_pickup"),
            *sum_columns("trip_count", "total_cents"),
        )
    )


def _add_partition_date(sessions: DataFrame) -> DataFrame:
    end_offset = (
        to_micros("last_pickup") + MAX_GAP - F.unix_date(date_of("first_pickup")) * DAY
    )
    return sessions.withColumn(
        "pickup_date",
        F.when(end_offset < 2 * DAY, date_of("first_pickup")).otherwise(
            _LONG_SESSIONS_PARTITION
        ),
    )
