"""Streaming deduplication and refund matching against the full history, with no watermark.

Matching rows share a pickup time, so a batch is compared only with the stored rows for its own
pickup dates. The comparison is an aggregation, so any number of duplicates are combined map-side.
Most rows are unique and stay in task memory, so the task count scales with the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.audits.money import ledger_entries
from cabyield.functions.wall_clock import date_of
from cabyield.operators.cleaning import clean, pickup_date_in
from cabyield.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_within_limit
from cabyield.operators.spreading import DaySizes, rows_per_day, estimate_task_count
from cabyield.session import (
    checkpoint,
    run_concurrently,
    fixed_shuffle_partitions,
    small_splits,
)
from cabyield.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TRIP_KEY, columns
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.day_state import StoredDays, DayStateStore
from cabyield.streaming.runtime import BatchOutput, start_foreach_batch

# Daily state grows with trip volume, so a day is compacted only after this many batches have appended to it.
MAX_ENTRIES_PER_DAY = 8


def unique_reports(warehouse: Warehouse) -> DayStateStore:
    """Return the state store of distinct valid trip reports."""
    schema = columns(
        TRIP_KEY, payment_type=BIGINT, total_amount=DOUBLE, pickup_date=DATE
    )
    return DayStateStore(
        warehouse, "unique_reports", schema, "pickup_at", MAX_ENTRIES_PER_DAY
    )


def start_deduplication(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start deduplicating trip reports. The same trip with a different payment type or total is a new report."""
    state = unique_reports(warehouse)

    def append_new_reports(batch_df: DataFrame, batch_id: int) -> None:
        sizes = rows_per_day(batch_df)
        stored = state.before(batch_id, sizes)
        grouped_reports = _union_stored_candidates(batch_df, sizes, stored).groupBy(
            *batch_df.columns
        )
        with _bounded_task_size(batch_df, sizes, stored):
            stored.add(
                grouped_reports.agg(F.expr("bool_or(is_earlier) AS seen")).filter(
                    "NOT seen"
                ),
                sizes,
                batch_id,
            )

    stream = clean(raw, keep=["vendorid"]).select(*state.schema.names)
    return start_foreach_batch(
        stream, append_new_reports, warehouse, state.name, interval
    )


def refund_alerts(warehouse: Warehouse) -> BatchOutput:
    """Return the alerts table, with one row per trip and amount that was both charged and refunded."""
    return BatchOutput(
        warehouse, "refund_alerts", columns(TRIP_KEY, amount=DOUBLE, pickup_date=DATE)
    )


def start_refund_alerts(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the query that emits an alert in the batch that completes a charge/refund pair, in either order.

    A ledger row is appended when a trip and amount is first charged or first refunded. Only one
    of those rows can have both flags set, and that row becomes the alert.
    """
    alerts = refund_alerts(warehouse)
    schema = columns(alerts.schema, charged=BOOLEAN, refunded=BOOLEAN)
    ledger = DayStateStore(
        warehouse, "ledger", schema, "pickup_at", MAX_ENTRIES_PER_DAY
    )

    def match_refunds(batch_df: DataFrame, batch_id: int) -> None:
        sizes = rows_per_day(batch_df)
        stored = ledger.before(batch_id, sizes)
        statuses = (
            _union_stored_candidates(batch_df, sizes, stored)
            .groupBy(*alerts.schema.names)
            .agg(
                F.expr("bool_or(charged) AS charged"),
                F.expr("bool_or(refunded) AS refunded"),
                F.expr("bool_or(is_earlier AND charged) AS was_charged"),
                F.expr("bool_or(is_earlier AND refunded) AS was_refunded"),
            )
        )
        with _bounded_task_size(batch_df, sizes, stored):
            changes = checkpoint(
                statuses.filter("charged != was_charged OR refunded != was_refunded")
            )
        run_concurrently(
            warehouse.spark,
            partial(stored.add, changes, sizes, batch_id),
            partial(alerts.write, changes.filter("charged AND refunded"), batch_id),
        )

    entries = (
        ledger_entries(raw)
        .dropna(subset=TRIP_KEY.names)
        .withColumn("pickup_date", date_of("pickup_at"))
    )
    stream = entries.selectExpr(
        *alerts.schema.names, "NOT is_refund AS charged", "is_refund AS refunded"
    )
    return start_foreach_batch(stream, match_refunds, warehouse, alerts.name, interval)


@contextmanager
def _bounded_task_size(
    batch: DataFrame, sizes: DaySizes, stored: StoredDays
) -> Iterator[None]:
    """Temporarily limit task size on both sides of the shuffle when aggregating a batch with its stored state.

    Shuffle partitions are set on the batch's Spark session, which is private to its streaming query.
    """
    num_tasks = estimate_task_count(
        batch.sparkSession, sum(sizes.values()) + stored.size()
    )
    with small_splits(stored.state.warehouse.spark), fixed_shuffle_partitions(
        batch.sparkSession, num_tasks
    ):
        yield


def _union_stored_candidates(
    batch: DataFrame, sizes: DaySizes, stored: StoredDays
) -> DataFrame:
    """Union a batch with the stored rows that could match it, flagging those with ``is_earlier``.

    A few late trips can affect many large daily partitions, so those are filtered by a semi join on
    pickup time before the shuffle. The result uses the batch's Spark session.
    """
    sparse_day_sizes = {
        day: sizes[day]
        for day in stored.heads
        if sizes[day] * len(sizes) <= MAX_BROADCAST_ROWS
    }
    pickup_times = broadcast_if_within_limit(
        batch.filter(pickup_date_in(sparse_day_sizes)).select("pickup_at"),
        sum(sparse_day_sizes.values()),
    )
    prefiltered = stored.read(sparse_day_sizes).join(pickup_times, "pickup_at", "semi")
    candidates = stored.read(sizes.keys() - sparse_day_sizes).unionByName(prefiltered)
    return batch.withColumn("is_earlier", F.lit(False)).unionByName(
        candidates.withColumn("is_earlier", F.lit(True))
    )
