"""Daily totals that close after a delay, with late-arriving trips routed to a corrections table.

Spark's watermark tracks the maximum event time, so one meter set to 2071 would close every day at
once. This job maintains a custom watermark that ignores trips dated beyond their source month. It advances
only to a day whose cumulative trip count reaches a minimum share of typical daily volume, and never closes
past the latest such day. The thresholds are independent of batch size.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import (
    EARNINGS_TOTALS,
    aggregate_earnings,
    with_measures,
)
from cabyield.operators.spreading import weighted_median_day_size
from cabyield.session import run_concurrently
from cabyield.sources.schemas import BIGINT, CLEAN_TRIPS, DATE, STRING, columns
from cabyield.sources.tables import Table, values
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.runtime import BatchOutput, start_foreach_batch

ROUTES = ("on_time", "late", "future_clock")

# Sentinel route for journal rows that store a day's cumulative trip count, excluding future-dated trips.
_EVIDENCE_ROUTE = "evidence"


@dataclass(frozen=True)
class ClosingPolicy:
    """Thresholds for closing days and detecting future-dated trips."""

    # Allowed lateness: the number of full days that a day stays open after it ends.
    delay_days: int = 2
    # Days allowed past the end of the source month before a trip counts as future-dated.
    overrun_days: int = 1
    # Minimum trip count and share of typical daily volume for a day to advance the watermark.
    min_trips: int = 10
    min_share: float = 0.2
    # Lookback window of closed days used to estimate typical daily volume.
    remembered_days: int = 28


def corrections(warehouse: Warehouse) -> BatchOutput:
    """Return the output for valid trips excluded from on-time totals, with ``route`` set to late or future_clock."""
    return BatchOutput(
        warehouse,
        "corrections",
        columns(CLEAN_TRIPS, source_month=STRING, route=STRING),
    )


def start_day_closing(
    warehouse: Warehouse,
    raw: DataFrame,
    interval: str | None = None,
    policy: ClosingPolicy = ClosingPolicy(),
) -> StreamingQuery:
    """Start a query that routes valid trips using the previous batch's watermark, then advances it."""
    journal = _journal_table(warehouse)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark, trip_counts = _read_previous_state(journal, batch_id)
        routed_df = batch_df.withColumn("route", _classify_arrival(watermark, policy))
        daily_totals, _ = run_concurrently(
            warehouse.spark,
            aggregate_earnings(routed_df, "pickup_date", "route").collect,
            partial(
                corrections(warehouse).write,
                routed_df.filter("route != 'on_time'"),
                batch_id,
            ),
        )
        for row in daily_totals:
            if row.route != "future_clock":
                trip_counts[row.pickup_date] += row.trip_count
        watermark = max(
            filter(None, [watermark, _last_day_to_close(trip_counts, policy)]),
            default=None,
        )
        recent_days = (
            day
            for day in trip_counts
            if not watermark or (watermark - day).days <= policy.remembered_days
        )
        entries = [
            *daily_totals,
            *((day, _EVIDENCE_ROUTE, trip_counts[day], 0, 0) for day in recent_days),
        ]
        entries = values(
            warehouse.spark,
            [(*entry, watermark, batch_id) for entry in entries],
            journal.schema,
        )
        journal.overwrite(entries.coalesce(1), (str(batch_id),))

    stream_df = with_measures(clean(raw, keep=["source_month"]))
    return start_foreach_batch(
        stream_df, route_batch, warehouse, "day_closing", interval
    )


def day_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily trip counts and earnings by route. On-time totals are final once ``is_closed`` is true."""
    journal_df = _journal_table(warehouse).read()
    agg_exprs = [
        F.expr(sql_expr)
        for route in ROUTES
        for sql_expr in (
            f"sum(IF(route = '{route}', trip_count, 0)) AS {route}_trips",
            f"sum(IF(route = '{route}', total_cents, 0)) / 100 AS {route}_earnings",
        )
    ]
    watermark = journal_df.select(F.max("closed_through")).scalar()
    is_closed = (F.col("pickup_date") <= watermark).eqNullSafe(True)
    return (
        journal_df.groupBy("pickup_date")
        .agg(*agg_exprs)
        .withColumn("is_closed", is_closed)
    )


def _journal_table(warehouse: Warehouse) -> Table:
    """Return the table of per-batch totals by day and route, with the resulting cumulative counts and watermark."""
    total_fields = dict.fromkeys(EARNINGS_TOTALS, BIGINT)
    schema = columns(
        pickup_date=DATE,
        route=STRING,
        **total_fields,
        closed_through=DATE,
        batch_id=BIGINT,
    )
    return warehouse.table("live/day_totals", schema, "batch_id")


def _read_previous_state(
    journal: Table, batch_id: int
) -> tuple[date | None, Counter[date]]:
    """Read the previous batch's watermark (last closed day) and cumulative trip counts for recent days."""
    entries = (
        journal.read_partitions([(str(batch_id - 1),)])
        .filter(F.col("route") == _EVIDENCE_ROUTE)
        .collect()
    )
    watermark = next((entry.closed_through for entry in entries), None)
    return watermark, Counter(
        {entry.pickup_date: entry.trip_count for entry in entries}
    )


def _classify_arrival(watermark: date | None, policy: ClosingPolicy) -> Column:
    max_pickup_date = F.expr(
        f"date_add(last_day(CAST(source_month AS DATE)), {policy.overrun_days})"
    )
    return (
        F.when(F.col("pickup_date") > max_pickup_date, "future_clock")
        .when(F.col("pickup_date") <= F.lit(watermark), "late")
        .otherwise("on_time")
    )


def _last_day_to_close(
    trip_counts: Counter[date], policy: ClosingPolicy
) -> date | None:
    threshold = max(
        policy.min_trips,
        policy.min_share * weighted_median_day_size(trip_counts.values()),
    )
    eligible_days = sorted(
        day for day, count in trip_counts.items() if count >= threshold
    )
    return max(
        (
            day
            for day in eligible_days
            if (eligible_days[-1] - day).days > policy.delay_days
        ),
        default=None,
    )
