"""Demand per location in sliding windows of pickup time, updated for arbitrarily late trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.functions.exact import dollars, hourly_rate
from cabyield.functions.wall_clock import (
    MINUTE,
    date_of,
    floor_micros,
    from_micros,
    to_micros,
)
from cabyield.marts.totals import roll_up
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import (
    EARNINGS_TOTALS,
    aggregate_earnings,
    with_measures,
)
from cabyield.operators.spreading import rows_per_day, repartition_by_day
from cabyield.session import checkpoint, run_concurrently
from cabyield.sources.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP_NTZ, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.day_state import DayStateStore
from cabyield.streaming.runtime import start_foreach_batch

WINDOW_DURATION = 60 * MINUTE
SLIDE_DURATION = 15 * MINUTE

_PANE_SCHEMA = columns(
    pu_location_id=BIGINT,
    pane=BIGINT,
    **dict.fromkeys(EARNINGS_TOTALS, BIGINT),
    pickup_date=DATE,
)


def live_windows(warehouse: Warehouse) -> Table:
    """Return the table of pickups and earnings per location and window, partitioned by window start date."""
    key_schema = columns(
        pu_location_id=BIGINT, window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ
    )
    schema = columns(
        key_schema,
        trip_count=BIGINT,
        total_earnings=DOUBLE,
        earnings_per_hour=DOUBLE,
        pickup_date=DATE,
    )
    return warehouse.table("live/sliding_demand", schema, "pickup_date")


def start_sliding_demand(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the sliding-window aggregates.

    Each batch merges its totals into the stored panes (15-minute buckets, one per slide). Windows for
    the affected days are then recomputed from the panes, which avoids exploding each trip into four rows.
    """
    state = DayStateStore(warehouse, "demand_panes", _PANE_SCHEMA, "pane")

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        new_panes = checkpoint(_aggregate_panes(batch_df))
        if sizes := rows_per_day(new_panes):
            stored = state.before(batch_id, sizes)
            panes = stored.read().unionByName(new_panes)
            windows = repartition_by_day(
                _aggregate_windows(panes), sizes, "window_start"
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    stored.replace,
                    roll_up(panes, "pickup_date", "pu_location_id", "pane"),
                    sizes,
                    batch_id,
                ),
                partial(live_windows(warehouse).overwrite_partitions, windows),
            )

    stream = with_measures(clean(raw)).filter("pu_location_id IS NOT NULL")
    return start_foreach_batch(
        stream, update_windows, warehouse, "sliding_demand", interval
    )


def _aggregate_panes(trips: DataFrame) -> DataFrame:
    """Aggregate trips into panes, with a row for each date on which a pane's windows start. Few have two dates."""
    trips_with_micros = trips.withColumn("at", to_micros("pickup_at"))
    totals = aggregate_earnings(
        trips_with_micros,
        "pu_location_id",
        floor_micros("at", SLIDE_DURATION).alias("pane"),
    ).withColumns(
        {
            "first_start": from_micros(f"pane - {WINDOW_DURATION - SLIDE_DURATION}"),
            "last_start": from_micros("pane"),
        }
    )
    start_dates = F.array_distinct(
        F.array(date_of("first_start"), date_of("last_start"))
    )
    return totals.withColumn("pickup_date", F.explode(start_dates)).select(
        *_PANE_SCHEMA.names
    )


def _aggregate_windows(panes: DataFrame) -> DataFrame:
    window_starts = F.expr(
        f"explode(sequence(pane - {WINDOW_DURATION - SLIDE_DURATION}, pane, {SLIDE_DURATION}))"
    )
    windows = roll_up(
        panes.withColumn("start", window_starts),
        "pickup_date",
        "pu_location_id",
        "start",
    ).select(
        "pu_location_id",
        from_micros("start").alias("window_start"),
        from_micros(f"start + {WINDOW_DURATION}").alias("window_end"),
        "trip_count",
        dollars("total_cents").alias("total_earnings"),
        hourly_rate().alias("earnings_per_hour"),
        "pickup_date",
    )
    return windows.filter(date_of("window_start") == F.col("pickup_date"))
