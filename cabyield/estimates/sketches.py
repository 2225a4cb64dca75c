"""Sketches and summaries of the full history whose size is independent of the trip count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cabyield.functions.wall_clock import hour_of_week
from cabyield.operators.enrichment import with_zone_names
from cabyield.sources.schemas import BIGINT, ROUTE, STRING, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

RATE_PERCENTILES = (10, 50, 90, 99)

# The relative rank error within a group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A theta sketch of 2**14 hashes takes about 100 kB and has a standard error of 0.8 percent.
SKETCH_LOG_SIZE = 14

INVERSE_MIN_SUPPORT = 2000


def rate_percentiles(
    trips: DataFrame, zones: DataFrame, percents: Sequence[int] = RATE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of dollars per minute by pickup borough and hour, in one scan."""
    rate = F.expr("3 * total_cents / (5 * seconds)")
    estimates = F.percentile_approx(
        rate, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    grouped = with_zone_names(trips, zones).groupBy("pu_borough", "pickup_hour")
    return grouped.agg(
        F.expr("count(*) AS trip_count"),
        *(
            estimates[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def coverage_sketches(warehouse: Warehouse) -> Table:
    """Return the table that stores one sketch of (route, hour of week) combinations per source month."""
    schema = columns(trip_count=BIGINT, sketch=BinaryType(), source_month=STRING)
    return warehouse.table("coverage_sketches", schema, "source_month")


def write_coverage_sketches(warehouse: Warehouse, trips: DataFrame) -> None:
    """Write a sketch for each source month in ``trips``, overwriting that month's partition.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates or row order.
    """
    route_hour_hash = F.xxhash64(*ROUTE, hour_of_week("pickup_at"))
    by_month = trips.dropna(subset=list(ROUTE)).groupBy("source_month")
    coverage_sketches(warehouse).overwrite_partitions(
        by_month.agg(
            F.expr("count(*) AS trip_count"),
            F.theta_sketch_agg(route_hour_hash, SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_cumulative_coverage(warehouse: Warehouse) -> DataFrame:
    """Estimate monthly and cumulative distinct combination counts using only the stored sketches."""
    # The unpartitioned window is safe because there is only one row per source month.
    cumulative_sketch = F.theta_union_agg("sketch", SKETCH_LOG_SIZE).over(
        Window.orderBy("source_month")
    )
    sketches_df = coverage_sketches(warehouse).read()
    return sketches_df.select(
        "source_month",
        "trip_count",
        F.theta_sketch_estimate("sketch").alias("combinations"),
        F.theta_sketch_estimate(cumulative_sketch).alias("combinations_so_far"),
    )


def frequent_routes(trips: DataFrame, one_in: int = INVERSE_MIN_SUPPORT) -> DataFrame:
    """Return the (route, hour) combinations that account for at least one in ``one_in`` trips.

    The number of zones bounds the key cardinality, so at scale exact counts take no more space than
    a sketch with the same guarantee, and they have no approximation error.
    """
    counts_df = (
        trips.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE, "pickup_hour")
        .agg(F.expr("count(*) AS estimated_trips"))
    )
    total_trips = counts_df.select(F.sum("estimated_trips")).scalar()
    return counts_df.withColumn("all_trips", total_trips).filter(
        f"estimated_trips * {one_in} >= all_trips"
    )
