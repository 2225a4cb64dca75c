"""Running totals in Spark's state store. Key cardinality is low, so each batch publishes the complete result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.functions.exact import to_hundredths, sum_columns
from cabyield.functions.labels import payment_method
from cabyield.functions.validity import is_valid
from cabyield.marts.definitions import MIN_TRIPS, earnings_by_zone_hour
from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import earnings_totals, with_measures
from cabyield.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.runtime import read_file_stream, start_running_totals


def live_zone_hours(warehouse: Warehouse) -> Table:
    """Return the zone-hour mart as of the latest batch."""
    metric_columns = (
        "total_earnings",
        "hours_worked",
        "earnings_per_hour",
        "avg_fare_per_trip",
        "avg_distance_miles",
    )
    base_schema = columns(
        pu_borough=STRING, pu_zone=STRING, pickup_hour=BIGINT, trip_count=BIGINT
    )
    return warehouse.whole_table(
        "live/earnings_by_zone_hour",
        columns(base_schema, **dict.fromkeys(metric_columns, DOUBLE)),
    )


def start_zone_hours(
    warehouse: Warehouse,
    raw: DataFrame,
    interval: str | None = None,
    min_trips: int = MIN_TRIPS,
) -> StreamingQuery:
    """Start the query that maintains the zone-hour mart.

    State is keyed by location ID and hour, and includes groups below ``min_trips``. Zone names and the
    threshold are applied at publish time, so a group that reaches the threshold includes all its trips
    and renaming a zone requires no restart.
    """
    zones = warehouse.zones.require()

    def publish(totals: DataFrame, _batch_id: int) -> None:
        # Materialize first: Spark requires each batch to read all of its state, and a join may short-circuit that.
        stored_totals = warehouse.store("live/zone_hour_totals", totals)
        live_zone_hours(warehouse).overwrite(
            earnings_by_zone_hour(stored_totals, zones.read(), min_trips)
        )

    running_totals = (
        with_measures(clean(raw))
        .groupBy("pu_location_id", "pickup_hour")
        .agg(*earnings_totals(), *sum_columns("centimiles"))
    )
    return start_running_totals(
        running_totals, publish, warehouse, "zone_hours", interval
    )


def live_payment_totals(warehouse: Warehouse) -> Table:
    """Return the table of trips, earnings and tips by file and payment method, for each file's latest version."""
    base_schema = columns(source_month=STRING, payment_method=STRING, reissued=BOOLEAN)
    return warehouse.whole_table(
        "live/payment_totals",
        columns(
            base_schema, trip_count=BIGINT, total_earnings=DOUBLE, tipped_trips=BIGINT
        ),
    )


def start_payment_totals(
    warehouse: Warehouse,
    originals: DataFrame,
    reissues: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains payment totals as file versions arrive in any order.

    The optional ``reissue`` column numbers a file's reissues and defaults to 1. All versions are aggregated,
    and the latest is selected after each batch. Rejected rows are grouped under a null payment method, so
    a reissue is detected even if it has no valid rows.
    """

    def publish(totals: DataFrame, _batch_id: int) -> None:
        with_latest_issue = totals.withColumn(
            "newest", F.max("issue").over(Window.partitionBy("source_month"))
        )
        latest_totals = with_latest_issue.filter(
            "issue = newest AND payment_method IS NOT NULL"
        )
        table = live_payment_totals(warehouse)
        table.overwrite(
            latest_totals.withColumn("reissued", F.expr("issue > 0")).select(
                *table.schema.names
            )
        )

    # The state key must be non-nullable regardless of which stream supplies a batch.
    issue_number = (
        F.coalesce("reissue", F.lit(1)) if "reissue" in reissues.columns else F.lit(1)
    )
    all_versions = _add_issue_number(originals, F.lit(0)).unionByName(
        _add_issue_number(reissues, issue_number)
    )
    method = F.when(is_valid(), payment_method()).alias("payment_method")
    running_totals = all_versions.groupBy("source_month", method, "issue").agg(
        F.expr("count(*) AS trip_count"),
        (F.sum(to_hundredths("total_amount")) / 100).alias("total_earnings"),
        F.count_if(to_hundredths("tip_amount") > 0).alias("tipped_trips"),
    )
    return start_running_totals(
        running_totals, publish, warehouse, "payment_totals", interval
    )


def follow_payment_totals(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the payment totals query, streaming reissues from the warehouse's landing area."""
    warehouse.landed_reissues.create()
    return start_payment_totals(
        warehouse, raw, read_file_stream(warehouse.landed_reissues), interval
    )


def _add_issue_number(stream: DataFrame, issue_number: Column) -> DataFrame:
    """Add the ``issue`` column via ``explode`` to prevent constant folding.

    Otherwise, in a batch with data from only one stream, Spark would apply that constant to all state rows.
    """
    return stream.withColumn(
        "issue", F.explode(F.array(issue_number.cast("long")))
    ).drop("reissue")
