"""Clean files as they land. Each micro-batch writes its own partitions, so retries create no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabyield.functions.exact import dollars
from cabyield.functions.validity import is_rejected
from cabyield.operators.cleaning import clean, with_pickup_date
from cabyield.operators.enrichment import with_measures
from cabyield.operators.spreading import rows_per_day, repartition_by_day
from cabyield.session import run_concurrently
from cabyield.sources.schemas import BIGINT, CLEAN_TRIPS, RAW_TRIPS, columns
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse
from cabyield.streaming.runtime import start_foreach_batch


def live_clean_trips(warehouse: Warehouse) -> Table:
    """Return the table of valid streamed trips, partitioned by date and batch and clustered by pickup location."""
    schema = columns(CLEAN_TRIPS, batch_id=BIGINT)
    return warehouse.table(
        "live/clean_trips",
        schema,
        "pickup_date",
        "batch_id",
        cluster_by=("pu_location_id",),
    )


def live_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of rows rejected by the stream, stored unmodified."""
    return warehouse.table(
        "live/quarantine", columns(RAW_TRIPS, batch_id=BIGINT), "batch_id"
    )


def start_cleaning(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes valid trips to the live clean table and rejected rows to the live quarantine."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_valid() -> None:
            valid_df = repartition_by_day(
                clean(batch_df), rows_per_day(with_pickup_date(batch_df)), "pickup_at"
            )
            live_clean_trips(warehouse).overwrite_partitions(
                valid_df.withColumn("batch_id", F.lit(batch_id))
            )

        def write_rejected() -> None:
            live_quarantine(warehouse).overwrite(
                batch_df.filter(is_rejected()), (str(batch_id),)
            )

        run_concurrently(warehouse.spark, write_valid, write_rejected)

    return start_foreach_batch(raw, process_batch, warehouse, "clean_trips", interval)


def cleaning_summary(warehouse: Warehouse) -> DataFrame:
    """Return clean and rejected row counts, plus clean earnings and minutes, for each pickup date."""
    valid_df = with_measures(live_clean_trips(warehouse).read()).select(
        "pickup_date", "total_cents", "seconds"
    )
    rejected_df = with_pickup_date(live_quarantine(warehouse).read()).select(
        "pickup_date"
    )
    return (
        valid_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            F.expr("count(seconds) AS clean_rows"),
            F.expr("count_if(seconds IS NULL) AS rejected_rows"),
            dollars("sum(total_cents)").alias("clean_earnings"),
            F.expr("coalesce(sum(seconds), 0) / 60 AS clean_minutes"),
        )
    )
