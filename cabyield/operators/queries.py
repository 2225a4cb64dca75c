"""Row-level queries over an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import enrich
from cabyield.sources.extracts import read_table


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid trip for ad hoc analysis.

    One row per trip, with pickup and dropoff zone names, hour and weekday, dollars per mile and minute,
    tip percentage, airport flag and payment method. Trips with unknown locations are kept with null names.
    """
    return enrich(
        clean(read_table(spark, data_dir, "trips")),
        read_table(spark, data_dir, "zones"),
    )
