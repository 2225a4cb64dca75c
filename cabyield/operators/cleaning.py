"""Validate raw trip records and convert them to the clean schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.validity import failed_rules, is_rejected, is_valid
from cabyield.functions.wall_clock import date_of, elapsed_seconds
from cabyield.sources.schemas import CLEAN_TRIPS

# Maps source column names to their names in the clean schema.
CLEAN_COLUMN_NAMES = {
    "tpep_pickup_datetime": "pickup_at",
    "tpep_dropoff_datetime": "dropoff_at",
    "trip_distance": "trip_distance_miles",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# Default watermark (latest pickup date) when the clean table is empty.
EMPTY_WATERMARK = date(1900, 1, 1)


def clean(
    raw_trips: DataFrame, keep: Sequence[str] = (), skip_rules: Collection[str] = ()
) -> DataFrame:
    """Return the valid rows in the clean schema, followed by the raw columns in ``keep``.

    This is a stateless filter and projection, so it supports both batch and streaming. Passenger counts
    are rounded half up using two ``floor`` calls, since Spark's ``round`` allocates a decimal per row.
    """
    derived_columns = {
        "pickup_date": date_of("pickup_at"),
        "passenger_count": F.expr(
            "floor(2 * passenger_count) - floor(passenger_count)"
        ),
        "trip_duration_min": elapsed_seconds("pickup_at", "dropoff_at") / 60,
    }
    valid_trips = with_clean_names(raw_trips.filter(is_valid(skip_rules)))
    return valid_trips.withColumns(derived_columns).selectExpr(
        *CLEAN_TRIPS.names, *keep
    )


def rejected(raw_trips: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with the validation rules each one failed."""
    return raw_trips.filter(is_rejected()).withColumn("failed_rules", failed_rules())


def with_clean_names(raw_trips: DataFrame) -> DataFrame:
    """Rename raw columns to match the clean schema, without validating rows."""
    return raw_trips.withColumnsRenamed(CLEAN_COLUMN_NAMES)


def with_pickup_date(raw_trips: DataFrame) -> DataFrame:
    """Add ``pickup_date`` if it is missing. An existing column is kept to preserve partition pruning."""
    return (
        raw_trips
        if "pickup_date" in raw_trips.columns
        else raw_trips.withColumn("pickup_date", date_of("tpep_pickup_datetime"))
    )


def pickup_date_in(days: Collection[date]) -> Column:
    """Build a predicate for ``pickup_date`` in ``days``, using literals to enable partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"pickup_date IN ({literals})") if days else F.lit(False)
