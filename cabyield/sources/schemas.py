"""Explicit schemas, so reads skip schema inference and empty tables still have columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``extra_fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


_METER_READING = columns(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)

TRIP_FILE = columns(_METER_READING, source_month=STRING)
RAW_TRIPS = columns(_METER_READING, district_fee=DOUBLE, source_month=STRING)
METER_FEED = columns(
    columns(message_id=BIGINT, received_at=TIMESTAMP_NTZ, cab_id=BIGINT), _METER_READING
)
REJECTED_TRIPS = columns(RAW_TRIPS, failed_rules=ArrayType(STRING))

CLEAN_TRIPS = columns(
    pickup_date=DATE,
    pickup_at=TIMESTAMP_NTZ,
    dropoff_at=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance_miles=DOUBLE,
    pu_location_id=BIGINT,
    do_location_id=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    trip_duration_min=DOUBLE,
)

# Trips have no unique ID, so these columns form a composite key.
TRIP_KEY = columns(
    vendorid=BIGINT,
    pickup_at=TIMESTAMP_NTZ,
    dropoff_at=TIMESTAMP_NTZ,
    pu_location_id=BIGINT,
    do_location_id=BIGINT,
)

ROUTE = ("pu_location_id", "do_location_id")

ZONES = columns(locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING)
ZONE_EDITIONS = columns(ZONES, published_on=DATE)
TEXT_LINES = columns(line_no=BIGINT, line=STRING)
LOAD_RUNS = columns(run_id=BIGINT, run_at=TIMESTAMP_NTZ, month_override=STRING)
