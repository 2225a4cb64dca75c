"""Builders for small test datasets. All trips, zones and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from cabyield.operators.cleaning import clean
from cabyield.operators.enrichment import with_measures
from cabyield.sources import schemas
from cabyield.sources.extracts import EXTRACT_TABLES
from cabyield.sources.tables import values
from cabyield.sources.trip_files import conform

NAN = float("nan")

ZONES = [
    (1, "Outlands", "Far Airport", "Airports"),
    (10, "Centre", "Market", "Inner"),
    (11, "Centre", "Market", "Inner"),
    (12, "Centre", "market ", None),
    (20, "Harbour", "Market", "Outer"),
    (30, None, "Nowhere", "N/A"),
    (40, "Harbour", None, "Outer"),
    (50, "Hills", 'Quiet, "Very"', "Outer"),
    (132, "Harbour", "Main Airport", "Airports"),
]

_EDGE_CASE_VALUES = {
    "vendorid": [None, 6],
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None],
    "passenger_count": [None, NAN, -1.0, 0.0, 2.5, 8.0, 8.4],
    "trip_distance": [None, NAN, -1.0, 0.0, 0.01, 1.0, 12.0, 199.99, 200.0],
    "ratecodeid": [None, 2.0, 99.0],
    "store_and_fwd_flag": [None, "", "y", " N"],
    "pulocationid": [None, 999],
    "dolocationid": [None, 998],
    "payment_type": [None, 0, 0, 0, 4, 7],
    "fare_amount": [None, NAN, -0.01, -0.0, 0.0, 9999.99],
    "tip_amount": [None, NAN, -1.25],
    "tolls_amount": [None, NAN],
    "total_amount": [None, NAN, 0.0, 123456.78],
}

_NEW_SCHEMA = StructType(
    [
        (
            StructField(field.name, IntegerType())
            if field.name in ("ratecodeid", "payment_type")
            else field
        )
        for field in reversed(schemas.RAW_TRIPS.fields)
        if field.name != "store_and_fwd_flag"
    ]
)


def trip(
    pickup: str | datetime | None = "2023-01-10 08:00:00",
    seconds: float = 600,
    **changes: object,
) -> dict:
    """Build a valid raw trip with ``source_month`` set to its pickup month, then apply ``changes``."""
    pickup_at = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    row = dict.fromkeys(schemas.TRIP_FILE.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_at,
        "tpep_dropoff_datetime": pickup_at and pickup_at + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_month": pickup_at and f"{pickup_at:%Y-%m}",
    }
    return row | changes


def make_monthly_rows(month: str, *trips: dict) -> list[dict]:
    """Return the trips with ``source_month`` set to ``month``, regardless of pickup time."""
    return [row | {"source_month": month} for row in trips]


def make_meter_message(message_id: int, cab_id: int | None, row: dict) -> dict:
    """Build a meter feed message from a trip row."""
    return row | {
        "message_id": message_id,
        "received_at": datetime(2023, 6, 1),
        "cab_id": cab_id,
    }


def raw_rows(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return values(
        spark,
        [tuple(row[name] for name in schemas.TRIP_FILE.names) for row in trips],
        schemas.TRIP_FILE,
    )


def build_measured_trips(
    spark: SparkSession, trips: Iterable[dict], *extra_columns: str
) -> DataFrame:
    return with_measures(
        clean(conform(raw_rows(spark, trips)), keep=["source_month", *extra_columns])
    )


def zone_rows(spark: SparkSession, zones: Sequence[tuple] = ZONES) -> DataFrame:
    return values(spark, zones, schemas.ZONES)


def make_edge_case_rows(month: str, count: int, seed: int = 0) -> list[dict]:
    """Generate a month's rows concentrated in a few hours, with ties, out-of-month trips, duplicates and refunds."""
    rng = random.Random(f"{month} {seed}")
    month_start = datetime.fromisoformat(f"{month}-01")
    rows = [_make_edge_case_trip(rng, month_start) for _ in range(count)]
    for row in rng.sample(rows, count // 10):
        refund = row | {
            "fare_amount": -5.0,
            "total_amount": row["total_amount"] and -row["total_amount"],
        }
        rows += rng.choice(
            [[row], [row | {"tip_amount": 9.0}], [refund], [refund, refund]]
        )
    out_of_month_trips = [
        trip("1969-12-31 23:58:30.25"),
        trip(month_start - timedelta(minutes=3)),
        trip(month_start + timedelta(31)),
    ]
    return make_monthly_rows(month, *rows, *out_of_month_trips)


def make_edge_case_tables() -> dict[str, list]:
    """Generate edge-case rows for every table in an extract."""
    months = ("2022-10", "2022-11", "2022-12", "2023-01", "2023-03")
    trips = [row for month in months for row in make_edge_case_rows(month, 500)]
    trips += [trip("2023-01-10 01:15:00", pulocationid=132)] * (len(trips) // 2)
    reissued = [
        row for row in trips[::2] if row["source_month"] in ("2022-11", "2023-01")
    ]
    corrected = (
        [row | {"total_amount": 7.5} for row in reissued[:40]]
        + reissued[40:]
        + make_edge_case_rows("2023-01", 30, 1)
    )
    updated_zones = [
        (10, "Centre", "Old Market", "Inner"),
        *ZONES[2:],
        (60, "Hills", "New", None),
    ]
    zone_snapshots = {
        date(2022, 10, 10): ZONES,
        date(2022, 12, 1): updated_zones,
        date(2023, 1, 12): ZONES[:-1] * 2,
    }
    # Intentionally malformed zone lookup lines.
    lines = [
        "7,header,that,parses",
        '1,"A, ""B""",é\\,',
        '"2","",N/A, c ',
        "",
        None,
        "3,a,b",
        '4,a"b,c,d',
        "x,a,b,c",
    ]
    month_overrides = [
        None,
        "",
        "2023-01",
        "2023-01",
        "2023-1",
        "2023-01\n",
        "2023-02",
        "2024-01",
        "2023-13",
    ]
    return {
        "trips": trips,
        "trip_reissues": [
            row
            for row in corrected
            if getattr(row["tpep_pickup_datetime"], "day", None) != 12
        ],
        "trips_new_layout": [
            row | {"district_fee": 0.75} for row in make_edge_case_rows("2023-04", 300)
        ],
        "zones": ZONES,
        "zone_editions": [
            (*zone, day) for day, zones in zone_snapshots.items() for zone in zones
        ],
        "zone_lookup_lines": list(enumerate(lines + lines[1:3], start=5))[::-1],
        "load_runs": [
            (run_id, datetime(2023, 3, 1 + run_id // 2), month)
            for run_id, month in enumerate(month_overrides)
        ],
        "meter_feed": [
            make_meter_message(message_id, _make_skewed_cab_id(message_id), row)
            for message_id, row in enumerate(trips)
        ],
    }


def write_extract(
    output_dir: Path, tables: Mapping[str, Sequence[dict | tuple]]
) -> str:
    """Write an extract as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in EXTRACT_TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", tables.get(name, []), schema or _NEW_SCHEMA
        )
    return str(output_dir)


def write_parquet(
    path: Path, rows: Sequence[dict | tuple], schema: StructType = schemas.TRIP_FILE
) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _make_skewed_cab_id(message_id: int) -> int | None:
    """Return a skewed cab ID: a third of messages share one hot key (a spare meter), and a few are null."""
    return 0 if message_id % 3 == 0 else message_id % 101 or None


def _make_edge_case_trip(rng: random.Random, month_start: datetime) -> dict:
    pickup_at = month_start + timedelta(
        days=rng.choice([0, 9, 9, 9, 11]),
        hours=rng.choice([1, 2, 23]),
        minutes=rng.randrange(60),
        seconds=rng.choice([0, 0, 0, 0.5, 59.999999]),
    )
    miles = rng.randrange(30, 1500) / 100
    typical_seconds = 60 * round(miles * rng.uniform(2.5, 3.5))
    seconds = (
        rng.choice([-5, 0, 59.9, 60, 43259.9, 43260])
        if rng.random() < 0.04
        else typical_seconds
    )
    payment_type = rng.choice([1, 1, 1, 2])
    fare = round(3 + 2.5 * miles + rng.random(), 2)
    tip = (
        round(fare * rng.choice([0, 0.15, 0.2, 0.2, 0.25]), 2)
        if payment_type == 1
        else 0.0
    )
    location_ids = [1, 10, 10, 11, 12, 20, 20, 30, 40, 132]
    row = trip(
        pickup_at,
        seconds,
        vendorid=rng.choice([1, 2]),
        pulocationid=rng.choice(location_ids),
        dolocationid=rng.choice(location_ids),
        trip_distance=miles,
        payment_type=payment_type,
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip, 2),
    )
    return row | {
        column: rng.choice(edge_values)
        for column, edge_values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.025
    }
