"""Warehouse table definitions and their physical layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabyield.session import scratch_folder
from cabyield.sources import schemas
from cabyield.sources.schemas import BIGINT, DATE, STRING, columns
from cabyield.sources.storage import JsonCache
from cabyield.sources.tables import Table, FullRefreshTable


@dataclass(frozen=True)
class Warehouse:
    """Tables stored in named directories under ``root``. Landed files go to ``landing_root`` if it is set.

    Jobs write only to those directories and to a few metadata files next to them.
    """

    spark: SparkSession
    root: str
    landing_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}"

    def landing_path(self, name: str) -> str:
        """Return the landing directory for a dataset."""
        return f"{self.landing_root or self.path('landing')}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        *partition_by: str,
        cluster_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the named table in this warehouse."""
        return Table(self.spark, self.path(name), schema, partition_by, cluster_by)

    def whole_table(self, name: str, schema: StructType) -> FullRefreshTable:
        """Return the named full-refresh table, whose overwrites are all-or-nothing."""
        return FullRefreshTable(self.spark, self.path(name), schema)

    def note(self, name: str) -> JsonCache:
        """Return the named JSON metadata cache in this warehouse."""
        return JsonCache(self.spark, self.path(f"_{name}.cabyield.json"))

    def trip_table(self, name: str, schema: StructType) -> Table:
        """Return a table of clean trips, partitioned by pickup date and clustered by pickup location."""
        return self.table(name, schema, "pickup_date", cluster_by=("pu_location_id",))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and return a DataFrame that reads it back."""
        table = self.whole_table(name, df.schema)
        table.overwrite(df)
        return table.read()

    @property
    def landed_trips(self) -> Table:
        """The first delivery of each monthly file, partitioned as ``year=YYYY/month=MM``."""
        schema = columns(schemas.RAW_TRIPS, year=STRING, month=STRING)
        return Table(self.spark, self.landing_path("trips"), schema, ("year", "month"))

    @property
    def landed_reissues(self) -> Table:
        """Redeliveries of monthly files. Each is a complete file, numbered from 1 within its month."""
        schema = columns(self.landed_trips.schema, reissue=BIGINT)
        return Table(
            self.spark,
            self.landing_path("reissues"),
            schema,
            ("year", "month", "reissue"),
        )

    @property
    def raw_trips(self) -> Table:
        """All ingested rows, unmodified and partitioned down to the pickup date.

        Source files contain some rows from other months, so the table is partitioned first by source
        month and file version (``issue``). This allows a file or a pickup month to be replaced
        without reading or rewriting any other rows.
        """
        schema = columns(
            schemas.RAW_TRIPS, issue=STRING, pickup_month=DATE, pickup_date=DATE
        )
        return self.table(
            "raw_trips", schema, "source_month", "issue", "pickup_month", "pickup_date"
        )

    def raw_rows(self) -> DataFrame:
        """Read the raw rows as published, without the columns used only for partitioning."""
        return self.raw_trips.require().read().selectExpr(*schemas.RAW_TRIPS.names)

    @property
    def clean_trips(self) -> Table:
        """Valid trips, each with its source month."""
        return self.trip_table(
            "clean_trips", columns(schemas.CLEAN_TRIPS, source_month=STRING)
        )

    @property
    def quarantine(self) -> Table:
        """Rejected rows with the validation rules they failed."""
        return self.table("quarantine", schemas.REJECTED_TRIPS, "source_month")

    @property
    def zones(self) -> Table:
        """The current zone dimension."""
        return self.whole_table("zones", schemas.ZONES)

    @property
    def layers(self) -> dict[str, Table]:
        """The upstream tables of the marts, keyed by name."""
        return {
            "zones": self.zones,
            "raw_trips": self.raw_trips,
            "clean_trips": self.clean_trips,
        }

    def store_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart and return its stored rows."""
        return self.store(f"marts/{name}", df)

    def mart(self, name: str) -> DataFrame:
        """Read a published mart."""
        return self.spark.read.parquet(self._mart_table(name).folder())

    def mart_version(self, name: str) -> str | None:
        """Return a version that changes each time the mart is published, or None if it is unpublished."""
        return self._mart_table(name).version()

    def _mart_table(self, name: str) -> FullRefreshTable:
        return self.whole_table(f"marts/{name}", StructType())
