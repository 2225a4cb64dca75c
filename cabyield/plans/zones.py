"""Load, refresh and version the zone dimension."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.months import today
from cabyield.operators.quality import check_unique, require
from cabyield.operators.zone_versions import zone_changes, build_zone_versions
from cabyield.session import run_concurrently
from cabyield.sources import zone_lookup
from cabyield.sources.schemas import TEXT_LINES, ZONE_EDITIONS
from cabyield.sources.tables import Table
from cabyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def malformed_lines_table(warehouse: Warehouse) -> Table:
    """Return the table of malformed lines rejected by the latest lookup load."""
    return warehouse.whole_table("zone_lookup_damaged", TEXT_LINES)


def load_lookup_file(warehouse: Warehouse, csv_path: str) -> int:
    """Overwrite the dimension with the records from a lookup file and return the row count."""
    lines = zone_lookup.read_lines(warehouse.spark, csv_path)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.zones.overwrite, zone_lookup.parse_zone_records(lines)),
        partial(
            malformed_lines_table(warehouse).overwrite,
            zone_lookup.find_malformed_lines(lines),
        ),
    )
    zone_count = warehouse.zones.read().count()
    log.info("the zone dimension holds %d zones", zone_count)
    return zone_count


def land_and_load_lookup(warehouse: Warehouse, lines: DataFrame) -> int:
    """Write the numbered lookup lines to a new file in the landing area and load it. Earlier files are retained."""
    landing_path = warehouse.landing_path(
        f"zone_lookup/{today()}-{uuid.uuid4().hex[:8]}.csv"
    )
    zone_lookup.write_lines(lines, landing_path)
    return load_lookup_file(warehouse, landing_path)


def refresh_dimension(warehouse: Warehouse, edition: DataFrame) -> DataFrame:
    """Check that ``edition`` has unique location IDs, overwrite the dimension with it, and return the changes."""
    require([check_unique("zones", edition, "locationid")])
    changes = warehouse.store(
        "zone_changes", zone_changes(warehouse.zones.read(), edition)
    )
    warehouse.zones.overwrite(edition)
    return changes


def record_editions(warehouse: Warehouse, editions: DataFrame) -> DataFrame:
    """Archive ``editions``, then rebuild the SCD Type 2 dimension from the full archive and return it.

    An edition overwrites any with the same publication date, so editions may arrive twice or out of order.
    """
    archive = warehouse.table("zone_editions", ZONE_EDITIONS, "published_on")
    archive.overwrite_partitions(editions)
    return warehouse.store("zone_history", build_zone_versions(archive.read()))


def apply_edition(
    warehouse: Warehouse, edition: DataFrame, published_on: date
) -> DataFrame:
    """Refresh the dimension from a new edition, add the edition to the history, and return the changes."""
    changes = refresh_dimension(warehouse, edition)
    record_editions(warehouse, edition.withColumn("published_on", F.lit(published_on)))
    return changes
