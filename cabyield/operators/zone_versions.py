"""Compare editions of the zone lookup. An edition is a full snapshot as of its publication date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.sources.schemas import ZONES

_ATTRIBUTES = ("borough", "zone", "service_zone")


def get_latest_edition(editions: DataFrame) -> DataFrame:
    """Return the distinct zones in the latest edition."""
    latest_date = editions.select(F.max("published_on")).scalar()
    return (
        editions.filter(F.col("published_on") == latest_date)
        .select(*ZONES.names)
        .distinct()
    )


def zone_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` location IDs with their old and new names."""
    attributes = f"struct({', '.join(_ATTRIBUTES)})"
    joined = old.selectExpr("locationid", f"{attributes} AS old").join(
        new.selectExpr("locationid", f"{attributes} AS new"), "locationid", "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        "locationid",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.borough AS old_borough",
        "old.zone AS old_zone",
        "new.borough AS new_borough",
        "new.zone AS new_zone",
    )


def build_zone_versions(editions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per location and run of consecutive editions with equal attributes.

    ``valid_to`` is exclusive, and null for the current version.
    """
    # An unpartitioned window is safe here because there is only one row per edition.
    date_window = Window.orderBy("published_on")
    edition_dates = (
        editions.select("published_on")
        .distinct()
        .withColumns(
            {
                "edition_no": F.row_number().over(date_window),
                "until": F.lead("published_on").over(date_window),
            }
        )
    )
    # Gaps and islands: the edition number minus this rank is constant within a consecutive run.
    attribute_rank = F.dense_rank().over(
        Window.partitionBy("locationid", *_ATTRIBUTES).orderBy("published_on")
    )
    versions = (
        editions.join(edition_dates, "published_on")
        .withColumn("run", F.col("edition_no") - attribute_rank)
        .groupBy("locationid", *_ATTRIBUTES, "run")
        .agg(
            F.expr("min(published_on) AS valid_from"),
            F.expr("max_by(until, published_on) AS valid_to"),
        )
    )
    version_no = (
        F.row_number()
        .over(Window.partitionBy("locationid").orderBy("valid_from"))
        .cast("long")
    )
    return versions.select(
        "locationid",
        version_no.alias("version_no"),
        *_ATTRIBUTES,
        "valid_from",
        "valid_to",
    )
