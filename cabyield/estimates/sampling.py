"""Deterministic, exact-size sampling stratified by pickup location, without fully sorting any stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.operators.joins import broadcast_if_few_rows, join_null_safe
from cabyield.operators.quantiles import spans, with_ranks
from cabyield.session import checkpoint, core_count

SAMPLED_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    "do_location_id",
    "trip_distance_miles",
    "total_amount",
)
COPIES_PER_CHUNK = 100_000
# Oversampling margin: standard deviations by which a stratum's expected candidate count exceeds its sample size.
SHORTLIST_MARGIN = 6.0

_STRATUM_COLUMN = "pu_location_id"
_TRIPS_PER_BIN = 4096


def stratified_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` trips per pickup location, rounded up, and add sampling weights.

    Each trip is hashed by content, and the lowest hashes in each stratum are selected. Only low-hash
    candidates are checkpointed; the margin is widened in the rare case that a stratum has too few. A
    histogram locates the cutoff bin, which is the only bin that needs sorting. The sample depends on
    the rows and the seed, not on row order or partitioning.
    """
    population_df = trips.select(_STRATUM_COLUMN, *SAMPLED_COLUMNS)
    sizes_df = population_df.groupBy(_STRATUM_COLUMN).agg(
        F.expr("count(*) AS stratum_trips")
    )
    strata_df = broadcast_if_few_rows(
        sizes_df.withColumn(
            "wanted", F.expr(f"(stratum_trips + {one_in - 1}) DIV {one_in}")
        )
    )
    hashed_df = _number_duplicates(population_df).selectExpr(
        "*", f"xxhash64({seed}, *) AS lot"
    )
    hashed_df = join_null_safe(hashed_df, strata_df, [_STRATUM_COLUMN]).selectExpr(
        "*",
        "(lot / pow(2, 64) + 0.5D) * stratum_trips AS likely_place",
        f"floor(likely_place / {_TRIPS_PER_BIN}) AS bin",
    )
    margin = SHORTLIST_MARGIN
    while True:
        candidates_df = checkpoint(
            hashed_df.filter(f"likely_place <= wanted + {margin}D * (sqrt(wanted) + 3)")
        )
        cutoff_bins_df = broadcast_if_few_rows(_find_cutoff_bins(candidates_df))
        if cutoff_bins_df.count() == strata_df.count():
            break
        margin = 2 * margin + 1
    return (
        join_null_safe(candidates_df, cutoff_bins_df, [_STRATUM_COLUMN])
        .filter("bin <= last_bin")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(_STRATUM_COLUMN, "bin").orderBy("lot")
            ),
        )
        .filter("bin < last_bin OR place <= places_in_last_bin")
        .selectExpr(
            _STRATUM_COLUMN,
            "stratum_trips",
            "stratum_trips / wanted AS weight",
            *SAMPLED_COLUMNS,
        )
    )


def _find_cutoff_bins(candidates_df: DataFrame) -> DataFrame:
    """Find the bin containing the last sampled row for each stratum with enough candidates."""
    bins_df = with_ranks(
        candidates_df.groupBy(_STRATUM_COLUMN, "wanted", "bin").count(),
        [_STRATUM_COLUMN],
        "bin",
        "count",
    )
    cutoff_bins_df = bins_df.filter(spans("wanted"))
    return cutoff_bins_df.selectExpr(
        _STRATUM_COLUMN, "bin AS last_bin", "wanted - rank_before AS places_in_last_bin"
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` number so that duplicate rows get different hashes.

    Duplicates are counted and then exploded. Large counts are first chunked and repartitioned, since
    a window would send all copies to one task. Both branches reuse the same shuffle.
    """
    counts_df = rows.groupBy(*rows.columns).count()
    small_groups_df = counts_df.filter(F.col("count") <= COPIES_PER_CHUNK).withColumn(
        "first", F.lit(1)
    )
    chunks_df = counts_df.filter(F.col("count") > COPIES_PER_CHUNK).withColumn(
        "first", F.expr(f"explode(sequence(1, count, {COPIES_PER_CHUNK}))")
    )
    repartitioned_df = chunks_df.repartition(
        core_count(rows.sparkSession), *chunks_df.columns
    )
    copy_number_sql = f"explode(sequence(first, least(count, first + {COPIES_PER_CHUNK - 1}))) AS copy"
    return small_groups_df.union(repartitioned_df).selectExpr(
        *rows.columns, copy_number_sql
    )
