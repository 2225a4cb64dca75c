"""Estimate confidence in leaderboard rankings with a day-level bootstrap."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import hourly_rate, sum_columns
from cabyield.marts.definitions import MIN_TRIPS
from cabyield.marts.reports import LEADERBOARD_SIZE
from cabyield.operators.enrichment import EARNINGS_TOTALS, aggregate_earnings
from cabyield.session import checkpoint

# With this many resamples, an estimated probability has a standard error of at most 0.016.
RESAMPLES = 1000

_GROUP_KEYS = ["pu_location_id", "pickup_hour"]
_GROUPS_PER_CHUNK = 500
_Batches = Iterator[pa.RecordBatch]


def top_rank_confidence(
    trips: DataFrame,
    min_trips: int = MIN_TRIPS,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the fraction of resamples in which each pickup location and hour ranks on the leaderboard.

    Trips are aggregated to daily totals once; each resample only reweights those totals.
    """
    daily_df = aggregate_earnings(
        trips.filter("pu_location_id IS NOT NULL"),
        *_GROUP_KEYS,
        F.expr("unix_date(pickup_date) AS day"),
    )
    groups_df = checkpoint(
        daily_df.groupBy(*_GROUP_KEYS)
        .agg(
            *sum_columns(*EARNINGS_TOTALS),
            F.expr("collect_list(struct(day, total_cents, seconds)) AS days"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    sorted_days = sorted(
        row.day
        for row in groups_df.selectExpr("explode(days.day) AS day").distinct().collect()
    )
    candidates_df = groups_df.select(*_GROUP_KEYS, "days").mapInArrow(
        _make_local_top_groups_mapper(sorted_days, resamples, seed),
        "pu_location_id long, pickup_hour long, resample long, rate double",
    )
    top_counts_df = (
        candidates_df.withColumn(
            "place",
            F.rank().over(Window.partitionBy("resample").orderBy(F.desc("rate"))),
        )
        .filter(F.col("place") <= LEADERBOARD_SIZE)
        .groupBy(*_GROUP_KEYS)
        .count()
    )
    return groups_df.join(top_counts_df, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        "trip_count",
        hourly_rate().alias("earnings_per_hour"),
        F.expr(f"coalesce(count, 0) / {resamples} AS top_15_chance"),
    )


def _make_local_top_groups_mapper(
    sorted_days: Sequence[int], resamples: int, seed: int
) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that emits the local top-k groups by rate for each resample.

    Every task derives the same bootstrap weights from the seed and processes groups in chunks to
    bound memory use. A group outside its chunk's top k cannot be in the global top k, so pruning
    it does not affect the result.
    """

    def select_top_groups(batches: _Batches) -> _Batches:
        if not sorted_days:
            return
        probabilities = np.full(len(sorted_days), 1 / len(sorted_days))
        weights = (
            np.random.default_rng(seed)
            .multinomial(len(sorted_days), probabilities, resamples)
            .T.astype(float)
        )
        chunk_size = _GROUPS_PER_CHUNK
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            row_idx = np.repeat(np.arange(len(chunk)), chunk["days"].value_lengths())
            day, cents, seconds = (
                field.to_numpy() for field in chunk["days"].flatten().flatten()
            )
            totals = np.zeros((2, len(chunk), len(sorted_days)))
            totals[:, row_idx, np.searchsorted(sorted_days, day)] = cents, seconds
            earnings, durations = totals @ weights
            rates = np.divide(
                earnings,
                durations,
                out=np.full_like(earnings, -1.0),
                where=durations > 0,
            )
            cutoff_rates = np.sort(rates, axis=0)[-LEADERBOARD_SIZE:][0]
            group_idx, resample_idx = np.nonzero(
                (rates >= cutoff_rates) & (durations > 0)
            )
            top_groups = (
                chunk.select(_GROUP_KEYS)
                .take(group_idx)
                .append_column("resample", pa.array(resample_idx))
            )
            yield top_groups.append_column(
                "rate", pa.array(rates[group_idx, resample_idx])
            )

    return select_top_groups
