"""Anomaly scores for trips that pass every validation rule but may come from a faulty meter.

Each metric is compared with that of similar trips using a robust z-score on a log scale, so outliers
do not distort the baseline. A small peer group's baseline is shrunk towards that of its parent group,
which is in turn shrunk towards the city-wide one, so every trip has a baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.operators.joins import broadcast_if_few_rows
from cabyield.operators.quantiles import percentile, with_ranks
from cabyield.session import checkpoint
from cabyield.sources.schemas import TRIP_KEY

ANOMALY_SCORE_THRESHOLD = 5.0
# The number of peer trips at which a group's own baseline and its parent's have equal weight.
PRIOR_PEERS = 10

# Metrics are discretised into log-scale bins about 2% wide.
_BINS_PER_LOG_UNIT = 50
_IQR_PER_STDDEV = 1.349
# Minimum spread, in bins, for each peer group level from coarsest to finest.
_MIN_SPREADS = {"city": 20, "wide": 10, "close": 5}

# Distance is offset by half a mile and fare by a dollar, so rounding does not dominate the shortest trips.
_DISTANCE_BAND = "floor(4 * ln(centimiles + 50))"
# Metric name -> (value expression, keys of the "wide" peer group, additional keys of the "close" peer group).
_METRICS = {
    "distance": ("centimiles + 50", "coalesce(pu_location_id, -1)", "do_location_id"),
    "duration": ("seconds / (centimiles + 50)", _DISTANCE_BAND, "pickup_hour DIV 3"),
    "fare": (
        "(fare_cents + 100) / (centimiles + 50)",
        _DISTANCE_BAND,
        "source_month, ratecodeid",
    ),
}
# Metrics also compared with the city-wide baseline, since an outlier's peers may all be outliers too.
_CITY_WIDE_METRICS = {"pace": "duration", "price_per_mile": "fare"}


def meter_anomaly_scores(
    trips: DataFrame, suspect_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score each trip's deviation in distance, duration, fare, pace and price per mile, and flag suspect trips.

    The anomaly score is the largest absolute deviation, and deviations are never null. ``trips`` must include
    ``vendorid`` and ``ratecodeid``. One scan builds histograms of all metrics, and a second scores the trips.
    """
    binned = trips.selectExpr(
        "*",
        *(
            column
            for name, (value_expr, wide_keys, close_keys) in _METRICS.items()
            for column in (
                f"floor({_BINS_PER_LOG_UNIT} * ln({value_expr})) AS {name}_level",
                f"xxhash64('{name}', {wide_keys}) AS {name}_wide",
                f"xxhash64('{name}', {wide_keys}, {close_keys}) AS {name}_close",
            )
        ),
    )
    baselines = broadcast_if_few_rows(_compute_baselines(binned))
    for name in _METRICS:
        binned = binned.join(
            baselines.toDF(*(f"{name}_{column}" for column in baselines.columns)),
            f"{name}_close",
        )
    deviations = {
        name: f"({name}_level - {name}_usual) / {name}_spread" for name in _METRICS
    }
    deviations |= {
        name: f"({metric}_level - {metric}_city_usual) / {metric}_city_spread"
        for name, metric in _CITY_WIDE_METRICS.items()
    }
    abs_deviations = {name: f"abs({name}_deviation)" for name in deviations}
    when_clauses = " ".join(
        f"WHEN {expr} THEN '{name}'" for name, expr in abs_deviations.items()
    )
    return binned.selectExpr(
        *TRIP_KEY.names,
        "trip_distance_miles",
        "trip_duration_min",
        "fare_amount",
        *(f"{deviation} AS {name}_deviation" for name, deviation in deviations.items()),
        f"greatest({', '.join(abs_deviations.values())}) AS anomaly_score",
        f"anomaly_score >= {suspect_score} AS is_suspect",
        f"IF(is_suspect, CASE anomaly_score {when_clauses} END, NULL) AS suspect_reading",
    )


def _compute_baselines(binned: DataFrame) -> DataFrame:
    """Return the smoothed median (``usual``) and ``spread`` per ``close`` peer group, with the city-wide values."""
    stack_args = ", ".join(
        f"'{name}', {name}_wide, {name}_close, {name}_level" for name in _METRICS
    )
    stacked = binned.selectExpr(
        f"stack({len(_METRICS)}, {stack_args}) AS (city, wide, close, level)"
    )
    histogram = checkpoint(stacked.groupBy(*stacked.columns).count())
    baselines = _compute_peer_group_stats(histogram, "city").selectExpr(
        "city",
        "own_usual AS usual",
        "own_spread AS spread",
        "own_usual AS city_usual",
        "own_spread AS city_spread",
    )
    for parent_key, child_key in (("city", "wide"), ("wide", "close")):
        shrinkage_exprs = [
            f"{name} + trust * (own_{name} - {name}) AS {name}"
            for name in ("usual", "spread")
        ]
        joined = _compute_peer_group_stats(histogram, parent_key, child_key).join(
            baselines, parent_key
        )
        baselines = joined.selectExpr(
            child_key, *shrinkage_exprs, "city_usual", "city_spread"
        )
    return baselines


def _compute_peer_group_stats(histogram: DataFrame, *group_keys: str) -> DataFrame:
    """Return the median, spread and sample-size weight (``trust``) at the level of the last of ``group_keys``."""
    counts = histogram.groupBy(*group_keys, "level").agg(F.expr("sum(count) AS count"))
    spread = (percentile("level", 75) - percentile("level", 25)) / _IQR_PER_STDDEV
    return (
        with_ranks(counts, group_keys, "level", "count")
        .groupBy(*group_keys)
        .agg(
            percentile("level", 50).alias("own_usual"),
            F.greatest(spread, F.lit(_MIN_SPREADS[group_keys[-1]])).alias("own_spread"),
            F.expr(
                f"(max(group_size) - 1) / (max(group_size) - 1 + {PRIOR_PEERS}) AS trust"
            ),
        )
    )
