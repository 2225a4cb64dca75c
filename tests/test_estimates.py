"""Tests that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from math import ceil, floor

import numpy as np
import pytest

from cabyield.estimates import queries, sampling, sketches
from cabyield.estimates.bootstrap import top_rank_confidence
from cabyield.operators.extract_inputs import read_measured_trips
from tests.builders import build_measured_trips, trip
from tests.comparing import rows, select


def test_percentile_rank_error_is_within_half_a_percent(spark, extract):
    rates_sql = "SELECT pu_borough, pickup_hour, list(total_amount / (secs / 60)) AS rates FROM valid GROUP BY ALL"

    result = queries.approx_rate_percentiles(spark, extract).toPandas()

    for group in result.merge(
        select(rates_sql, extract), how="outer", validate="1:1"
    ).itertuples():
        rates = np.sort(group.rates)
        size = len(group.rates)
        assert group.trip_count == size
        for percentile in sketches.RATE_PERCENTILES:
            rank_bounds = [
                floor((percentile - 0.5) * size / 100),
                ceil((percentile + 0.5) * size / 100) + 1,
            ]
            low, high = rates[np.clip(rank_bounds, 1, size) - 1]
            assert low - 1e-9 <= getattr(group, f"p{percentile}") <= high + 1e-9


def test_distinct_counts_are_within_five_percent(spark, extract):
    key_expr = (
        "concat_ws(' ', pulocationid, dolocationid, dayname(pickup_at), pickup_hour)"
    )
    trips = select(
        f"SELECT source_month, {key_expr} AS combination FROM routed", extract
    )

    result = rows(queries.approx_distinct_routes(spark, extract))

    assert [row[:2] for row in result] == sorted(Counter(trips.source_month).items())
    for month, _, monthly, cumulative in result:
        assert monthly == pytest.approx(
            trips[trips.source_month == month].combination.nunique(), rel=0.05, abs=2
        )
        assert cumulative == pytest.approx(
            trips[trips.source_month <= month].combination.nunique(), rel=0.05, abs=2
        )


def test_new_month_is_merged_with_stored_sketches(spark, warehouse):
    february = build_measured_trips(
        spark, [trip("2023-02-07 08:30:00"), trip("2023-02-07 09:00:00")]
    )
    for trips in (
        build_measured_trips(spark, [trip("2023-01-10 08:00:00")] * 3),
        february,
        february,
    ):
        sketches.write_coverage_sketches(warehouse, trips)
    assert rows(sketches.estimate_cumulative_coverage(warehouse)) == [
        ("2023-01", 3, 1, 1),
        ("2023-02", 2, 2, 2),
    ]


def test_sample_has_exact_size_per_stratum_and_is_unbiased(spark, extract):
    columns = ["pu_location_id", *sampling.SAMPLED_COLUMNS]
    trips = read_measured_trips(spark, extract).select(*columns)
    sample = queries.stratified_trip_sample(spark, extract)

    assert not Counter(rows(sample, *columns)) - Counter(rows(trips))
    trips, sample = (
        df.toPandas().fillna({"pu_location_id": -1}) for df in (trips, sample)
    )
    sizes = trips.groupby("pu_location_id").size()
    sample_sizes = np.ceil(sizes / 100)
    assert sample.groupby("pu_location_id").size().to_dict() == sample_sizes.to_dict()
    assert list(sample.stratum_trips) == list(sizes[sample.pu_location_id])
    assert sample.weight.sum() == pytest.approx(len(trips))
    for column in ("total_amount", "pickup_at"):
        above_median = trips[column] > trips[column].median()
        variance = (
            sizes
            * (sizes - sample_sizes)
            / sample_sizes
            * above_median.groupby(trips.pu_location_id).var()
        ).sum()
        estimate = sample.weight[sample[column] > trips[column].median()].sum()
        assert estimate == pytest.approx(above_median.sum(), abs=5 * variance**0.5)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, odd_extract):
    trips = read_measured_trips(spark, odd_extract)
    sample = rows(sampling.stratified_sample(trips))
    assert rows(sampling.stratified_sample(trips.repartition(5))) == sample
    assert rows(sampling.stratified_sample(trips, seed=1)) != sample


def test_undersized_candidate_set_is_expanded_and_yields_same_sample(
    spark, odd_extract, monkeypatch
):
    trips = read_measured_trips(spark, odd_extract)
    checkpointed_dfs = []
    checkpoint = sampling.checkpoint
    monkeypatch.setattr(
        sampling,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    sample = rows(sampling.stratified_sample(trips))
    assert (
        len(checkpointed_dfs) == 1 and checkpointed_dfs[0].count() < trips.count() / 5
    )

    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", 0.0)
    assert (
        rows(sampling.stratified_sample(trips)) == sample and len(checkpointed_dfs) > 2
    )


def test_duplicate_trips_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 70)
    distinct_trips = [
        trip(datetime(2023, 1, 11) + timedelta(seconds=i), total_amount=1.0)
        for i in range(2000)
    ]

    sample = sampling.stratified_sample(
        build_measured_trips(spark, [trip()] * 1000 + distinct_trips), one_in=10
    )

    sample_counts = Counter(rows(sample, "total_amount"))
    assert sample_counts.total() == 300
    assert 70 <= sample_counts[(12.0,)] <= 130


def test_top_rank_probabilities_match_reference_bootstrap(spark, extract):
    trips = select("SELECT * FROM valid WHERE pu_location_id IS NOT NULL", extract)
    group_keys = ["pu_location_id", "pickup_hour"]
    trips = trips[trips.groupby(group_keys).secs.transform("size") >= 50]
    cents, seconds = (
        trips.pivot_table(column, group_keys, "pickup_date", "sum", 0)
        for column in ("cents", "secs")
    )
    num_days = cents.shape[1]
    resamples = np.random.default_rng(7).choice(num_days, (4000, num_days))
    day_weights = np.array(
        [np.bincount(resample, minlength=num_days) for resample in resamples]
    )
    rates = (cents @ day_weights.T) / (seconds @ day_weights.T)
    expected = (rates.rank(ascending=False, method="min") <= 15).mean(axis=1)

    result = (
        queries.top_rank_confidence(spark, extract)
        .toPandas()
        .set_index(group_keys)
        .sort_index()
    )

    assert result.trip_count.to_dict() == trips.groupby(group_keys).size().to_dict()
    np.testing.assert_allclose(
        result.earnings_per_hour, 36 * cents.sum(axis=1) / seconds.sum(axis=1)
    )
    np.testing.assert_allclose(result.top_15_chance, expected, atol=0.07)


def test_top_rank_driven_by_single_day_outlier_has_lower_confidence(spark):
    days = [f"2023-01-{day:02} 08:00:00" for day in range(1, 21)]
    baseline = [
        trip(day, pulocationid=location, total_amount=20.0 + location)
        for day in days
        for location in range(16)
    ]
    outlier = trip(days[0], pulocationid=0, total_amount=5000.0)

    result = top_rank_confidence(
        build_measured_trips(spark, [*baseline, outlier]), min_trips=20
    )

    probabilities = dict(rows(result, "pu_location_id", "top_15_chance"))
    assert probabilities[15] == 1
    assert probabilities[0] == pytest.approx(1 - (19 / 20) ** 20, abs=0.06)
    assert probabilities[1] == pytest.approx(1 - probabilities[0])
