"""Tests that fitted models satisfy their defining equations and beat naive baselines on a holdout month."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabyield.models import queries, trip_models
from cabyield.models.additive import AdditiveModel, Term
from cabyield.models.daily_rhythm import cluster_by_daily_rhythm
from cabyield.models.demand import forecast_week
from cabyield.models.meter_faults import meter_anomaly_scores
from cabyield.models.place_and_hour import place_and_hour_effects
from cabyield.models.tariff import fit_tariff
from cabyield.operators.extract_inputs import read_measured_trips, read_trips_and_zones
from cabyield.sql_twins import with_shared_views
from tests.builders import build_measured_trips, trip, zone_rows
from tests.comparing import assert_matches_sql, assert_same_rows, rows, select

TRAINING_FILTER = "source_month < '2023-03'"
HOLDOUT_FILTER = "source_month = '2023-03'"


def scalar(expression, source, extract):
    return select(f"SELECT {expression} FROM {source}", extract).iloc[0, 0]


def predictions(df, prediction_col, expected_sql, extract):
    """Validate ``df`` and return it as a pandas DataFrame.

    Predictions must be finite and non-negative, and the remaining columns must match ``expected_sql``.
    """
    assert_matches_sql(
        df.drop(prediction_col), with_shared_views(expected_sql), extract
    )
    pdf = df.toPandas()
    assert np.isfinite(pdf[prediction_col]).all() and (pdf[prediction_col] >= 0).all()
    return pdf


def test_duration_model_beats_median_baseline(spark, extract):
    expected_sql = f"""SELECT pickup_at, pu_location_id, do_location_id, trip_distance AS trip_distance_miles,
                       secs / 60 AS actual_min FROM valid WHERE {HOLDOUT_FILTER}"""
    result = predictions(
        queries.trip_duration_model(spark, extract),
        "predicted_min",
        expected_sql,
        extract,
    )

    baseline = scalar("median(secs) / 60", f"valid WHERE {TRAINING_FILTER}", extract)
    error = (result.predicted_min - result.actual_min).abs().mean()
    assert (result.predicted_min > 0).all()
    assert error <= 0.6 * (result.actual_min - baseline).abs().mean()


def test_pickup_value_model_beats_mean_baseline(spark, city_extract):
    expected_sql = f"""SELECT pu_location_id, dayname(pickup_at) AS pickup_weekday, pickup_hour,
                       count(*) AS trip_count, avg(total_amount) AS actual_avg_total
                FROM valid WHERE {HOLDOUT_FILTER} AND pu_location_id IS NOT NULL GROUP BY ALL"""
    result = predictions(
        queries.pickup_value_model(spark, city_extract),
        "predicted_total",
        expected_sql,
        city_extract,
    )

    baseline = scalar(
        "avg(total_amount)",
        f"valid WHERE {TRAINING_FILTER} AND pu_location_id IS NOT NULL",
        city_extract,
    )
    error = (result.predicted_total - result.actual_avg_total).abs() @ result.trip_count
    assert error <= 0.8 * (
        (result.actual_avg_total - baseline).abs() @ result.trip_count
    )


def test_pickup_value_model_handles_unseen_locations_and_times(spark, warehouse):
    train_trips = [
        trip(pulocationid=132, total_amount=70.0),
        trip(total_amount=10.0),
        trip(pulocationid=None),
    ] * 98
    test_trips = [
        trip("2023-02-05 03:00", pulocationid=location, total_amount=1.0)
        for location in (10, 132, 999, None)
    ]
    trip_models.train_pickup_value(warehouse, build_measured_trips(spark, train_trips))

    result = trip_models.predict_pickup_value(
        warehouse, build_measured_trips(spark, test_trips), price_month="2023-01"
    )

    assert rows(result, "pu_location_id", "round(predicted_total, 6)") == [
        (10, 10.6),
        (132, 69.4),
        (999, 40.0),
    ]


def test_tip_model_beats_median_baseline_on_card_trips(spark, extract):
    expected_sql = f"""SELECT pickup_at, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount FROM valid
                WHERE {HOLDOUT_FILTER} AND (payment_type = 2 OR payment_type = 1 AND tip_cents >= 0)"""
    result = predictions(
        queries.cash_tip_model(spark, extract), "predicted_tip", expected_sql, extract
    )

    card_trips = result.query("payment_type == 1")
    baseline = scalar(
        "median(tip_amount)",
        f"valid WHERE {TRAINING_FILTER} AND payment_type = 1 AND tip_cents >= 0",
        extract,
    )
    assert (card_trips.predicted_tip - card_trips.tip_amount).abs().mean() <= 0.8 * (
        card_trips.tip_amount - baseline
    ).abs().mean()


def test_card_payment_classifier_beats_base_rate(spark, extract):
    expected_sql = f"""SELECT pickup_at, pu_location_id, do_location_id, payment_type, tip_amount, total_amount FROM raw
                WHERE payment_type = 0 AND failed_rules = ['payment']
                   OR is_valid AND payment_type <= 2 AND {HOLDOUT_FILTER}"""
    result = predictions(
        queries.payment_code_recovery(spark, extract),
        "card_probability",
        expected_sql,
        extract,
    )

    labeled_trips = result.query("payment_type > 0")
    is_card = (labeled_trips.payment_type == 1).astype(float)
    baseline = scalar(
        "avg(2 - payment_type)",
        f"valid WHERE {TRAINING_FILTER} AND payment_type <= 2",
        extract,
    )
    assert (result.card_probability <= 1).all()
    assert ((labeled_trips.card_probability - is_card) ** 2).mean() <= 0.5 * (
        (is_card - baseline) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("train", "predict", "hidden"),
    [
        (
            trip_models.train_duration,
            trip_models.predict_duration,
            ("dropoff_at", "trip_duration_min", "seconds"),
        ),
        (
            trip_models.train_tips,
            trip_models.predict_tips,
            ("tip_amount", "tip_cents", "total_amount", "total_cents"),
        ),
        (trip_models.train_card_payment, trip_models.predict_card_payment, ()),
    ],
)
def test_predict_does_not_require_label_columns(
    spark, warehouse, odd_extract, train, predict, hidden
):
    trips = read_measured_trips(spark, odd_extract, *trip_models.SURCHARGES)
    train(warehouse, trips)
    assert (
        predict(
            warehouse, trips.drop("payment_type", "payment_method", *hidden)
        ).count()
        == trips.count()
    )


def test_effect_is_shrunk_by_prior_and_zero_for_unseen_categories(spark, warehouse):
    model = AdditiveModel("totals", (Term(("pu_location_id",), prior_rows=1),))
    test_trips = build_measured_trips(
        spark, [trip(pulocationid=location) for location in (1, 2, 3, None)]
    )
    with pytest.raises(LookupError):
        model.predict(warehouse, test_trips)

    train_trips = [trip(pulocationid=1, total_amount=10.0)] * 3 + [
        trip(pulocationid=2, total_amount=50.0)
    ]
    model.train(
        warehouse, build_measured_trips(spark, train_trips), F.col("total_amount")
    )

    assert rows(
        model.predict(warehouse, test_trips), "pu_location_id", "prediction"
    ) == [
        (None, 20.0),
        (1, 12.5),
        (2, 35.0),
        (3, 20.0),
    ]


def test_forecast_beats_previous_week_baseline(spark, city_extract):
    expected_sql = """
        WITH hourly AS (
            SELECT pulocationid AS id, date_trunc('hour', pickup_at) AS t, count(*) AS n FROM valid GROUP BY ALL
        )
        SELECT locationid, hour_start, coalesce(now.n, 0) AS actual_pickups, coalesce(earlier.n, 0) AS last_week_pickups
        FROM (SELECT locationid, TIMESTAMP '2023-03-01' + to_hours(unnest(range(168))) AS hour_start FROM zones)
        LEFT JOIN hourly now ON now.id = locationid AND now.t = hour_start
        LEFT JOIN hourly earlier ON earlier.id = locationid AND earlier.t = hour_start - INTERVAL 7 DAY"""
    result = predictions(
        queries.zone_demand_forecast(spark, city_extract),
        "forecast_pickups",
        expected_sql,
        city_extract,
    )

    baseline_error = ((result.last_week_pickups - result.actual_pickups) ** 2).sum()
    assert (
        (result.forecast_pickups - result.actual_pickups) ** 2
    ).sum() <= 0.95 * baseline_error
    assert result.forecast_pickups.sum() == pytest.approx(
        result.actual_pickups.sum(), rel=0.3
    )


def test_forecast_does_not_leak_future_data(spark, odd_extract):
    trips, zones = read_trips_and_zones(spark, odd_extract)
    start = date(2023, 1, 5)
    full_data_forecast, history_only_forecast = (
        forecast_week(df, zones, start).drop("actual_pickups")
        for df in (trips, trips.where(F.col("pickup_date") < start))
    )
    assert_same_rows(full_data_forecast, history_only_forecast)


def test_forecast_accounts_for_all_trips_in_demand_spike(spark):
    regular_trips = [trip(f"2023-01-{day:02} 08:00") for day in range(1, 29)] * 4
    trips = build_measured_trips(spark, regular_trips + [trip()] * 5000)
    forecast = forecast_week(
        trips, zone_rows(spark), date(2023, 1, 29), half_life_days=10**6
    )
    assert forecast.agg(F.sum("forecast_pickups")).first()[0] == pytest.approx(
        7 * 4 + 5000 / 4, rel=0.01
    )


def test_out_of_month_trips_count_towards_price_level_without_flagging_tariff_change(
    spark, city_extract
):
    days = queries.tariff_change_days(spark, city_extract).toPandas()
    assert days.trip_count.sum() == scalar(
        "count(*)", "valid WHERE ratecodeid = 1 AND fare_cents > 0", city_extract
    )
    assert list(days.pickup_date[days.is_change]) == [date(2023, 1, 9)]


def test_location_and_hour_effects_match_iterative_proportional_fitting(spark, extract):
    trips = select(
        "SELECT * FROM valid WHERE pu_location_id IS NOT NULL AND cents > 0", extract
    )
    cents, seconds = (
        trips.pivot_table(name, "pu_location_id", "pickup_hour", "sum", 0)
        for name in ("cents", "secs")
    )
    hour_factors = pd.Series(1.0, cents.columns)
    for _ in range(500):
        hour_factors = cents.sum() / (
            seconds.T @ (cents.sum(axis=1) / (seconds @ hour_factors))
        )
    hour_factors /= np.average(hour_factors, weights=seconds.sum())
    location_rates = 36 * cents.sum(axis=1) / (seconds @ hour_factors)

    result = (
        queries.zone_hour_effects(spark, extract).toPandas().sort_values(["kind", "id"])
    )

    assert list(result.id) == [*hour_factors.index, *location_rates.index]
    assert result.trip_count.sum() == 2 * len(trips)
    np.testing.assert_allclose(
        result.effect, [*hour_factors, *location_rates], rtol=1e-6
    )


def test_hours_without_shared_locations_are_normalized_independently(spark):
    fares = [(1, 1, 10.0), (1, 2, 30.0), (2, 5, 7.0)]
    trips = [
        trip(
            f"2023-01-10 0{hour}:00:00", 3600, pulocationid=location, total_amount=total
        )
        for location, hour, total in fares
    ]
    effects = rows(
        place_and_hour_effects(build_measured_trips(spark, trips)),
        "kind",
        "id",
        "round(effect, 6)",
    )
    assert effects[:3] == [("hour", 1, 0.5), ("hour", 2, 1.5), ("hour", 5, 1.0)]
    assert effects[3:] == [("location", 1, 20.0), ("location", 2, 7.0)]


def test_every_location_is_assigned_to_nearest_centroid(spark, extract):
    trips = select("SELECT * FROM valid WHERE pu_location_id IS NOT NULL", extract)
    counts = pd.crosstab(trips.pu_location_id, trips.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        queries.zone_profile_clusters(spark, extract)
        .toPandas()
        .set_index("pu_location_id")
        .sort_index()
    )

    assert result.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster_id).mean()
    assert (
        list(centroids.index) == list(result.drop_duplicates("cluster_id").index)
        and len(centroids) == 6
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-9)
    assert (result.centre_distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_hourly_profiles_are_assigned_to_same_cluster(spark):
    trips = [
        trip(f"2023-01-10 0{location % 2}:00:00", pulocationid=location)
        for location in range(8)
        for _ in range(location + 1)
    ]
    clusters = cluster_by_daily_rhythm(build_measured_trips(spark, trips), min_trips=1)
    assert rows(clusters, "pu_location_id", "cluster_id") == [
        (location, location % 2) for location in range(8)
    ]


def test_fit_tariff_recovers_coefficients_unless_features_are_collinear(spark):
    readings = [(1.0, 5), (2.0, 20), (7.0, 15), (4.0, 40)]
    metered_trips = [
        trip(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for miles, minutes in readings
    ]
    collinear_trips = [
        trip("2023-02-10 08:00:00", 300 * miles, trip_distance=miles)
        for miles, _ in readings
    ]
    assert rows(
        fit_tariff(
            build_measured_trips(spark, metered_trips + collinear_trips, "ratecodeid")
        )
    ) == [
        ("2023-01", 4, 3.0, 2.5, 0.5, 0.0),
        ("2023-02", 4, None, None, None, None),
    ]


def test_anomaly_scores_flag_outlier_meter_readings(spark):
    normal_trips = [
        trip(seconds=560 + 4 * i, fare_amount=9.5 + i / 20) for i in range(20)
    ]
    outliers = [
        trip(vendorid=7, fare_amount=90.0),
        trip(vendorid=8, seconds=9000),
        trip(vendorid=9, trip_distance=40.0),
    ]
    isolated_trip = trip(vendorid=6, pulocationid=None, trip_distance=150.0)

    scores = meter_anomaly_scores(
        build_measured_trips(
            spark, [*normal_trips, *outliers, isolated_trip], "vendorid", "ratecodeid"
        )
    )

    assert set(rows(scores, "vendorid", "is_suspect", "suspect_reading")) == {
        (1, False, None),
        (6, True, "duration"),
        (7, True, "fare"),
        (8, True, "duration"),
        (9, True, "distance"),
    }


def test_anomaly_scores_flag_most_stuck_meters_but_few_trips_overall(
    spark, city_extract
):
    scores = queries.meter_anomaly_scores(spark, city_extract).toPandas()
    assert len(scores) == scalar("count(*)", "valid", city_extract)
    assert scores.is_suspect.mean() < 0.02 and scores.filter(
        like="deviation"
    ).notna().all(axis=None)
    assert scores.is_suspect[
        scores.trip_distance_miles > 3 * scores.trip_duration_min + 10
    ].all()
    assert scores.is_suspect[scores.trip_duration_min > 600].mean() > 0.8
