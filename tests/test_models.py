"""Tests for model accuracy on holdout trips and for model invariants."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.support.compare import assert_same_table, run_sql
from tests.support.rows import make_month_records, record, make_staged_df, values
from tripmart.models import queries
from tripmart.models.anomalies import score_anomalies
from tripmart.models.demand import backtest_demand
from tripmart.models.duration import predict_durations
from tripmart.models.segments import MEASURES, segment_trips
from tripmart.models.tariff import fit_monthly_tariffs
from tripmart.models.tipping import predict_tipping
from tripmart.sql_text import load_sql

CUTOFF = queries.HOLDOUT_START
STAGED_TRIPS_SQL = load_sql("staged_trips")


def test_tariff_fit_recovers_fare_coefficients(spark):
    def make_metered_trip(miles, minutes):
        fare = 3 + 2.5 * miles + 0.25 * minutes
        return record(seconds=60 * minutes, trip_distance=miles, fare_amount=fare)

    trips_df = make_staged_df(
        spark, [make_metered_trip(1.0 + n % 7, 2 + n) for n in range(40)]
    )
    (tariff,) = fit_monthly_tariffs(trips_df).collect()
    assert tuple(tariff) == pytest.approx((2024, 1, 40, 3, 2.5, 0.25, 0), abs=1e-6)


@pytest.mark.parametrize(
    "trip",
    [
        lambda n: record(seconds=60 * n),
        lambda n: record(seconds=60 * n, trip_distance=n / 4),
        lambda n: record(
            seconds=60 * n, trip_distance=1.0 + n % 3, fare_amount=10.0 ** (10 * n)
        ),
    ],
    ids=["constant distance", "constant speed", "infinite fare"],
)
def test_tariff_fit_is_null_for_degenerate_input(spark, trip):
    tariffs_df = fit_monthly_tariffs(make_staged_df(spark, map(trip, range(1, 31))))
    assert values(tariffs_df, *tariffs_df.columns) == [
        (2024, 1, 30, None, None, None, None)
    ]


def test_duration_model_halves_median_baseline_error(spark, sample_dir):
    holdout_pdf = queries.trip_duration_model(spark, sample_dir).toPandas()
    mae = (holdout_pdf.predicted_minutes - holdout_pdf.actual_minutes).abs().mean()
    assert (
        mae
        <= (holdout_pdf.baseline_minutes - holdout_pdf.actual_minutes).abs().mean() / 2
    )


def test_every_holdout_trip_has_predicted_duration_in_range(spark, awkward_dir):
    trips_pdf = run_sql(STAGED_TRIPS_SQL, awkward_dir).to_pandas()
    is_holdout = trips_pdf.tpep_pickup_datetime >= CUTOFF
    holdout_pdf = queries.trip_duration_model(spark, awkward_dir).toPandas()
    assert sorted(holdout_pdf.trip_id) == sorted(trips_pdf.trip_id[is_holdout])
    assert holdout_pdf.predicted_minutes.between(1, 120).all()
    assert set(holdout_pdf.baseline_minutes) == {
        trips_pdf.trip_duration_minutes[~is_holdout].median()
    }


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    holdout_pdf = queries.tip_propensity_model(spark, sample_dir).toPandas()
    tipped = holdout_pdf.tipped == 1
    mean_rank = holdout_pdf.tip_probability.rank()[tipped].mean()
    assert (mean_rank - (tipped.sum() + 1) / 2) / (~tipped).sum() >= 0.68
    assert holdout_pdf.tip_probability.mean() == pytest.approx(tipped.mean(), abs=0.04)


def test_holdout_labels_do_not_leak_into_training(spark, zones):
    training_records = make_month_records(2024, 1, payment_type=1)

    def predict(**labels):
        holdout_record = record(
            CUTOFF, payment_type=1, vendorid=None, pulocationid=200, **labels
        )
        trips_df = make_staged_df(
            spark, [*training_records, holdout_record | {"trip_distance": 1e300}]
        )
        minutes = values(
            predict_durations(trips_df, zones, CUTOFF), "predicted_minutes"
        )
        return minutes + values(
            predict_tipping(trips_df, zones, CUTOFF), "tip_probability"
        )

    expected = pytest.approx([30, 1])
    assert predict(seconds=60, tip_amount=0.0) == expected
    assert predict(seconds=7000, tip_amount=9.0) == expected


def test_tip_model_distinguishes_arbitrary_vendor_ids(spark, zones):
    rows = [
        row | {"payment_type": 1}
        for vendor, tip in [(1, 0.0), (65, 5.0)]
        for month, count in [(1, 40), (12, 1)]
        for row in make_month_records(
            2024, month, count, vendorid=vendor, tip_amount=tip
        )
    ]
    scored_df = predict_tipping(make_staged_df(spark, rows), zones, CUTOFF)
    (_, untipped_score), (_, tipped_score) = values(
        scored_df, "tipped", "tip_probability"
    )
    assert untipped_score < 0.2 and tipped_score > 0.8


def test_predictions_are_null_without_training_data(spark, zones):
    trips_df = make_staged_df(spark, [record(CUTOFF, payment_type=1)])
    durations_df = predict_durations(trips_df, zones, CUTOFF)
    assert values(durations_df, "baseline_minutes", "predicted_minutes") == [
        (None, None)
    ]
    assert values(
        predict_tipping(trips_df, zones, CUTOFF), "tipped", "tip_probability"
    ) == [(1, None)]


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    forecast_pdf = queries.zone_demand_forecast(spark, large_sample_dir).toPandas()
    error = (forecast_pdf.forecast_trips - forecast_pdf.actual_trips).abs().sum()
    assert error < (forecast_pdf.naive_trips - forecast_pdf.actual_trips).abs().sum()
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(
        forecast_pdf.actual_trips.sum(), rel=0.2
    )


def test_forecast_reports_correct_actual_and_naive_counts(spark, data_dir):
    trips_pdf = run_sql(STAGED_TRIPS_SQL, data_dir).to_pandas()
    pickups = Counter(
        zip(trips_pdf.pulocationid, trips_pdf.tpep_pickup_datetime.dt.date)
    )
    holdout_start = max(day for _, day in pickups) - timedelta(27)
    expected = [
        (
            zone,
            day,
            pickups[zone, day],
            pickups[zone, holdout_start + timedelta(offset % 7 - 7)],
        )
        for zone in sorted({zone for zone, day in pickups if day < holdout_start})
        for offset, day in enumerate(holdout_start + timedelta(n) for n in range(28))
    ]
    forecast_df = queries.zone_demand_forecast(spark, data_dir)
    assert (
        values(forecast_df, "pulocationid", "full_date", "actual_trips", "naive_trips")
        == expected
    )
    assert all(
        0 <= forecast < np.inf for forecast in values(forecast_df, "forecast_trips")
    )


def test_forecast_recovers_weekly_seasonality_despite_gaps_and_holdout_spike(spark):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(112) if not 40 <= n < 60]
    counts = {day: 1 + day.weekday() for day in days} | {days[-1]: 500}
    trips_df = make_staged_df(
        spark, [record(day, 60 + n) for day in days for n in range(counts[day])]
    )
    forecast = values(backtest_demand(trips_df), "full_date", "forecast_trips")
    assert [count for _, count in forecast] == pytest.approx([1, 2, 3, 4, 5, 6, 7] * 4)


def distances_to_segment_means(segmented_pdf):
    """Return each trip's squared distance to every centroid and its assigned segment index."""
    log_measures = np.log(segmented_pdf[list(MEASURES)].astype(float))
    features = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    centroids = features.groupby(segmented_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.trip_distance.is_monotonic_increasing
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    return distances, segmented_pdf.segment.to_numpy() - 1


def test_trips_are_assigned_to_nearest_centroid(spark, data_dir):
    segmented_df = queries.trip_segments(spark, data_dir)
    finite_trips = run_sql(STAGED_TRIPS_SQL, data_dir).filter(
        pc.is_finite(pc.field("trip_distance"))
    )
    assert_same_table(
        segmented_df.drop("segment"), finite_trips.select(["trip_id", *MEASURES])
    )
    distances, labels = distances_to_segment_means(segmented_df.toPandas())
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def test_segments_explain_at_least_80_percent_of_variance(spark, sample_dir):
    distances, labels = distances_to_segment_means(
        queries.trip_segments(spark, sample_dir).toPandas()
    )
    assert distances[np.arange(len(labels)), labels].mean() <= 0.2 * len(MEASURES)


@pytest.mark.parametrize(
    ("distances", "expected"),
    [
        ([5.0] * 3, [1]),
        ([1.0, 9.0], [1, 2]),
        ([1.0] * 50 + [1.001, 1.002, 1.003, 90.0], [1, 2, 3, 4, 5]),
    ],
)
def test_uses_as_many_segments_as_distinct_points_allow(spark, distances, expected):
    records = [
        record(vendorid=n, trip_distance=miles) for n, miles in enumerate(distances)
    ]
    segmented_df = segment_trips(make_staged_df(spark, records))
    by_distance = values(
        segmented_df.dropDuplicates(["trip_distance"]), "trip_distance", "segment"
    )
    assert [segment for _, segment in by_distance] == expected


def test_injected_anomalies_are_flagged_with_correct_reason(spark, zones):
    rng = random.Random(5)

    def make_trip(vendor_id, miles, minutes_per_mile=5, **overrides):
        miles *= rng.uniform(0.9, 1.1)
        fare = 3 + 3 * miles
        tip = fare * rng.uniform(0, 0.25)
        defaults = {"trip_distance": miles, "fare_amount": fare, "tip_amount": tip}
        return record(
            seconds=60 * miles * minutes_per_mile,
            vendorid=vendor_id,
            **defaults | overrides
        )

    inliers = [make_trip(n, 2) for n in range(200)] + [
        make_trip(n, 12, dolocationid=30) for n in range(200)
    ]
    anomalies = {
        "speed": make_trip(-1, 12, minutes_per_mile=0.5, dolocationid=30),
        "fare": make_trip(-2, 2, fare_amount=60.0),
        "tip": make_trip(-3, 2, tip_amount=50.0),
        "route": make_trip(-4, 12),
    }
    trips_df = make_staged_df(spark, [*inliers, *anomalies.values()])
    flagged_df = (
        score_anomalies(trips_df, zones).where("needs_review").join(trips_df, "trip_id")
    )
    expected = {row["vendorid"]: reason for reason, row in anomalies.items()}
    assert dict(values(flagged_df, "vendorid", "main_reason")) == expected


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scores_pdf = queries.trip_anomaly_scores(spark, data_dir).toPandas()
    trips_pdf = run_sql(STAGED_TRIPS_SQL, data_dir).to_pandas()
    assert sorted(scores_pdf.trip_id) == sorted(trips_pdf.trip_id)
    assert np.isfinite(scores_pdf.anomaly_score).all()
