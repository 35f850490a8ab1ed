"""Model training and scoring queries over the trips in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.anomalies import score_anomalies
from tripmart.models.demand import backtest_demand
from tripmart.models.duration import predict_durations
from tripmart.models.segments import segment_trips
from tripmart.models.tariff import fit_monthly_tariffs
from tripmart.models.tipping import predict_tipping
from tripmart.sources import inputs
from tripmart.staging.queries import staged_trips, materialize_staged_trips

# Trips picked up at or after this time are held out of training.
HOLDOUT_START = datetime(2024, 10, 1)


def meter_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective base charge and per-mile and per-minute prices.

    One row per month with at least 30 standard-rate trips. A change of tariff or units appears as a
    step change in the estimates.
    """
    return fit_monthly_tariffs(staged_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual durations for the holdout trips.

    One row per trip at or after ``cutoff``. Only features available at pickup are used, so the
    model can estimate arrival times.
    """
    feature_columns = (
        "pickup_hour",
        "pickup_weekend",
        "rate_code_name",
        "trip_distance",
    )
    trips = materialize_staged_trips(
        spark, data_dir, *feature_columns, "trip_duration_minutes"
    )
    return predict_durations(trips, inputs.zones(spark, data_dir), cutoff)


def tip_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted tip probability and actual outcome for each card-paid holdout trip.

    One row per card trip at or after ``cutoff``. Shows how well location, time and vendor explain
    tipping.
    """
    return predict_tipping(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir), cutoff
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the last four weeks.

    One row per zone and day, with a naive baseline forecast for comparison.
    """
    return backtest_demand(staged_trips(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to one of five segments by distance, duration and fare.

    One row per trip with finite feature values. Segments range from short to long trips, with
    boundaries learned from the data.
    """
    return segment_trips(staged_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for speed, fare, tip and route anomalies, and flag outliers for review.

    One row per trip, with the main contributing feature. Detects trips whose values pass validation
    individually but are anomalous in combination.
    """
    return score_anomalies(staged_trips(spark, data_dir), inputs.zones(spark, data_dir))
