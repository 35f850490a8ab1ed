"""Trip duration prediction from distance, location and time features."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, floor, greatest, least, lit, log

from tripmart.functions.keys import trip_key
from tripmart.models.linear import (
    CONTEXT_FEATURES,
    fit_grouped_model,
    log_miles,
    split_by_cutoff,
    with_context_features,
)
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.rules import TRIP_RULES, TripRules

# Linear spline knots in log miles. The slope may change because longer trips use faster roads.
_KNOTS = {
    f"miles_beyond_{index}": knot for index, knot in enumerate((-3, 0, 1, 2, 3, 3.5))
}


def predict_durations(
    trips: DataFrame, zones: DataFrame, cutoff: datetime, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Train on trips before ``cutoff`` and predict durations for the remaining trips.

    The model is a ridge regression on log minutes, so location and time have multiplicative effects
    on duration. The baseline is the median training duration. If there are no training trips, both
    prediction and baseline are null.
    """
    spline_features = {
        name: greatest(log_miles() - knot, lit(0)) for name, knot in _KNOTS.items()
    }
    train_df, test_df = split_by_cutoff(
        with_context_features(trips, zones).withColumns(spline_features), cutoff
    )
    grouped_df = train_df.groupBy(
        *CONTEXT_FEATURES, floor(log_miles() * 2).alias("length")
    ).agg(
        count("*").alias("trips"),
        avg(log("trip_duration_minutes")).alias("label"),
        *[avg(name).alias(name) for name in _KNOTS],
    )
    model = fit_grouped_model(
        grouped_df, CONTEXT_FEATURES, list(_KNOTS), LinearRegression(), penalty=1.0
    )

    median_spec = {"median": Percentile("trip_duration_minutes", 0.5)}
    baseline = exact_percentiles(train_df, [], median_spec).first()["median"]
    if model is None:
        predicted = lit(None)
    else:
        min_minutes, max_minutes = (lit(bound) for bound in rules.minutes)
        predicted = least(greatest(exp(model.score()), min_minutes), max_minutes)
    return test_df.select(
        trip_key().alias("trip_id"),
        col("trip_duration_minutes").cast("double").alias("actual_minutes"),
        lit(baseline).cast("double").alias("baseline_minutes"),
        predicted.cast("double").alias("predicted_minutes"),
    )
