"""Estimate the effective meter tariff for each month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
)

from tripmart.functions.casts import is_finite
from tripmart.functions.labels import STANDARD_RATE
from tripmart.schemas import PERIOD_COLUMNS

# If 1 - r ** 2 is below this, miles and minutes are too collinear to estimate separate rates.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariffs(
    trips: DataFrame, min_trips: int = 30, max_miles: float = 100
) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` by least squares.

    Uses only standard-rate trips up to ``max_miles``; longer ones are meter faults. A single
    aggregation computes each month's central moments, which give a closed-form solution. The fit
    is null if the solution is not unique or a fare is infinite.
    """
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    fare = "fare_amount"
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    ) & is_finite(F.max(fare))
    divisor = when(is_solvable, determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    base_fare = avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)
    residual_variance = (
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        trips.filter((col("ratecodeid") == STANDARD_RATE) & (col(miles) <= max_miles))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            when(is_solvable, sqrt(greatest(residual_variance, lit(0)))).alias("rmse"),
        )
        .filter(col("trips") >= min_trips)
    )
