"""Derived trip measures. Null inputs and division by zero return null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from tripmart.functions.clock import seconds_between, whole_seconds
from tripmart.schemas import DROPOFF, PICKUP


def metered_seconds() -> Column:
    """Return the trip duration after truncating both timestamps to whole seconds."""
    return whole_seconds(col(DROPOFF)) - whole_seconds(col(PICKUP))


def metered_minutes() -> Column:
    return metered_seconds() / 60


def exact_minutes() -> Column:
    """Return the trip duration in minutes with sub-second precision."""
    return seconds_between(col(PICKUP), col(DROPOFF)) / 60


def revenue() -> Column:
    """Sum the fare, extra and tip. Taxes and tolls are excluded as pass-through charges."""
    return col("fare_amount").cast("double") + col("extra") + col("tip_amount")


def trip_ratios(duration_minutes: Column) -> dict[str, Column]:
    """Compute a trip's tip rate, fare per mile, fare per minute and average speed."""
    return {
        "tip_rate": try_divide("tip_amount", "fare_amount"),
        "fare_per_mile": try_divide("fare_amount", "trip_distance"),
        "fare_per_minute": try_divide("fare_amount", duration_minutes),
        "avg_speed_mph": try_divide("trip_distance", duration_minutes / 60),
    }
