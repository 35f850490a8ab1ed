"""Trip pattern queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.patterns.occupancy import daily_peaks, waits_for_next_pickup
from tripmart.patterns.resends import find_resend_groups
from tripmart.patterns.sharing import sharing_potential
from tripmart.staging.queries import staged_trips, materialize_staged_trips


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrently occupied cabs, a lower bound on fleet size.

    One row per day with at least one trip in progress.
    """
    return daily_peaks(staged_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each dropoff to the next pickup in the same zone.

    One row per trip. The next trip and wait time are null if no pickup follows.
    """
    return waits_for_next_pickup(staged_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips starting within five minutes of another on the same route, per month and zone.

    This estimates ride-sharing potential, so only parties that fit in one cab together count.
    """
    return sharing_potential(staged_trips(spark, data_dir))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged records that represent the same trip resent with shifted timestamps.

    One row per group member. Their keys differ, so deduplication misses them and they are
    double-counted.
    """
    return find_resend_groups(
        materialize_staged_trips(spark, data_dir, "trip_distance")
    )
