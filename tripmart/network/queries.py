"""Zone graph queries over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.network.paths import find_fastest_paths
from tripmart.network.rank import flow_rank
from tripmart.network.regions import detect_travel_regions
from tripmart.sources import inputs
from tripmart.staging.queries import staged_trips


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank to estimate the long-run distribution of cabs.

    Returns one row per zone with trips. Unlike a dropoff count, the score models cab movement
    across consecutive trips.
    """
    return flow_rank(staged_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full zone-to-zone travel time matrix.

    Returns one row per zone pair reachable through observed routes, including pairs with no direct
    trips.
    """
    return find_fastest_paths(staged_trips(spark, data_dir))


def zone_travel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into regions by travel pattern, as an alternative to boroughs.

    Returns one row per zone that has trips to or from another zone.
    """
    return detect_travel_regions(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
