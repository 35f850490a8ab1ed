"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.estimates.sampling import stratified_sample
from tripmart.estimates.sketches import (
    estimate_distinct_counts,
    frequent_routes,
    monthly_quantiles,
)
from tripmart.functions.keys import trip_key
from tripmart.schemas import NATURAL_KEY, PERIOD_COLUMNS, PICKUP
from tripmart.sources import inputs
from tripmart.staging.queries import staged_trips, materialize_staged_trips
from tripmart.star.zones import with_pickup_borough


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts in the raw layer without deduplicating it.

    Returns one row per source month, one per year and one for the whole table, as a cheap measure
    of duplication.
    """
    return estimate_distinct_counts(inputs.raw_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of fare, distance, duration and speed per month and borough.

    Returns one row per month, borough and measure. Sketches need a single pass, whereas exact
    percentiles need several shuffles.
    """
    return monthly_quantiles(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes (heavy hitters) in each year's raw files.

    Returns one row per year and route with at least 0.2% of that year's rows, valid or not. These
    are also the keys that cause join skew.
    """
    return frequent_routes(inputs.raw_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Take a weighted 1% sample of trips, stratified by month and pickup borough.

    Returns one row per sampled trip, for quick exploration, and covers every stratum. Weighted sums
    estimate the population totals, and the sample is deterministic for a given seed.
    """
    strata = [*PERIOD_COLUMNS, "pickup_borough"]
    trips_df = materialize_staged_trips(
        spark, data_dir, *PERIOD_COLUMNS, "trip_distance", "total_amount"
    )
    trips_df = with_pickup_borough(trips_df, inputs.zones(spark, data_dir))
    return stratified_sample(
        trips_df, strata, NATURAL_KEY, one_in=100, seed=seed
    ).select(
        trip_key().alias("trip_id"),
        *strata,
        PICKUP,
        "trip_distance",
        "total_amount",
        "weight"
    )
