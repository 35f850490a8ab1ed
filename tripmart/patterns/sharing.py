"""Estimate how many rides could have been shared."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
)

from tripmart.functions.aggregates import sum_where
from tripmart.functions.calendar import period_columns
from tripmart.functions.clock import HOUR, SECOND, from_micros, micros, bucket_index
from tripmart.schemas import PERIOD_COLUMNS, PICKUP, ROUTE_COLUMNS


def sharing_potential(
    trips: DataFrame, max_seconds_apart: int = 300, seats: int = 6
) -> DataFrame:
    """Count shareable trips and their companion trips per month and pickup zone.

    Two trips are companions if they have the same route, start within ``max_seconds_apart``, and
    fit in one cab. They are counted as a difference of running totals per party size, so the cost
    stays linear on the busiest route. The window is partitioned by route and hour, with pickups
    near an hour boundary replicated into the adjacent partition.
    """
    tolerance = max_seconds_apart * SECOND
    pickup_micros = col("at")
    party_size = col("passenger_count")
    departures = (
        trips.groupBy(micros(col(PICKUP)).alias("at"), *ROUTE_COLUMNS, party_size)
        .agg(count("*").alias("trips"))
        .withColumn(
            "hour",
            explode(
                sequence(
                    bucket_index(pickup_micros - tolerance, HOUR),
                    bucket_index(pickup_micros + tolerance, HOUR),
                )
            ),
        )
    )
    route_window = Window.partitionBy("hour", *ROUTE_COLUMNS).orderBy(pickup_micros)
    upper_bound_window = route_window.rangeBetween(Window.unboundedPreceding, tolerance)
    lower_bound_window = route_window.rangeBetween(
        Window.unboundedPreceding, -tolerance - 1
    )

    def count_nearby_trips(max_party_size: int) -> Column:
        eligible_count = sum_where(party_size <= max_party_size, "trips")
        return eligible_count.over(upper_bound_window) - coalesce(
            eligible_count.over(lower_bound_window), lit(0)
        )

    counts_by_free_seats = array(
        lit(0), *[count_nearby_trips(free_seats) for free_seats in range(1, seats)]
    )
    self_match_count = (2 * party_size <= seats).cast("int")
    companion_count = (
        coalesce(get(counts_by_free_seats, seats - party_size), lit(0))
        - self_match_count
    )
    shareable_count = sum_where(col("companions") > 0, "trips")
    return (
        departures.withColumn("companions", companion_count)
        .filter(col("hour") == bucket_index(pickup_micros, HOUR))
        .withColumns(period_columns(from_micros(pickup_micros)))
        .groupBy(*PERIOD_COLUMNS, "pulocationid")
        .agg(
            F.sum("trips").alias("trips"),
            shareable_count.alias("shareable_trips"),
            F.sum(col("trips") * col("companions")).alias("companions"),
            (shareable_count / F.sum("trips")).alias("shareable_share"),
        )
    )
