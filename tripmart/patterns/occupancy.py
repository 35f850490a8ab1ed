"""Concurrent cab occupancy and wait times until the next pickup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lead,
    least,
    posexplode,
    sequence,
    struct,
)

from tripmart.functions.clock import (
    HOUR,
    from_micros,
    micros,
    seconds_between,
    bucket_index,
)
from tripmart.functions.keys import trip_key
from tripmart.operators.asof import join_asof_forward
from tripmart.schemas import DROPOFF, NATURAL_KEY, PICKUP, ROUTE_COLUMNS


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each day's peak concurrent trips, when the peak first occurred, and occupied hours.

    Trips are split at hour boundaries, so each hour starts from zero and the sweep line can process
    it independently. Starts and ends are first aggregated into a net change per timestamp.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    hourly_segments = (
        trips.select(
            micros(col(PICKUP)).alias("start"), micros(col(DROPOFF)).alias("end")
        )
        .withColumn(
            "hour",
            explode(sequence(bucket_index(start, HOUR), bucket_index(end - 1, HOUR))),
        )
        .select(
            hour,
            greatest(start, hour * HOUR).alias("start"),
            least(end, (hour + 1) * HOUR).alias("end"),
        )
    )
    net_changes = (
        hourly_segments.select(
            hour, posexplode(array(start, end)).alias("is_end", "instant")
        )
        .groupBy("instant", "hour")
        .agg(F.sum(1 - 2 * col("is_end")).alias("change"))
    )
    hour_window = Window.partitionBy("hour").orderBy("instant")
    occupancy = net_changes.select(
        "instant",
        F.sum("change").over(hour_window).alias("under_way"),
        (lead("instant").over(hour_window) - col("instant")).alias("lasts"),
    )
    peak = F.max(struct("under_way", (-col("instant")).alias("earliness")))
    return (
        occupancy.filter(col("under_way") > 0)
        .groupBy(from_micros(col("instant")).cast("date").alias("full_date"))
        .agg(
            peak["under_way"].alias("peak_trips"),
            from_micros(-peak["earliness"]).alias("peak_at"),
            F.sum(col("lasts") / HOUR * col("under_way")).alias("occupied_hours"),
        )
    )


def waits_for_next_pickup(trips: DataFrame) -> DataFrame:
    """Return the next pickup in each trip's dropoff zone, with no limit on the wait time."""
    # Shuffle the natural key, which is a third the size of its hash.
    arrivals = trips.select(*NATURAL_KEY)
    # Swap the pickup and dropoff columns so that pickups line up with the arrivals' join keys.
    column_swaps = dict(
        zip(
            (PICKUP, DROPOFF, *ROUTE_COLUMNS),
            (DROPOFF, PICKUP, *reversed(ROUTE_COLUMNS)),
        )
    )
    swapped_columns = [column_swaps.get(name, name) for name in NATURAL_KEY]
    pickups = arrivals.toDF(*swapped_columns)
    pickup_id = trip_key(swapped_columns)
    return join_asof_forward(
        arrivals, pickups, "dolocationid", DROPOFF, "trip_id", pickup_id
    ).select(
        trip_key().alias("trip_id"),
        "dolocationid",
        DROPOFF,
        col("next.trip_id").alias("next_trip_id"),
        seconds_between(col(DROPOFF), col("next")[DROPOFF]).alias("wait_seconds"),
    )
