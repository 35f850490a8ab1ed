"""Type 2 slowly changing dimension (SCD) for locations: one row per zone version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from tripmart.functions.calendar import pickup_date
from tripmart.operators.frames import create_df_from_rows
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.schemas import DATE, INT, build_schema

_ATTRIBUTES = ("version", "valid_from", "valid_to", "borough", "zone")


def build_zone_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from full zone lookup ``snapshots``, identified by ``valid_from``.

    A version spans consecutive snapshots that list the zone with the same borough and name.
    Duplicates within a snapshot resolve to the highest ``entry_id``. Null dates are unbounded.
    """
    dates = [
        day for (day,) in snapshots.select("valid_from").distinct().orderBy(1).collect()
    ]
    validity_ranges = create_df_from_rows(
        snapshots.sparkSession,
        zip(range(len(dates)), dates, [*dates[1:], None]),
        build_schema(edition=INT, valid_from=DATE, valid_to=DATE),
    )
    latest_names = max_by(struct("borough", col("zone_name").alias("zone")), "entry_id")
    deduplicated = snapshots.groupBy("locationid", "valid_from").agg(
        latest_names.alias("names")
    )

    zone_window = Window.partitionBy("locationid").orderBy("edition")
    expected_prev = struct((col("edition") - 1).alias("edition"), "names")
    is_unchanged = (
        lag(struct("edition", "names")).over(zone_window).eqNullSafe(expected_prev)
    )
    return (
        join_null_safe(deduplicated, broadcast(validity_ranges), ["valid_from"])
        .withColumn("is_new", ~is_unchanged)
        .withColumn("version", count_if("is_new").over(zone_window).cast("int"))
        .groupBy("locationid", "version", "names.borough", "names.zone")
        .agg(
            min_by("valid_from", "edition").alias("valid_from"),
            max_by("valid_to", "edition").alias("valid_to"),
        )
    )


def with_zones_as_of_pickup(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Join pickup and dropoff zone versions as of the pickup date, with nulls where unmatched."""
    trips = fact.withColumn("full_date", pickup_date())
    columns = ["trip_id", "full_date"]
    history = broadcast_if_small(history)
    as_of_date = col("full_date")
    for role in ("pickup", "dropoff"):
        role_columns = [f"{role}_{name}" for name in _ATTRIBUTES]
        versions = history.select("locationid", *_ATTRIBUTES).toDF(
            f"{role}_key", *role_columns
        )
        join_condition = (
            (col(f"{role}_location_id") == col(f"{role}_key"))
            & coalesce(col(f"{role}_valid_from") <= as_of_date, lit(True))
            & coalesce(as_of_date < col(f"{role}_valid_to"), lit(True))
            & as_of_date.isNotNull()
        )
        trips = trips.join(versions, join_condition, "left")
        columns += [f"{role}_location_id", *role_columns]
    return trips.select(*columns)
