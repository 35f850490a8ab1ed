"""Detection of trips affected by daylight saving time (DST) transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    convert_timezone,
    explode,
    expr,
    flatten,
    lit,
    size,
    transform,
    when,
)

from tripmart.functions.clock import whole_seconds
from tripmart.functions.measures import metered_minutes, metered_seconds
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS, SOURCE_PERIOD_COLUMNS
from tripmart.staging.conform import conform


def find_dst_affected_trips(
    raw: DataFrame, time_zone: str, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Return records that have a nonexistent or ambiguous local time, or span a DST transition.

    ``true_minutes`` is the shortest non-negative candidate duration, or the maximum if all are
    negative. ``effect`` shows whether using it would change the result of the duration rule.
    Requires no shuffle.
    """
    pickup_offsets = col("pickup_offsets")
    dropoff_offsets = col("dropoff_offsets")
    finding = (
        when(size(pickup_offsets) * size(dropoff_offsets) == 0, "skipped_time")
        .when(size(pickup_offsets) * size(dropoff_offsets) > 1, "ambiguous_time")
        .when(pickup_offsets != dropoff_offsets, "crosses_change")
    )
    candidate_durations = flatten(
        transform(
            pickup_offsets,
            lambda a: transform(dropoff_offsets, lambda b: metered_seconds() + a - b),
        )
    )
    non_negative_durations = F.filter(candidate_durations, lambda seconds: seconds >= 0)
    wall_minutes = col("wall_minutes")
    true_minutes = col("true_minutes")
    effect = (
        when(
            true_minutes.between(*rules.minutes)
            == wall_minutes.between(*rules.minutes),
            "none",
        )
        .when(true_minutes.between(*rules.minutes), "wrongly_rejected")
        .when(true_minutes.isNotNull(), "wrongly_accepted")
    )
    return (
        conform(raw)
        .dropna(subset=[PICKUP, DROPOFF])
        .withColumn("pickup_offsets", _utc_offsets(col(PICKUP), time_zone))
        .withColumn("dropoff_offsets", _utc_offsets(col(DROPOFF), time_zone))
        .select(
            *SOURCE_PERIOD_COLUMNS,
            "vendorid",
            PICKUP,
            DROPOFF,
            *ROUTE_COLUMNS,
            # Drop rows with explode; the optimizer would rewrite a filter to recompute the offsets.
            explode(array_compact(array(finding))).alias("finding"),
            metered_minutes().alias("wall_minutes"),
            (
                coalesce(
                    array_min(non_negative_durations), array_max(candidate_durations)
                )
                / 60
            ).alias("true_minutes"),
        )
        .withColumns({"distorted": wall_minutes != true_minutes, "effect": effect})
    )


def _utc_offsets(local_time: Column, time_zone: str) -> Column:
    """Return an array of the zero, one or two valid UTC offsets for ``local_time``, in seconds.

    The candidates are the offsets one day before and one day after. A candidate is valid if it was
    in effect at the UTC instant it implies.
    """

    def get_offset_at(utc: Column) -> Column:
        local = convert_timezone(lit("UTC"), lit(time_zone), utc)
        return whole_seconds(local) - whole_seconds(utc)

    day = expr("INTERVAL 1 DAY")
    second = expr("INTERVAL 1 SECOND")
    candidates = array_distinct(
        array(get_offset_at(local_time - day), get_offset_at(local_time + day))
    )
    return F.filter(
        candidates, lambda offset: get_offset_at(local_time - offset * second) == offset
    )
