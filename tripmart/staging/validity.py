"""Validation rules for raw records, shared by staging and its audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, struct, year

from tripmart.functions.labels import concat_flag_names
from tripmart.functions.measures import metered_minutes
from tripmart.functions.predicates import all_of, fails, in_range
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.session import built_once
from tripmart.staging.conform import conform


@built_once
def trip_checks(rules: TripRules) -> dict[str, Column]:
    """Map rule names to predicates over conformed rows. Missing values can make a check null."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    return {
        "timestamps": pickup.isNotNull() & dropoff.isNotNull(),
        "chronology": pickup < dropoff,
        "passengers": col("passenger_count").between(*rules.passengers),
        "distance": col("trip_distance") > 0,
        "fare": col("fare_amount") > 0,
        "total": col("total_amount") > 0,
        "duration": in_range(metered_minutes(), *rules.minutes),
        "pickup_zone": col("pulocationid").between(*rules.zones),
        "dropoff_zone": col("dolocationid").between(*rules.zones),
        "period": (year(pickup) == col("source_year"))
        & (month(pickup) == col("source_month")),
    }


def get_valid_records(
    raw: DataFrame, rules: TripRules = TRIP_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return conformed records that pass every check. Duplicates are not removed."""
    return conform(raw, keep).filter(all_of(trip_checks(rules).values()))


def get_out_of_month_records(
    raw: DataFrame, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Return conformed records that are valid except for a pickup outside their source month."""
    checks = dict(trip_checks(rules))
    in_source_month = checks.pop("period")
    return conform(raw).filter(~in_source_month & all_of(checks.values()))


def get_rejected_records(raw: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Return invalid raw records unchanged, with the failed checks listed in ``reasons``."""
    checks = trip_checks(rules)
    reasons = concat_flag_names({name: fails(check) for name, check in checks.items()})
    return (
        conform(raw.withColumn("_as_received", struct("*")), keep=["_as_received"])
        .filter(fails(all_of(checks.values())))
        .select("_as_received.*", reasons.alias("reasons"))
    )
