"""The compact staging format, for consumers of the legacy monthly load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from tripmart.functions.calendar import day_of_week, period_columns, weekend_flag
from tripmart.functions.casts import to_integer
from tripmart.functions.labels import PAYMENT_LABELS, RATE_LABELS, decode
from tripmart.functions.measures import exact_minutes, trip_ratios
from tripmart.functions.predicates import all_of, in_range
from tripmart.operators.frames import project_to_schema
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import COMPACT_SCHEMA, PICKUP, SHORT
from tripmart.staging.conform import conform
from tripmart.staging.validity import trip_checks


def stage_compact(raw_df: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Return valid raw records with narrow integer types, without a shuffle.

    Unlike the staged table, the result has no key, keeps duplicates, numbers weekdays from
    Monday = 0, keeps fractional seconds in the duration, and leaves unknown codes unlabeled.
    """
    pickup = col(PICKUP)
    duration_minutes = col("trip_duration")
    checks = trip_checks(rules) | {
        "duration": in_range(duration_minutes, *rules.minutes)
    }
    valid_df = (
        conform(raw_df)
        .withColumn("trip_duration", exact_minutes())
        .filter(all_of(checks.values()))
    )
    unvalidated_code_columns = ("vendorid", "ratecodeid", "payment_type")
    derived_columns = {
        "pickup_hour": hour(pickup),
        "pickup_dayofweek": day_of_week(pickup, monday_first=True),
        "pickup_weekend": weekend_flag(pickup),
        "rate_code_name": decode(col("ratecodeid"), RATE_LABELS),
        "payment_type_name": decode(col("payment_type"), PAYMENT_LABELS),
        **{name: to_integer(col(name), SHORT) for name in unvalidated_code_columns},
        **trip_ratios(duration_minutes),
        **period_columns(pickup),
    }
    return valid_df.select(project_to_schema(COMPACT_SCHEMA, derived_columns))
