"""Monthly data profiling for setting thresholds and detecting distribution drift."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import IntegralType

from tripmart.functions.aggregates import sum_where
from tripmart.functions.casts import nan_to_null
from tripmart.operators.frames import create_df_from_rows, collect_months
from tripmart.operators.histograms import magnitude_band, value_counts
from tripmart.operators.joins import union_all
from tripmart.operators.running import with_running_totals
from tripmart.schemas import (
    BOOLEAN,
    INT,
    MEASURES,
    PERIOD_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_PERIOD_COLUMNS,
    STRING,
    build_schema,
)
from tripmart.scratch import materialize

PROFILED_COLUMNS = ("vendorid", "ratecodeid", *ROUTE_COLUMNS, "payment_type", *MEASURES)
DRIFT_MEASURES = ("trip_distance", "fare_amount", "trip_duration_minutes")

# Maps a month to each comparison in which it is the earlier or later period.
_MONTH_PAIRS_SCHEMA = build_schema(
    year=INT,
    month=INT,
    is_later=BOOLEAN,
    later_year=INT,
    later_month=INT,
    previous_period=STRING,
)


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return null, zero, negative and distinct counts, min and max per source month and column."""
    column_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    # Count integer columns separately, as a double cannot represent every 64-bit value exactly.
    integer_columns = [
        name for name in columns if isinstance(column_types[name], IntegralType)
    ]
    fractional_columns = [name for name in columns if name not in integer_columns]
    counts_df = union_all(
        value_counts(raw_df, SOURCE_PERIOD_COLUMNS, column_group).withColumn(
            "value", nan_to_null(col("value").cast("double"))
        )
        for column_group in (integer_columns, fractional_columns)
        if column_group
    )
    value = col("value")
    return counts_df.groupBy(*SOURCE_PERIOD_COLUMNS, "column_name").agg(
        F.sum("copies").alias("row_count"),
        sum_where(value.isNull(), "copies").alias("missing"),
        sum_where(value == 0, "copies").alias("zeros"),
        sum_where(value < 0, "copies").alias("negatives"),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def monthly_drift(
    trips_df: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute each month's exact Kolmogorov-Smirnov distance from the previous non-empty month.

    A change of units passes every quality gate but shows up as a spike in this distance.
    """
    counts_df = materialize(
        value_counts(trips_df, PERIOD_COLUMNS, measures), "monthly-histograms"
    )
    month_pair_rows = [
        (*month, month == later, *later, str(earlier))
        for earlier, later in pairwise(collect_months(counts_df))
        for month in (earlier, later)
    ]
    group_keys = ["later_year", "later_month", "column_name", "previous_period"]
    histograms_df = (
        counts_df.join(
            broadcast(
                create_df_from_rows(
                    trips_df.sparkSession, month_pair_rows, _MONTH_PAIRS_SCHEMA
                )
            ),
            list(PERIOD_COLUMNS),
        )
        .groupBy(*group_keys, "value")
        .agg(
            sum_where(col("is_later"), "copies").alias("later"),
            sum_where(~col("is_later"), "copies").alias("earlier"),
        )
    )
    bucket = magnitude_band(col("value"))
    cumulative_df = with_running_totals(
        histograms_df, group_keys, "value", bucket, ["later", "earlier"]
    )
    later_cdf = col("later_running") / col("later_total")
    earlier_cdf = col("earlier_running") / col("earlier_total")
    cdf_diff = F.abs(later_cdf - earlier_cdf)
    return (
        cumulative_df.groupBy(*group_keys)
        .agg(F.max("later_total"), F.max("earlier_total"), F.max(cdf_diff))
        .toDF(
            *PERIOD_COLUMNS,
            "measure",
            "previous_period",
            "trips",
            "previous_trips",
            "max_gap"
        )
    )
