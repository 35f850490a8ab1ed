"""Month-level and row-level diffs between the stored and expected fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, some, when

from tripmart.functions.keys import null_safe_hash, packed_key
from tripmart.months import Month
from tripmart.operators.frames import create_months_df, filter_months
from tripmart.schemas import FACT_SCHEMA, PERIOD_COLUMNS


def compare_facts(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return missing, surplus and changed trip counts per month, with the repair ``action``.

    Months are first compared by row count and checksum (the sum of row hashes). Only mismatched
    months are shuffled, and only as each row's id and hash. A trip that is stored twice counts as
    changed.
    """
    combined_df = expected_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.withColumn("is_stored", lit(True))
    )
    combined_df = combined_df.withColumn("values", null_safe_hash(FACT_SCHEMA.names))
    matching_months, mismatched_months = _compare_months(combined_df)
    zero_counts = dict.fromkeys(
        ["missing_trips", "surplus_trips", "changed_trips"], lit(0)
    )
    unchanged_df = create_months_df(
        combined_df.sparkSession, matching_months
    ).withColumns(zero_counts | {"action": lit("kept")})
    return _compare_trips(filter_months(combined_df, mismatched_months)).unionByName(
        unchanged_df
    )


def _compare_months(combined_df: DataFrame) -> tuple[list[Month], list[Month]]:
    """Split months into matching and mismatched lists by row count and checksum."""
    sign = when(col("is_stored"), 1).otherwise(-1)
    is_equal = (F.sum(sign) == 0) & (
        F.sum(col("values").cast("decimal(19,0)") * sign) == 0
    )
    matching_months, mismatched_months = [], []
    for *period, is_match in (
        combined_df.groupBy(*PERIOD_COLUMNS).agg(is_equal).collect()
    ):
        (matching_months if is_match else mismatched_months).append(Month(*period))
    return matching_months, mismatched_months


def _compare_trips(combined_df: DataFrame) -> DataFrame:
    is_stored = col("is_stored")
    row_hash = col("values")
    trips_df = combined_df.groupBy(*PERIOD_COLUMNS, packed_key(col("trip_id"))).agg(
        count_if(~is_stored).alias("wanted"),
        count_if(is_stored).alias("found"),
        (F.min(row_hash) != F.max(row_hash)).alias("differs"),
    )
    expected_count = col("wanted")
    stored_count = col("found")
    is_mismatch = col("differs") | (expected_count != stored_count)
    action = (
        when(~some(is_mismatch), "kept")
        .when(F.sum(expected_count) == 0, "emptied")
        .otherwise("rebuilt")
    )
    return trips_df.groupBy(*PERIOD_COLUMNS).agg(
        count_if(stored_count == 0).alias("missing_trips"),
        count_if(expected_count == 0).alias("surplus_trips"),
        count_if(is_mismatch & (expected_count > 0) & (stored_count > 0)).alias(
            "changed_trips"
        ),
        action.alias("action"),
    )
