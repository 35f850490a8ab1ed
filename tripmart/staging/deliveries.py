"""Merge and diff monthly files reissued by the publisher.

A *delivery* is all rows with the same source month and ``delivered_at``. It is newer than that
month's original file, which has a null ``delivered_at`` wherever versions are combined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from tripmart.functions.calendar import period_columns
from tripmart.functions.keys import trip_key
from tripmart.functions.labels import concat_flag_names
from tripmart.operators.frames import collect_months, filter_months
from tripmart.operators.joins import join_null_safe, materialize_lookup, union_all
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import (
    DELIVERED_AT,
    MEASURES,
    PERIOD_COLUMNS,
    PICKUP,
    SOURCE_PERIOD_COLUMNS,
)
from tripmart.staging.conform import conform
from tripmart.staging.trips import DEDUP_ORDER, DEDUP_KEY
from tripmart.staging.validity import get_valid_records


def get_latest_deliveries(reissued_df: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery for each source month."""
    latest_times_df = reissued_df.groupBy(*SOURCE_PERIOD_COLUMNS).agg(
        F.max(DELIVERED_AT).alias(DELIVERED_AT)
    )
    latest_df = reissued_df.join(
        broadcast(latest_times_df), [*SOURCE_PERIOD_COLUMNS, DELIVERED_AT], "left_semi"
    )
    return latest_df.select(*reissued_df.columns)


def merge_versions(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert staged deliveries into stored trips, keeping the latest version of each trip.

    ``versions`` lists the deliveries that contained the trip, with a null for the original file.
    Treating it as a set makes the merge idempotent and independent of delivery order.

    The result is clustered by month for writing. Rows are shuffled with their natural key, and its
    hash, ``trip_id``, is recomputed after the last shuffle.
    """
    default_versions = array(DELIVERED_AT)
    combined_df = stored_df.withColumn(
        "versions", coalesce("versions", default_versions)
    ).unionByName(updates_df.withColumn("versions", default_versions))
    value_columns = stored_df.drop(
        "trip_id", *DEDUP_KEY, DELIVERED_AT, "versions"
    ).columns
    merged_df = combined_df.groupBy(*DEDUP_KEY).agg(
        F.max(struct(DELIVERED_AT, *value_columns)).alias("latest"),
        sort_array(array_distinct(flatten(collect_list("versions")))).alias("versions"),
    )
    clustered_df = merged_df.select(*DEDUP_KEY, "latest.*", "versions").hint(
        "rebalance", *PERIOD_COLUMNS
    )
    return clustered_df.withColumn("trip_id", trip_key()).select(*stored_df.columns)


def diff_deliveries(
    raw_df: DataFrame, reissued_df: DataFrame, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Return the trips each delivery adds, removes or amends relative to the previous version.

    Each record is used in at most two comparisons: as the new side of its own delivery and the old
    side of the next. A single aggregation then deduplicates both sides.
    """
    versions_df = materialize_lookup(_build_version_history(reissued_df), "versions")
    originals_df = filter_months(
        raw_df,
        collect_months(versions_df, SOURCE_PERIOD_COLUMNS),
        SOURCE_PERIOD_COLUMNS,
    )
    combined_df = union_all(
        [conform(originals_df), conform(reissued_df, keep=[DELIVERED_AT])]
    )
    comparison_sides = array(
        struct(col(DELIVERED_AT).alias("compared_at"), lit(True).alias("is_new")),
        struct(col("replaced_at").alias("compared_at"), lit(False).alias("is_new")),
    )
    dedup_struct = struct(*DEDUP_ORDER)
    valid_df = get_valid_records(combined_df, rules, keep=[DELIVERED_AT])
    pairs_df = (
        join_null_safe(valid_df, versions_df, [*SOURCE_PERIOD_COLUMNS, DELIVERED_AT])
        .select(*DEDUP_KEY, *MEASURES, inline(comparison_sides))
        .filter(col("compared_at").isNotNull())
        .groupBy(*DEDUP_KEY, "compared_at")
        .agg(
            F.max(when(~col("is_new"), dedup_struct)).alias("old"),
            F.max(when(col("is_new"), dedup_struct)).alias("new"),
        )
    )

    old, new = col("old"), col("new")
    changed_columns = concat_flag_names(
        {
            name: ~old[name].cast("float").eqNullSafe(new[name].cast("float"))
            for name in MEASURES
        }
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_columns.isNotNull(), "amended")
    )
    return (
        pairs_df.withColumns({"change_type": change_type, **period_columns(PICKUP)})
        .filter(col("change_type").isNotNull())
        .select(
            *PERIOD_COLUMNS,
            col("compared_at").alias(DELIVERED_AT),
            trip_key().alias("trip_id"),
            "change_type",
            when(col("change_type") == "amended", changed_columns).alias(
                "changed_columns"
            ),
            old["total_amount"].cast("float").alias("old_total"),
            new["total_amount"].cast("float").alias("new_total"),
        )
    )


def _build_version_history(reissued_df: DataFrame) -> DataFrame:
    """Return one row per version of each reissued month, with its ``replaced_at`` timestamp."""
    versions_with_original = explode(array(col(DELIVERED_AT), lit(None))).alias(
        DELIVERED_AT
    )
    delivery_window = Window.partitionBy(*SOURCE_PERIOD_COLUMNS).orderBy(DELIVERED_AT)
    return (
        reissued_df.select(*SOURCE_PERIOD_COLUMNS, versions_with_original)
        .distinct()
        .withColumn("replaced_at", lead(DELIVERED_AT).over(delivery_window))
    )
