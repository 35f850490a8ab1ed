"""Audits of records dropped during staging and of discrepancies in staged amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    nanvl,
    size,
    struct,
    when,
    zeroifnull,
)

from tripmart.functions.aggregates import sum_where
from tripmart.functions.calendar import period_columns
from tripmart.functions.casts import is_finite, nan_to_null
from tripmart.functions.keys import trip_key
from tripmart.functions.labels import concat_flag_names
from tripmart.functions.measures import revenue
from tripmart.functions.predicates import all_of, fails
from tripmart.operators.joins import join_lookup, union_all
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import (
    DROPOFF,
    MEASURES,
    PERIOD_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    SOURCE_PERIOD_COLUMNS,
)
from tripmart.scratch import materialize
from tripmart.staging.conform import conform
from tripmart.staging.trips import DEDUP_ORDER, DEDUP_KEY, deduplicate_trips, enrich
from tripmart.staging.validity import trip_checks, get_valid_records

# All components of the billed total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

HALF_CENT = 0.005


def rejection_rates(raw: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Count rows failing each rule, and rows failing only that rule, per source month and vendor."""
    checks = trip_checks(rules)
    group_columns = [*SOURCE_PERIOD_COLUMNS, "vendorid"]
    failure_patterns = (
        conform(raw)
        .groupBy(
            *group_columns,
            *[fails(check).alias(rule) for rule, check in checks.items()],
        )
        .count()
        .withColumn("broken_rules", sum(col(rule).cast("int") for rule in checks))
    )
    is_only_failure = col("broken_rules") == 1
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            F.sum("count").alias("raw_rows"),
            sum_where(col(rule), "count").alias("failed_rows"),
            sum_where(col(rule) & is_only_failure, "count").alias("only_failure_rows"),
        )
        for rule in checks
    ]
    return (
        failure_patterns.groupBy(*group_columns)
        .agg(array(*rule_metrics).alias("rules"))
        .select(*group_columns, inline("rules"))
        .filter(col("failed_rows") > 0)
        .withColumn("failure_rate", col("failed_rows") / col("raw_rows"))
    )


def rule_impact(
    raw: DataFrame, proposed: TripRules, current: TripRules = TRIP_RULES
) -> DataFrame:
    """Compare monthly staged trips and revenue under two rule sets, including trips gained and lost.

    Rules can also change which duplicate is kept, so both sets are deduplicated in a single shuffle.
    """
    rule_sets = {"current": current, "proposed": proposed}
    validity_flags = {
        name: all_of(trip_checks(rules).values()) for name, rules in rule_sets.items()
    }
    candidate = struct(*DEDUP_ORDER, revenue().alias("revenue"))
    return (
        conform(raw)
        .withColumns(validity_flags)
        .filter(col("current") | col("proposed"))
        .groupBy(*DEDUP_KEY)
        .agg(*[F.max(when(col(name), candidate)).alias(name) for name in rule_sets])
        .withColumns(period_columns(PICKUP))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            *[count(name).alias(f"{name}_trips") for name in rule_sets],
            count_if(isnull("current")).alias("gained_trips"),
            count_if(isnull("proposed")).alias("lost_trips"),
            *[F.sum(f"{name}.revenue").alias(f"{name}_revenue") for name in rule_sets],
        )
    )


def find_duplicate_trips(raw: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Return trips with multiple valid records, and the measures that differ between the records.

    Partial aggregation merges identical records, so the single shuffle moves only distinct versions.
    """

    def has_conflicting_values(name: str) -> Column:
        return size(array_distinct(f"versions.{name}")) > 1

    # Add 0 to normalize -0.0 to 0.0; collect_set treats them as distinct inside structs.
    version = struct(*[(col(name) + 0).alias(name) for name in MEASURES])
    return (
        get_valid_records(raw, rules)
        .groupBy(*DEDUP_KEY)
        .agg(count("*").alias("copies"), collect_set(version).alias("versions"))
        .filter(col("copies") > 1)
        .withColumns(period_columns(PICKUP))
        .select(
            trip_key().alias("trip_id"),
            *PERIOD_COLUMNS,
            "copies",
            size("versions").cast("long").alias("versions"),
            concat_flag_names(
                {name: has_conflicting_values(name) for name in MEASURES}
            ).alias("differing_columns"),
            array_max("versions.total_amount").alias("kept_total"),
            array_min("versions.total_amount").alias("lowest_total"),
        )
    )


def reconcile_layers(
    raw: DataFrame, staged: DataFrame, fact: DataFrame, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Reconcile row counts and amounts across the raw, staged and fact layers, per source month.

    Each layer is counted independently, so data loss shows up as a mismatch. Raw rows should equal
    rejected + duplicate + staged rows, and the valid total should equal duplicate + fact totals.
    """
    # Null the keys of rejected rows so they aggregate to one row per month before the shuffle.
    is_valid = col("is_valid")
    masked_columns = {
        name: when(is_valid, col(name)) for name in (*DEDUP_KEY, "total_amount")
    }
    raw_metrics = (
        conform(raw)
        .withColumn("is_valid", all_of(trip_checks(rules).values()))
        .withColumns(masked_columns)
        .groupBy(*DEDUP_KEY, *SOURCE_PERIOD_COLUMNS)
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_valid).alias("valid_rows"),
            greatest(count_if(is_valid) - 1, lit(0)).alias("duplicate_rows"),
            F.sum("total_amount").alias("valid_total"),
            _sum_excluding_max(col("total_amount")).alias("duplicate_total"),
        )
        .drop(*DEDUP_KEY)
    )
    period_aliases = [
        col(name).alias(source)
        for name, source in zip(PERIOD_COLUMNS, SOURCE_PERIOD_COLUMNS)
    ]
    one = lit(1)
    layer_metrics = union_all(
        [
            raw_metrics,
            staged.select(*period_aliases, one.alias("staged_rows")),
            fact.select(
                *period_aliases,
                one.alias("fact_rows"),
                col("total_amount").alias("fact_total"),
            ),
        ]
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name))

    return layer_metrics.groupBy(*SOURCE_PERIOD_COLUMNS).agg(
        sum_or_zero("raw_rows").alias("raw_rows"),
        (sum_or_zero("raw_rows") - sum_or_zero("valid_rows")).alias("rejected_rows"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("duplicate_rows", "staged_rows", "fact_rows")
        ],
        *[
            sum_or_zero(name).alias(name)
            for name in ("valid_total", "duplicate_total", "fact_total")
        ],
    )


def find_reversals(raw: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Return staged trips that are reversed by a record with a negative total.

    Staging drops these refunds, which overstates revenue. Refunds are aggregated to one row per
    join key, and only the matching records are deduplicated.
    """
    join_keys = [PICKUP, DROPOFF, *ROUTE_COLUMNS, "vendorid"]
    refunds = (
        conform(raw)
        .filter(col("total_amount") < 0)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("reversal_rows"),
            F.max(-col("total_amount")).alias("refund"),
        )
    )
    refund_columns = ["reversal_rows", "refund"]
    matched = join_lookup(
        get_valid_records(raw, rules), materialize(refunds, "refunds"), join_keys
    )
    return enrich(
        deduplicate_trips(matched, per=refund_columns), keep=refund_columns
    ).select(
        "trip_id",
        *PERIOD_COLUMNS,
        "total_amount",
        "revenue",
        *refund_columns,
        (col("refund") >= col("total_amount") - HALF_CENT).alias("fully_reversed"),
    )


def charge_discrepancies(raw: DataFrame) -> DataFrame:
    """Summarize totals that are above or below the sum of their charges, per source month and vendor.

    Missing charge values, and charge columns absent from the schema, count as 0.
    """
    available_columns = {name.lower() for name in raw.columns}
    charges = [
        zeroifnull(nan_to_null(col(name)))
        for name in CHARGE_COLUMNS
        if name in available_columns
    ]
    total = nan_to_null(col("total_amount"))
    gap = col("gap")
    is_over = is_finite(gap) & (gap > HALF_CENT)
    is_under = is_finite(gap) & (gap < -HALF_CENT)
    return (
        raw.filter(total.isNotNull())
        .withColumn("gap", total - sum(charges))
        .groupBy(*SOURCE_PERIOD_COLUMNS, "vendorid")
        .agg(
            count("*").alias("checked_rows"),
            count_if(is_over).alias("over_rows"),
            count_if(is_under).alias("under_rows"),
            sum_where(is_over, gap).alias("over_amount"),
            sum_where(is_under, -gap).alias("under_amount"),
        )
    )


def _sum_excluding_max(amount: Column) -> Column:
    """Sum positive amounts, excluding one occurrence of the maximum.

    Subtracting an extreme outlier would lose floating-point precision in the other amounts, so a
    single outlier is filtered out of the sum instead.
    """
    is_outlier = amount > 1e9
    return when(count_if(is_outlier) == 1, sum_where(~is_outlier, amount)).otherwise(
        nanvl(F.sum(amount) - F.max(amount), lit(float("inf")))
    )
