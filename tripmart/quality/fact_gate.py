"""Primary key, foreign key, row count and value checks for a stored fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    floor,
    format_string,
    histogram_numeric,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from tripmart.functions.aggregates import sum_where
from tripmart.functions.calendar import day_in_period, month_ordinal
from tripmart.functions.casts import nan_to_null
from tripmart.functions.predicates import fails
from tripmart.months import Month
from tripmart.operators.frames import collect_months, validate_schema
from tripmart.operators.gaps import fill_gaps, fill_missing_months
from tripmart.operators.histograms import value_counts
from tripmart.operators.joins import union_all
from tripmart.quality.report import (
    WHOLE_YEAR,
    build_report,
    check_at_least,
    check_at_most,
)
from tripmart.rules import MIN_FACT_ROWS, TRIP_RULES, TripRules
from tripmart.schemas import FACT_SCHEMA, PERIOD_COLUMNS
from tripmart.star.dimensions import Dimensions
from tripmart.star.relations import build_relations


def fact_report(
    fact_df: DataFrame,
    dimensions: Dimensions,
    months: Sequence[Month],
    min_rows: int = MIN_FACT_ROWS,
) -> DataFrame:
    """Report all checks a load must pass, given a ``fact_df`` with the rows for ``months``."""
    return integrity_report(fact_df, dimensions, months).unionByName(
        primary_key_report(fact_df, min_rows, months)
    )


def foreign_key_values(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each foreign key's distinct values per month, flagging those in the dimension.

    All five keys are counted in a single scan, and only the counts are joined to the dimensions.
    """
    relations = build_relations(dimensions)
    key_counts_df = value_counts(
        fact_df, PERIOD_COLUMNS, [relation.foreign_key for relation in relations]
    )
    dimension_keys_df = union_all(
        dimension_df.select(
            lit(foreign_key).alias("known_key"),
            col(foreign_key).alias("known_value"),
            (col("year") if "year" in join_keys else lit(None)).alias("known_year"),
        )
        for foreign_key, dimension_df, join_keys in relations
    )
    join_condition = (
        (col("column_name") == col("known_key"))
        & (col("value") == col("known_value"))
        & (col("known_year").isNull() | (col("known_year") == col("year")))
    )
    return key_counts_df.join(
        dimension_keys_df.distinct(), join_condition, "left"
    ).select(
        *PERIOD_COLUMNS,
        col("column_name").alias("foreign_key"),
        col("value").alias("key_value"),
        col("copies").alias("fact_rows"),
        col("known_key").isNotNull().alias("known"),
    )


def find_orphan_keys(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return orphan foreign key values, including null, with their row counts per month."""
    return foreign_key_values(fact_df, dimensions).filter(~col("known")).drop("known")


def key_usage(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the cardinality, match rate and skew of each foreign key per month.

    This detects a key that a bad load filled with one default value, which the orphan check misses.
    """
    total_rows = F.sum("fact_rows")
    is_known = col("known")
    return (
        foreign_key_values(fact_df, dimensions)
        .groupBy(*PERIOD_COLUMNS, "foreign_key")
        .agg(
            count("*").alias("distinct_values"),
            count_if(is_known).alias("known_values"),
            (sum_where(is_known, "fact_rows") / total_rows).alias("resolved_share"),
            (F.max("fact_rows") / total_rows).alias("top_value_share"),
        )
    )


def integrity_report(
    fact_df: DataFrame, dimensions: Dimensions, months: Sequence[Month]
) -> DataFrame:
    """Check referential integrity by counting distinct orphan values per month and foreign key."""
    foreign_keys = [relation.foreign_key for relation in build_relations(dimensions)]
    orphan_counts_df = (
        find_orphan_keys(fact_df, dimensions)
        .groupBy(*PERIOD_COLUMNS)
        .agg(*[count_if(col("foreign_key") == key).alias(key) for key in foreign_keys])
    )
    findings = [check_at_most("orphan_keys", key, col(key), 0) for key in foreign_keys]
    return build_report(
        fill_missing_months(orphan_counts_df, months).fillna(0), findings
    )


def primary_key_report(
    fact_df: DataFrame,
    min_rows: int = MIN_FACT_ROWS,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Report null ids, duplicate ids and row counts per month, and yearly duplicates as month 0.

    The monthly uniqueness check ignores nulls; the yearly check treats null as a single value.
    """
    count_exprs = [count("*"), *[count_if(col("month") == n) for n in range(1, 13)]]
    id_counts_df = fact_df.groupBy("year", "trip_id").agg(
        array(*count_exprs).alias("copies")
    )
    is_null = isnull("trip_id")
    is_duplicate = col("copies") > 1
    metrics_df = (
        id_counts_df.select(
            "year", "trip_id", posexplode("copies").alias("month", "copies")
        )
        .filter(col("copies") > 0)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum("copies").alias("fact_rows"),
            sum_where(is_null, "copies").alias("null_ids"),
            count_if(is_duplicate & ~is_null).alias("repeated_ids"),
            count_if(is_duplicate).alias("repeated_values"),
        )
    )
    if months is None:
        metrics_df = fill_gaps(
            metrics_df, ["year"], "month", sequence(lit(WHOLE_YEAR), lit(12))
        )
    else:
        yearly_periods = {Month(month.year, WHOLE_YEAR) for month in months}
        metrics_df = fill_missing_months(metrics_df, [*yearly_periods, *months])

    findings = [
        check_at_most("key_unique", "trip_id", col("repeated_ids"), 0),
        check_at_most("key_not_null", "trip_id", col("null_ids"), 0),
        check_at_least("min_rows", "all", col("fact_rows"), min_rows),
        check_at_most("cross_month_duplicates", "trip_id", col("repeated_values"), 0),
    ]
    is_yearly_check = col("check_name") == "cross_month_duplicates"
    return build_report(metrics_df.fillna(0), findings).filter(
        is_yearly_check == (col("month") == WHOLE_YEAR)
    )


def find_duplicate_ids(fact_df: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, periods and number of distinct totals.

    Rows are partially aggregated into a histogram before the single shuffle. The histogram is exact
    because it has more bins than there are months. A month may appear in several bins.
    """
    histogram = histogram_numeric(
        month_ordinal().cast("double"), lit(len(collect_months(fact_df)) + 2)
    )
    months = array_distinct(
        transform("bins", lambda bucket: F.round(bucket["x"]).cast("int"))
    )

    def count_in_month(month: Column) -> Column:
        month_bins = F.filter("bins", lambda bucket: F.round(bucket["x"]) == month)
        return aggregate(month_bins, lit(0.0), lambda acc, bucket: acc + bucket["y"])

    def extract_year(month: Column) -> Column:
        return floor(month / 12)

    def format_period(month: Column) -> Column:
        return format_string("%04d-%02d", extract_year(month), month % 12 + 1)

    return (
        fact_df.filter(col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            count("*").alias("copies"),
            histogram.alias("bins"),
            collect_set(nan_to_null(col("total_amount")) + 0).alias("totals"),
        )
        .filter(col("copies") > 1)
        .select(
            "trip_id",
            "copies",
            size(months).cast("long").alias("months"),
            size(array_distinct(transform(months, extract_year)))
            .cast("long")
            .alias("years"),
            array_max(transform(months, count_in_month))
            .cast("long")
            .alias("most_in_month"),
            format_period(array_min(months)).alias("first_period"),
            format_period(array_max(months)).alias("last_period"),
            size("totals").cast("long").alias("distinct_totals"),
        )
    )


def count_rule_violations(
    fact_df: DataFrame, rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Count the fact rows that violate each staging rule, per month.

    Raises ``SchemaError`` first if the columns or types do not match the fact schema.
    """
    validate_schema(fact_df, FACT_SCHEMA, "the fact table")
    checks = {
        "passengers": col("passenger_count").between(*rules.passengers),
        "distance": nan_to_null(col("trip_distance")) > 0,
        "fare": nan_to_null(col("fare_amount")) > 0,
        "total": nan_to_null(col("total_amount")) > 0,
        "duration": col("trip_duration_minutes").between(*rules.minutes),
        "pickup_zone": col("pickup_location_id").between(*rules.zones),
        "dropoff_zone": col("dropoff_location_id").between(*rules.zones),
        "period": day_in_period(col("pickup_date_id")),
    }
    counts_df = fact_df.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("fact_rows"),
        *[count_if(fails(check)).alias(rule) for rule, check in checks.items()],
    )
    return counts_df.unpivot(
        [*PERIOD_COLUMNS, "fact_rows"], list(checks), "rule", "violations"
    ).select(
        *PERIOD_COLUMNS,
        "rule",
        "fact_rows",
        "violations",
        (col("violations") == 0).alias("passed"),
    )
