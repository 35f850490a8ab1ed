"""Quality gate that accepts or rejects each monthly raw file before staging.

A single aggregation over seven columns produces one row of metrics per month, from which all
checks are derived.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    isnan,
    lit,
    nullif,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType

from tripmart.errors import QualityError
from tripmart.months import Month
from tripmart.operators.frames import filter_months
from tripmart.operators.gaps import fill_missing_months
from tripmart.operators.joins import union_all
from tripmart.quality.layouts import REQUIRED_COLUMNS, get_schema_failure
from tripmart.quality.report import build_report, check_at_least, check_at_most
from tripmart.rules import RAW_LIMITS, RawLimits
from tripmart.schemas import DROPOFF, PERIOD_COLUMNS, PICKUP, SOURCE_PERIOD_COLUMNS
from tripmart.session import built_once

NULL_COUNT_COLUMNS = {name: f"{name}_nulls" for name in REQUIRED_COLUMNS}


def compute_monthly_metrics(raw_df: DataFrame) -> DataFrame:
    """Count rows, negative durations and nulls per source month, for batch or streaming input.

    NaN counts as null. The source month is returned as ``year`` and ``month``.
    """
    column_types = {field.name.lower(): field.dataType for field in raw_df.schema}

    def is_missing(name: str) -> Column:
        is_null = col(name).isNull()
        return (
            is_null | isnan(name)
            if isinstance(column_types[name], FractionalType)
            else is_null
        )

    return _group_by_source_month(raw_df).agg(
        F.count("*").alias("row_count"),
        count_if(is_missing(PICKUP) | is_missing(DROPOFF)).alias("null_time_rows"),
        count_if(col(DROPOFF) < col(PICKUP)).alias("negative_rows"),
        *[
            count_if(is_missing(name)).alias(count_column)
            for name, count_column in NULL_COUNT_COLUMNS.items()
        ],
    )


def check_min_rows(limits: RawLimits) -> Column:
    return check_at_least("min_rows", "all", col("row_count"), limits.min_rows)


@built_once
def content_findings(limits: RawLimits) -> list[Column]:
    """Build the value checks over the :func:`compute_monthly_metrics` columns, in gate order."""

    def compute_rate(count: Column, cells_per_row: int = 1) -> Column:
        return coalesce(try_divide(count, col("row_count") * cells_per_row), lit(0.0))

    null_counts = {
        name: col(count_column) for name, count_column in NULL_COUNT_COLUMNS.items()
    }
    negative_duration_rate = compute_rate(col("negative_rows"))
    total_null_rate = compute_rate(sum(null_counts.values()), len(null_counts))
    return [
        *[
            check_at_most("timestamps_not_null", name, null_counts[name], 0)
            for name in (PICKUP, DROPOFF)
        ],
        check_at_most(
            "negative_duration",
            "all",
            negative_duration_rate,
            limits.max_negative_duration_share,
        ),
        *[
            check_at_most(
                "column_null_rate",
                name,
                compute_rate(count),
                limits.max_column_null_share,
            )
            for name, count in null_counts.items()
        ],
        check_at_most(
            "total_null_rate", "all", total_null_rate, limits.max_total_null_share
        ),
    ]


def raw_report(
    raw_df: DataFrame,
    limits: RawLimits = RAW_LIMITS,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Report every gate metric with its threshold, for ``months`` or each year that has rows."""
    metrics_df = fill_missing_months(
        compute_monthly_metrics(filter_months(raw_df, months, SOURCE_PERIOD_COLUMNS)),
        months,
    )
    return build_report(
        metrics_df.fillna(0), [check_min_rows(limits), *content_findings(limits)]
    )


def validate_raw_months(
    raw_dfs: Iterable[DataFrame],
    limits: RawLimits = RAW_LIMITS,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Return a validation result for each of ``months``, or every month of each year with rows.

    Each DataFrame's schema is validated separately. A missing month or invalid schema is reported
    as the only failure, with schema errors in ``faulty_columns``. Other months list every failed
    check.
    """
    metrics_dfs = [
        _compute_source_metrics(filter_months(raw_df, months, SOURCE_PERIOD_COLUMNS))
        for raw_df in raw_dfs
    ]
    metrics_df = fill_missing_months(union_all(metrics_dfs), months).fillna(0)

    findings = array(check_min_rows(limits), *content_findings(limits))
    failed_findings = F.filter(findings, lambda finding: ~finding["passed"])
    failed_checks = (
        when(col("row_count") == 0, array(lit("source_present")))
        .when(col("layout_failure").isNotNull(), array("layout_failure"))
        .otherwise(array_distinct(failed_findings["check_name"]))
    )
    return metrics_df.withColumn("failed", failed_checks).select(
        *PERIOD_COLUMNS,
        "row_count",
        (size("failed") == 0).alias("passed"),
        get("failed", 0).alias("first_failure"),
        nullif(array_join("failed", ","), lit("")).alias("failed_checks"),
        "faulty_columns",
    )


def describe_rejected_months(results_df: DataFrame) -> list[str]:
    """Return one message per rejected month, listing its failed checks and any schema errors."""
    rejected_df = results_df.filter(~col("passed")).select(
        *PERIOD_COLUMNS, "failed_checks", "faulty_columns"
    )
    return [
        f"{Month(year, month)}: {failed_checks}"
        + (f" ({schema_errors})" if schema_errors else "")
        for year, month, failed_checks, schema_errors in sorted(rejected_df.collect())
    ]


def require_accepted(results_df: DataFrame) -> None:
    """Raise a single ``QualityError`` listing any rejected months and their failed checks."""
    if failures := describe_rejected_months(results_df):
        raise QualityError("raw gate", failures)


def _group_by_source_month(raw_df: DataFrame) -> GroupedData:
    return raw_df.groupBy(
        *[
            col(source).alias(name)
            for source, name in zip(SOURCE_PERIOD_COLUMNS, PERIOD_COLUMNS)
        ]
    )


def _compute_source_metrics(raw_df: DataFrame) -> DataFrame:
    """Compute a raw table's monthly metrics, or only row counts if its schema is invalid."""
    failed_check, schema_errors = get_schema_failure(raw_df.schema)
    if failed_check is None:
        metrics_df = compute_monthly_metrics(raw_df)
    else:
        placeholder_metrics = [
            lit(0).alias(name)
            for name in ("negative_rows", *NULL_COUNT_COLUMNS.values())
        ]
        metrics_df = _group_by_source_month(raw_df).agg(
            F.count("*").alias("row_count"), *placeholder_metrics
        )
    schema_result = {"layout_failure": failed_check, "faulty_columns": schema_errors}
    return metrics_df.withColumns(
        {name: lit(text).cast("string") for name, text in schema_result.items()}
    )
