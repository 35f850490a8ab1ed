"""The scheduled load, in which each month succeeds or fails independently."""

from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tripmart.functions.calendar import in_months, period_label
from tripmart.months import Month
from tripmart.operators.frames import create_months_df, collect_months, filter_months
from tripmart.operators.joins import merge_monthly_summaries
from tripmart.plans.landing import land_months
from tripmart.plans.summaries import monthly_totals
from tripmart.quality.raw_gate import validate_raw_months
from tripmart.rules import LOAD_POLICY, LoadPolicy
from tripmart.schemas import LOAD_FAILURES_SCHEMA, PERIOD_COLUMNS, SOURCE_PERIOD_COLUMNS
from tripmart.scratch import checkpoint
from tripmart.session import run_concurrently
from tripmart.sources.lake import Lake
from tripmart.sources.raw import (
    union_by_schema,
    has_monthly_file,
    is_corruption_error,
    read_monthly_file,
)
from tripmart.staging.compact import stage_compact
from tripmart.staging.conform import conform_all, find_missing_columns


def load_monthly(
    lake: Lake,
    sources: Sequence[DataFrame],
    months: Sequence[Month],
    policy: LoadPolicy = LOAD_POLICY,
) -> DataFrame:
    """Land ``months`` from ``sources`` and stage each valid month once, in compact format.

    Returns each month's ``status`` (``staged`` or its first failure) and metrics for stored data.
    """
    land_months(lake, sources, months)
    return _build_summary(lake, _check_and_stage(lake, months, months, (), policy))


def load_monthly_files(
    lake: Lake,
    path_template: str,
    months: Sequence[Month],
    policy: LoadPolicy = LOAD_POLICY,
    retry: bool = False,
) -> DataFrame:
    """Like ``load_monthly``, but read the publisher's files and mark corrupt ones ``unreadable``.

    With ``retry``, already staged months are skipped and reported as ``kept``. All others are
    landed again, overwriting the copies that previously failed.
    """
    skipped_months = (
        set(months).intersection(lake.compact.finished_months()) if retry else set()
    )
    months_to_load = sorted(set(months) - skipped_months)
    already_landed = (
        set() if retry else set(months_to_load).intersection(lake.raw.finished_months())
    )
    landed, unreadable = _land_files(
        lake, path_template, sorted(set(months_to_load) - already_landed)
    )
    results = _check_and_stage(
        lake, months_to_load, already_landed.union(landed), unreadable, policy
    )
    skipped_results = create_months_df(lake.spark, skipped_months).withColumn(
        "status", lit("kept")
    )
    summary = _build_summary(
        lake, results.unionByName(skipped_results, allowMissingColumns=True)
    )
    return summary.drop("raw_rows") if retry else summary


def _land_files(
    lake: Lake, path_template: str, months: list[Month]
) -> tuple[list[Month], list[Month]]:
    """Land the monthly files, and return the landed months and the months with corrupt files."""

    def write_raw(dfs: list[DataFrame]) -> list[Month]:
        written = [
            lake.raw.replace_months(df, clustered=True) for df in union_by_schema(dfs)
        ]
        return [month for months in written for month in months]

    def read_file(month: Month) -> DataFrame | None:
        return _skip_if_corrupt(read_monthly_file, lake.spark, path_template, month)

    available_months = [
        month for month in months if has_monthly_file(lake.spark, path_template, month)
    ]
    dfs_by_month = dict(
        zip(available_months, run_concurrently(lake.spark, read_file, available_months))
    )
    readable = {month: df for month, df in dfs_by_month.items() if df is not None}
    landed = _skip_if_corrupt(write_raw, list(readable.values()))
    if landed is None:
        # A corrupt file with a valid footer only fails when copied. Retry per month to isolate it.
        written_by_month = {
            month: _skip_if_corrupt(write_raw, [df]) for month, df in readable.items()
        }
        readable = [
            month for month, written in written_by_month.items() if written is not None
        ]
        landed = [month for month, written in written_by_month.items() if written]
    return landed, [month for month in available_months if month not in readable]


def _skip_if_corrupt(action, *args):
    try:
        return action(*args)
    except (Py4JJavaError, PySparkException) as error:
        if is_corruption_error(error):
            return None
        raise


def _check_and_stage(
    lake: Lake,
    months: Sequence[Month],
    landed: Collection[Month],
    unreadable: Collection[Month],
    policy: LoadPolicy,
) -> DataFrame:
    """Assign each month a status, record failures, and stage pending valid months in one write."""
    raw_dfs = lake.raw.layouts(landed)
    missing_columns = lit(None).cast("string")
    for raw_df in raw_dfs:
        if names := ",".join(find_missing_columns(raw_df.schema)):
            missing_columns = when(
                in_months(collect_months(raw_df, SOURCE_PERIOD_COLUMNS)), names
            ).otherwise(missing_columns)
    status = coalesce(
        when(in_months(unreadable), "unreadable"),
        "first_failure",
        when(missing_columns.isNull(), "staged").otherwise("staging_columns"),
    )
    results = validate_raw_months(raw_dfs, policy.limits, months).select(
        *PERIOD_COLUMNS,
        status.alias("status"),
        when(col("passed"), missing_columns).alias("missing_column"),
        col("row_count").alias("raw_rows"),
    )
    results = checkpoint(results)
    is_valid = col("status") == "staged"

    _record_failures(
        lake, months, results.filter(~is_valid).select(*LOAD_FAILURES_SCHEMA.names)
    )
    months_to_stage = set(collect_months(results.filter(is_valid))).difference(
        lake.compact.finished_months()
    )
    trips = stage_compact(conform_all(lake.raw.layouts(months_to_stage)), policy.rules)
    lake.compact.replace_months(trips, including=months_to_stage, clustered=True)
    return results


def _record_failures(lake: Lake, months: Sequence[Month], failures: DataFrame) -> None:
    """Rewrite only the months whose failure record changed. Each month has at most one row."""
    changed_rows = set(failures.collect()) ^ set(
        lake.load_failures.read(months).collect()
    )
    if changed_months := {Month(row.year, row.month) for row in changed_rows}:
        lake.load_failures.replace_months(
            filter_months(failures, changed_months), including=changed_months
        )


def _build_summary(lake: Lake, results: DataFrame) -> DataFrame:
    staged_trips = lake.compact.read(
        collect_months(results.filter(col("status").isin("staged", "kept")))
    )
    totals = monthly_totals(staged_trips, "staged_rows", total_amount="total_amount")
    summary_columns = (
        "status",
        "missing_column",
        "raw_rows",
        "staged_rows",
        "total_amount",
    )
    return merge_monthly_summaries([results, totals]).select(
        period_label().alias("period"), *summary_columns
    )
