"""End-to-end loads, from source files to the curated layer.

``sources`` is always a list of raw DataFrames, one per schema, as ``read_monthly_files`` returns.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from tripmart.months import Month, months_in_years
from tripmart.operators.frames import project_to_schema
from tripmart.operators.joins import merge_monthly_summaries
from tripmart.plans.curation import (
    build_dimensions,
    build_fact,
    curate,
    find_stale_fact_months,
    star_report,
)
from tripmart.plans.landing import land_months
from tripmart.plans.staging import stage_months
from tripmart.plans.summaries import monthly_totals
from tripmart.quality.raw_gate import (
    validate_raw_months,
    describe_rejected_months,
    require_accepted,
)
from tripmart.quality.report import WHOLE_YEAR, require_passed
from tripmart.rules import LOAD_POLICY, TRIP_RULES, LoadPolicy, TripRules
from tripmart.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    PERIOD_COLUMNS,
    STRING,
    build_schema,
)
from tripmart.scratch import checkpoint
from tripmart.sources.lake import Lake
from tripmart.sources.tables import MonthlyTable
from tripmart.staging.conform import conform_all
from tripmart.star.dimensions import days_in_months

YEAR_SUMMARY_SCHEMA = build_schema(
    year=INT,
    month=INT,
    raw_rows=LONG,
    raw_passed=BOOLEAN,
    staged_rows=LONG,
    fact_rows=LONG,
    orphan_keys=LONG,
    revenue=DOUBLE,
    status=STRING,
)


class YearLoadResult(NamedTuple):
    """Result of loading a year. ``checks`` is ``None`` if the raw gate blocked the load."""

    verdicts: DataFrame
    checks: DataFrame | None
    summary: DataFrame


def load_year(
    lake: Lake,
    sources: Sequence[DataFrame],
    zones: DataFrame,
    year: int | str,
    policy: LoadPolicy = LOAD_POLICY,
) -> DataFrame:
    """Load a year and return its monthly summary; raise ``QualityError`` if either gate fails."""
    result = try_load_year(lake, sources, zones, year, policy)
    require_accepted(result.verdicts)
    require_passed(result.checks, "curated gate")
    return result.summary


def try_load_year(
    lake: Lake,
    sources: Sequence[DataFrame],
    zones: DataFrame,
    year: int | str,
    policy: LoadPolicy = LOAD_POLICY,
) -> YearLoadResult:
    """Land, validate and stage a year, then build and validate its star schema.

    Other years are unaffected. One rejected raw month blocks the whole year. Rows that fail a
    curated check are kept for debugging.
    """
    months = months_in_years([year])
    land_months(lake, sources, months)
    raw_dfs = lake.raw.layouts(months)
    raw_results = checkpoint(validate_raw_months(raw_dfs, policy.limits, months))
    if describe_rejected_months(raw_results):
        return YearLoadResult(raw_results, None, _blocked_summary(raw_results))

    stage_months(lake, conform_all(raw_dfs), months, policy.rules)
    curate(lake, zones, months)
    checks = checkpoint(star_report(lake, months, policy.min_fact_rows))
    return YearLoadResult(
        raw_results, checks, _loaded_summary(lake, months, raw_results, checks)
    )


def backfill_months(
    lake: Lake,
    sources: Sequence[DataFrame],
    zones: DataFrame,
    months: Sequence[Month],
    rules: TripRules = TRIP_RULES,
    months_per_step: int = 12,
) -> None:
    """Land, stage and curate incomplete ``months`` in the given order, without quality gates.

    Progress is tracked by completion markers in the month directories, and each layer reads only
    completed upstream months. Rerunning after an interruption therefore skips completed work,
    repeats at most one batch, and produces the same tables as an uninterrupted run.
    """
    for start in range(0, len(months), months_per_step):
        batch = months[start : start + months_per_step]
        if months_to_land := _find_pending_months(lake.raw, batch):
            land_months(lake, sources, months_to_land)
        if months_to_stage := _find_pending_months(lake.staged, batch):
            stage_months(
                lake,
                conform_all(lake.raw.layouts(months_to_stage)),
                months_to_stage,
                rules,
            )
        if stale_months := find_stale_fact_months(lake, batch):
            build_fact(lake, stale_months)
    build_dimensions(lake, zones)


def load_range(
    lake: Lake,
    sources: Sequence[DataFrame],
    zones: DataFrame,
    months: Sequence[Month],
    rules: TripRules = TRIP_RULES,
) -> None:
    """Build one star schema for a range of ``months`` whose source schemas may differ by year.

    The date dimension covers that range and any other months in the fact table.
    """
    stage_months(lake, conform_all(sources), months, rules)
    build_fact(lake, months)
    build_dimensions(
        lake, zones, days_in_months(lake.spark, {*months, *lake.fact.months()})
    )


def _find_pending_months(table: MonthlyTable, months: Iterable[Month]) -> list[Month]:
    return sorted(set(months).difference(table.finished_months()))


def _raw_summary(raw_results: DataFrame) -> DataFrame:
    return raw_results.select(
        *PERIOD_COLUMNS,
        col("row_count").alias("raw_rows"),
        col("passed").alias("raw_passed"),
    )


def _blocked_summary(raw_results: DataFrame) -> DataFrame:
    zero_counts = dict.fromkeys(["staged_rows", "fact_rows", "orphan_keys"], lit(0))
    blocked_values = zero_counts | {"revenue": lit(None), "status": lit("blocked")}
    return _raw_summary(raw_results).select(
        project_to_schema(YEAR_SUMMARY_SCHEMA, blocked_values)
    )


def _loaded_summary(
    lake: Lake, months: Sequence[Month], raw_results: DataFrame, checks: DataFrame
) -> DataFrame:
    """Summarize the load without rescanning the fact table.

    Fact row counts come from ``checks``, and fact revenue equals staged revenue.
    """

    def sum_observed(check_name: str) -> Column:
        return F.sum(when(col("check_name") == check_name, col("observed"))).cast(
            "long"
        )

    check_summary = (
        checks.filter(col("month") != WHOLE_YEAR)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            sum_observed("min_rows").alias("fact_rows"),
            sum_observed("orphan_keys").alias("orphan_keys"),
            when(every("passed"), "passed").otherwise("failed_checks").alias("status"),
        )
    )
    staged_totals = monthly_totals(
        lake.staged.read(months), "staged_rows", revenue="revenue"
    )
    return merge_monthly_summaries(
        [_raw_summary(raw_results), staged_totals, check_summary]
    ).select(YEAR_SUMMARY_SCHEMA.names)
