"""Standalone data quality jobs for a lake. Each raises ``QualityError`` with all its failures."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when, zeroifnull

from tripmart.functions.calendar import in_months
from tripmart.months import months_in_years
from tripmart.plans.curation import star_report
from tripmart.quality.audits import reconcile_layers
from tripmart.quality.raw_gate import validate_raw_months, require_accepted
from tripmart.quality.report import build_report, check_at_most, require_passed
from tripmart.rules import MIN_FACT_ROWS, RAW_LIMITS, TRIP_RULES, RawLimits, TripRules
from tripmart.schemas import PERIOD_COLUMNS, SOURCE_PERIOD_COLUMNS
from tripmart.scratch import checkpoint
from tripmart.sources.lake import Lake
from tripmart.staging.conform import conform_all

# The fact table stores amounts in single precision.
_MONEY_TOLERANCE = 1e-6


def check_raw(lake: Lake, years: Iterable[int], limits: RawLimits = RAW_LIMITS) -> None:
    """Check that every month of ``years`` has landed and passes raw validation."""
    months = months_in_years(years)
    require_accepted(validate_raw_months(lake.raw.layouts(months), limits, months))


def check_star(lake: Lake, years: Iterable[int], min_rows: int = MIN_FACT_ROWS) -> None:
    """Validate the keys, foreign keys and row counts of the stored star schema for ``years``."""
    require_passed(star_report(lake, months_in_years(years), min_rows), "curated gate")


def reconcile(
    lake: Lake, years: Iterable[int], rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Check that row counts and amounts reconcile across layers, and return the reconciliation.

    Corrected months are expected to differ from their raw files, so only the staging-to-fact row
    count check applies to them.
    """
    months = months_in_years(years)
    layers = (
        conform_all(lake.raw.layouts(months)),
        lake.staged.read(months),
        lake.fact.read(months),
    )
    reconciliation = checkpoint(reconcile_layers(*layers, rules))

    counts = {name.removesuffix("_rows"): col(name) for name in reconciliation.columns}
    unaccounted_rows = (
        counts["raw"] - counts["rejected"] - counts["duplicate"] - counts["staged"]
    )
    accounted_amount_ratio = try_divide(
        col("duplicate_total") + col("fact_total"), col("valid_total")
    )
    unaccounted_amount_ratio = nanvl(zeroifnull(1 - accounted_amount_ratio), lit(0.0))
    is_uncorrected = ~in_months(lake.corrections.jobs())
    checks = [
        check_at_most(
            "rows_unaccounted",
            "staged",
            when(is_uncorrected, F.abs(unaccounted_rows)).otherwise(0),
            0,
        ),
        check_at_most(
            "rows_unaccounted", "fact", F.abs(counts["staged"] - counts["fact"]), 0
        ),
        check_at_most(
            "money_unaccounted",
            "fact",
            when(is_uncorrected, F.abs(unaccounted_amount_ratio)).otherwise(0),
            _MONEY_TOLERANCE,
        ),
    ]
    by_month = reconciliation.withColumnsRenamed(
        dict(zip(SOURCE_PERIOD_COLUMNS, PERIOD_COLUMNS))
    )
    require_passed(build_report(by_month, checks), "reconciliation")
    return reconciliation
