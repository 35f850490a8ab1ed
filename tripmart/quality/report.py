"""Shared report format: one row per month and check, with the observed value and threshold."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, struct

from tripmart.errors import QualityError
from tripmart.schemas import PERIOD_COLUMNS

# Sentinel month value for checks that cover a whole year.
WHOLE_YEAR = 0


def check_at_least(
    check_name: str, subject: str, observed: Column, threshold: float
) -> Column:
    return _build_finding(
        check_name, subject, observed, threshold, observed >= threshold
    )


def check_at_most(
    check_name: str, subject: str, observed: Column, threshold: float
) -> Column:
    return _build_finding(
        check_name, subject, observed, threshold, observed <= threshold
    )


def build_report(metrics_df: DataFrame, findings: Iterable[Column]) -> DataFrame:
    """Explode each month's metrics into one row per finding."""
    return metrics_df.select(*PERIOD_COLUMNS, inline(array(*findings)))


def require_passed(report_df: DataFrame, gate_name: str) -> None:
    """Raise a single ``QualityError`` listing any failed checks in the report."""
    failed_rows = sorted(report_df.filter(~col("passed")).collect())
    if failed_rows:
        raise QualityError(gate_name, [_format_finding(row) for row in failed_rows])


def _build_finding(
    check_name: str, subject: str, observed: Column, threshold: float, passed: Column
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        observed.cast("double").alias("observed"),
        lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    )


def _format_finding(row: Row) -> str:
    period = f"{row.year}" if row.month == WHOLE_YEAR else f"{row.year}-{row.month:02d}"
    details = f"observed {row.observed:g}, threshold {row.threshold:g}"
    return f"{period}: {row.check_name} on {row.subject} ({details})"
