"""Idempotent ingestion of source months into the raw layer."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripmart.months import Month
from tripmart.operators.frames import create_df_from_rows, filter_months
from tripmart.schemas import BOOLEAN, SOURCE_PERIOD_COLUMNS, STRING, build_schema
from tripmart.sources.lake import Lake
from tripmart.sources.raw import has_monthly_file, month_path

_MANIFEST_SCHEMA = build_schema(
    period=STRING,
    source=STRING,
    published=BOOLEAN,
    landed=BOOLEAN,
    staged=BOOLEAN,
    curated=BOOLEAN,
)


def land_months(
    lake: Lake, sources: Iterable[DataFrame], months: Sequence[Month] | None = None
) -> list[Month]:
    """Copy new source months to the raw layer unchanged, and return the months written.

    ``sources`` holds one DataFrame per source schema, and each month must appear in only one.
    Landed months are never rewritten, but partial writes from an interrupted run are replaced.
    """
    landed = []
    for source in sources:
        landed += lake.raw.add_months(
            filter_months(source, months, SOURCE_PERIOD_COLUMNS)
        )
    return sorted(landed)


def build_month_manifest(
    lake: Lake, path_template: str, months: Iterable[Month]
) -> DataFrame:
    """Return each month's source path, whether that file exists, and which layers are complete."""
    finished_by_layer = [
        table.finished_months() for table in (lake.raw, lake.staged, lake.fact)
    ]
    rows = [
        (
            str(month),
            month_path(path_template, month),
            has_monthly_file(lake.spark, path_template, month),
            *[month in finished for finished in finished_by_layer],
        )
        for month in months
    ]
    return create_df_from_rows(lake.spark, rows, _MANIFEST_SCHEMA)
