"""Readers for the publisher's monthly trip files and the raw layer they land in.

Column names, order and types drift over the years, and Spark cannot merge long and double columns
during a scan. Raw data is therefore passed around as *layouts*: one DataFrame per distinct schema,
containing all months stored with that schema.
"""

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripmart.months import Month
from tripmart.operators.frames import create_empty_df
from tripmart.operators.joins import union_all
from tripmart.schemas import CONFORMED_SCHEMA, SOURCE_PERIOD_COLUMNS
from tripmart.session import run_concurrently
from tripmart.sources.storage import Folder
from tripmart.sources.tables import SUCCESS_MARKER, MonthlyTable

# Fragments of Parquet and Spark error messages that indicate a corrupt or truncated file.
_CORRUPTION_MESSAGES = (
    "is not a Parquet file",
    "corrupted file",
    "TProtocolException",
    "ParquetDecodingException",
    "FAILED_TO_UNCOMPRESS",
    "ChecksumException",
    "UNABLE_TO_INFER_SCHEMA",
)


def month_path(template: str, month: Month) -> str:
    """Format a path template with ``{year}`` and the two-digit ``{month}``."""
    return template.format(year=f"{month.year:04d}", month=f"{month.month:02d}")


def has_monthly_file(spark: SparkSession, template: str, month: Month) -> bool:
    return Folder(spark, month_path(template, month)).has()


def read_monthly_file(spark: SparkSession, template: str, month: Month) -> DataFrame:
    """Read a month's Parquet file or directory in its own schema and add the source month."""
    source_month = {
        name: lit(value) for name, value in zip(SOURCE_PERIOD_COLUMNS, month)
    }
    return spark.read.parquet(month_path(template, month)).withColumns(source_month)


def read_monthly_files(
    spark: SparkSession, template: str, months: Iterable[Month]
) -> list[DataFrame]:
    """Read ``months`` into one DataFrame per schema.

    Missing files are skipped and left for the raw quality gate to report.
    """
    available_months = [
        month for month in months if has_monthly_file(spark, template, month)
    ]
    return union_by_schema(
        run_concurrently(
            spark, partial(read_monthly_file, spark, template), available_months
        )
    )


def union_by_schema(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    dfs_by_schema = defaultdict(list)
    for df in dfs:
        dfs_by_schema[tuple(df.dtypes)].append(df)
    return [union_all(group) for group in dfs_by_schema.values()]


def is_corruption_error(error: Exception) -> bool:
    """Return whether a read failed due to file corruption. Storage outages do not count."""
    return any(message in str(error) for message in _CORRUPTION_MESSAGES)


@dataclass(frozen=True)
class RawLayer(MonthlyTable):
    """Landed data partitioned by source month. Each partition keeps its original schema."""

    period: tuple[str, str] = SOURCE_PERIOD_COLUMNS

    def layouts(self, months: Iterable[Month] | None = None) -> list[DataFrame]:
        """Read the landed ``months`` (all by default) into one DataFrame per schema.

        Months left partially written by an interrupted run are skipped. Returns a single empty
        DataFrame if none has landed.
        """
        landed_months = self.finished_months()
        months_by_schema = defaultdict(list)
        for month in (
            landed_months
            if months is None
            else sorted(set(landed_months).intersection(months))
        ):
            months_by_schema[self._schema_text(month)].append(month)
        dfs = [
            self._read_folders(group, StructType.fromJson(json.loads(schema_json)))
            for schema_json, group in months_by_schema.items()
        ]
        return dfs or [create_empty_df(self.spark, CONFORMED_SCHEMA)]

    def _schema_text(self, month: Month) -> str:
        """Return the month's schema JSON, preferring the success marker to an inference job."""
        schema_json = self.folder.read_text(f"{self._name(month)}/{SUCCESS_MARKER}")
        return schema_json or self._read_folders([month], None).schema.json()
