"""A journal of a stream's micro-batches that supports reading individual hours or days."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import StructType

from tripmart.functions.calendar import period_columns
from tripmart.functions.clock import hour_number
from tripmart.months import Month
from tripmart.schemas import INT, LONG, PERIOD_COLUMNS, build_schema
from tripmart.sources.tables import MonthlyLog

BATCH_COLUMN = "batch"


class Journal:
    """A log partitioned by the month of the ``time`` column and by batch ID.

    Each row also stores its hour number, which enables file skipping in time-filtered scans.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        data_schema = StructType(
            [field for field in schema if field.name not in PERIOD_COLUMNS]
        )
        log_schema = build_schema(
            data_schema, hour=LONG, year=INT, month=INT, batch=LONG
        )
        self.log = MonthlyLog(spark, path, log_schema, entry=BATCH_COLUMN)
        self._time = time

    def record(self, df: DataFrame, batch: int, clustered: bool = False) -> None:
        """Write a batch's rows. A retried batch overwrites its previous output."""
        metadata = {
            "hour": hour_number(col(self._time)),
            BATCH_COLUMN: lit(batch).cast(LONG),
        }
        self.log.record(
            df.withColumns(metadata | period_columns(self._time)), clustered
        )

    def hours_of(self, batch: int) -> list[int]:
        """Collect the distinct hours in a batch. The result size is bounded by the date range."""
        df = self.log.read(self.log.months_of_entry(batch)).filter(
            col(BATCH_COLUMN) == batch
        )
        return [hour for (hour,) in df.select("hour").distinct().collect()]

    def read_days(self, days: Collection[date]) -> DataFrame:
        hours = [
            (day.toordinal() - 1) * 24 + hour for day in days for hour in range(24)
        ]
        return self.log.read(map(Month.of, days)).filter(_build_hours_filter(hours))

    def newest(self, days: Collection[date], key: Sequence[str]) -> DataFrame:
        """Return the row from the latest batch for each ``key`` within ``days``."""
        value_cols = [
            name
            for name in self.log.schema.names
            if name not in (*key, "hour", BATCH_COLUMN)
        ]
        latest = [max_by(name, BATCH_COLUMN).alias(name) for name in value_cols]
        return self.read_days(days).groupBy(*key).agg(*latest)


@dataclass(frozen=True)
class JournalChange:
    """One batch's additions to a journal. A retry (``is_repeat``) may be partially applied."""

    journal: Journal
    batch: int
    hours: Collection[int]
    earlier_months: Collection[Month]
    is_repeat: bool

    @property
    def days(self) -> set[date]:
        return set(map(_hour_to_date, self.hours))

    @property
    def months(self) -> set[Month]:
        return set(map(Month.of, self.days))

    def rows(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read the batch's rows and earlier rows for the same hours, within ``months`` if given."""
        months = self.months if months is None else set(months)
        existing = months.intersection(self.earlier_months)
        hours = [
            hour for hour in self.hours if Month.of(_hour_to_date(hour)) in existing
        ]
        log = self.journal.log
        return log.read(months - existing).union(
            log.read(existing).filter(_build_hours_filter(hours))
        )


def _hour_to_date(hour: int) -> date:
    return date.fromordinal(hour // 24 + 1)


def _build_hours_filter(hours: Iterable[int]) -> Column:
    """Build a filter with one BETWEEN predicate per run of consecutive hours."""
    groups = groupby(enumerate(sorted(hours)), lambda pair: pair[1] - pair[0])
    runs = [[hour for _, hour in run] for _, run in groups]
    return expr(
        " OR ".join(f"hour BETWEEN {run[0]} AND {run[-1]}" for run in runs) or "false"
    )
