"""Directory-backed Parquet tables with idempotent writes. Assumes one job writes at a time."""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth
from pyspark.sql.types import StructType

from tripmart.errors import TripmartError
from tripmart.functions.calendar import in_months
from tripmart.months import Month
from tripmart.operators.frames import create_empty_df, validate_schema
from tripmart.schemas import PERIOD_COLUMNS
from tripmart.session import run_concurrently
from tripmart.sources.parquet import write_folders
from tripmart.sources.storage import Folder

# Written after all data files, so a directory without it may be partially written.
SUCCESS_MARKER = "_SUCCESS"

# Lists the months that a rewrite is committing. It is empty at all other times.
_REWRITING_MARKER = "_REWRITING"

# Marks a month that is subpartitioned by day.
_DAY_SPLIT_MARKER = "_BY_DAY"

# Hex ids dominate a trip's storage size. zstd halves them; Spark's default codec does not
# compress them.
_CODEC = "zstd"

# Writes a bound DataFrame to a path, given a save mode and options.
_PartitionWriter = Callable[..., None]


def _make_partition_writer(df: DataFrame, *columns: str) -> _PartitionWriter:
    return partial(write_folders, df, compression=_CODEC, columns=columns)


@dataclass(frozen=True)
class Table:
    """An unpartitioned table.

    If ``schema`` is set, writes are validated against it and reads skip schema inference.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def is_finished(self) -> bool:
        """Return whether a full write of the table has completed."""
        return self.folder.has(SUCCESS_MARKER)

    def read(self) -> DataFrame:
        if not self.folder.has():
            raise TripmartError(f"{self.path} has not been written yet")
        return self.spark.read.load(self.path, "parquet", self.schema)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._replace_all(_make_partition_writer(self._checked(df)))

    def replace_partitions(self, df: DataFrame, column: str) -> None:
        """Partition by ``column`` and overwrite only the partitions present in ``df``."""
        self._replace_folders(
            _make_partition_writer(self._checked(df).hint("rebalance", column), column)
        )

    def create(self, df: DataFrame, **overwrite_options) -> bool:
        """Write the table if it does not exist, and return whether it was written.

        Spark's ``ignore`` mode would also skip a directory left by an interrupted write. Data
        without a success marker is unsafe to either use or delete, so it raises an error.
        """
        if self.is_finished():
            return False
        if self.folder.find("[^_.]*"):
            raise TripmartError(
                f"{self.path} holds data, but no write of it has finished"
            )
        self.overwrite(df, **overwrite_options)
        return True

    def _checked(self, df: DataFrame) -> DataFrame:
        if self.schema is not None:
            validate_schema(df, self.schema, f"what is written to {self.path}")
        return df

    def _replace_folders(self, writer: _PartitionWriter) -> None:
        writer(self.path, mode="overwrite", partitionOverwriteMode="dynamic")

    def _replace_all(self, writer: _PartitionWriter) -> None:
        writer(self.path, mode="overwrite", partitionOverwriteMode="static")
        if not self.is_finished():
            self.folder.write_text(SUCCESS_MARKER)


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table partitioned by month.

    After a shuffle, every task has rows for every month and would write many small files. Writes
    therefore rebalance first, coalescing small partitions and splitting large ones to Spark's
    advisory size. Pass ``clustered`` to skip this when the input is already clustered by month,
    such as a scan of monthly files.
    """

    period: tuple[str, str] = PERIOD_COLUMNS

    def months(self) -> list[Month]:
        """Return the months that have a partition directory."""
        return self._months_with("")

    def finished_months(self) -> list[Month]:
        """Return the months whose last overwrite completed."""
        return self._months_with(f"/{SUCCESS_MARKER}")

    def finished_at(self, month: Month) -> int:
        """Return a completed month's modification time in epoch milliseconds."""
        return self.folder.modified_at(f"{self._name(month)}/{SUCCESS_MARKER}")

    def stored_among(self, months: Iterable[Month] | None) -> list[Month]:
        """Return the ``months`` that have a partition, or all stored months if ``None``."""
        stored_months = self.months()
        return (
            stored_months
            if months is None
            else sorted(set(stored_months).intersection(months))
        )

    def require_finished(self, months: Iterable[Month] | None = None) -> None:
        """Refuse to go on if one of ``months``, or any month, may be half-written."""
        unfinished = self._unfinished_months()
        if affected_months := (
            unfinished if months is None else set(unfinished).intersection(months)
        ):
            raise TripmartError(
                f"the write of {min(affected_months)} in {self.path} has not finished"
            )

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read ``months`` (all by default) without listing the files of other partitions."""
        self._require_settled()
        return self._read_folders(self.stored_among(months), self.schema)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table, dropping any months not present in ``df``."""
        self._require_settled()
        self._replace_all(self._writer(df, clustered))
        self._finish(self.months(), df.schema)

    def replace_months(
        self, df: DataFrame, including: Iterable[Month] = (), clustered: bool = False
    ) -> list[Month]:
        """Overwrite the months present in ``df`` and return them.

        Other months are unchanged unless listed in ``including``, in which case they are
        overwritten with an empty partition.
        """
        self._require_settled()
        return self._replace_months(df, including, clustered)

    def rewrite_months(
        self, df: DataFrame, including: Iterable[Month] = (), clustered: bool = False
    ) -> list[Month]:
        """Like ``replace_months``, for data derived from this table that cannot be recomputed.

        The data is written to a pending table first. If the swap is interrupted, the table is
        unusable until ``finish_rewrite`` completes it.
        """
        self._require_settled()
        self._pending.overwrite(df, clustered)
        months = sorted({*self._pending.months(), *including})
        self.folder.write_text(_REWRITING_MARKER, " ".join(map(str, months)))
        return self.finish_rewrite()

    def finish_rewrite(self) -> list[Month]:
        """Commit the pending rewrite, if any, and return its non-empty months."""
        months = self._months_in_rewrite()
        if not months:
            return []
        pending_df = self._pending.read()
        written_months = self._replace_months(pending_df, months, clustered=True)
        self.folder.write_text(_REWRITING_MARKER)
        self._pending.overwrite(pending_df.limit(0), clustered=True)
        return written_months

    def add_months(self, df: DataFrame) -> list[Month]:
        """Write and return the months in ``df`` that are not yet complete in the table.

        ``df`` is expected to be clustered by month.
        """
        is_finished = in_months(self.finished_months(), self.period)
        return self.replace_months(df.filter(~is_finished), clustered=True)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df, clustered=False)(self.path, mode="append")

    def extend(self, df: DataFrame, months: Iterable[Month]) -> None:
        """Append rows that belong to ``months`` and refresh those months' success markers."""
        self._require_settled()
        self.append(df)
        self._finish(months, df.schema)

    @property
    def _pending(self) -> "MonthlyTable":
        return replace(self, path=f"{self.path}_pending")

    def _months_in_rewrite(self) -> list[Month]:
        marker_text = (
            self.folder.read_text(_REWRITING_MARKER)
            if self.folder.has(_REWRITING_MARKER)
            else ""
        )
        return [Month.parse(text) for text in marker_text.split()]

    def _require_settled(self) -> None:
        if self._months_in_rewrite():
            raise TripmartError(
                f"a rewrite of {self.path} stopped part-way; run that job again"
            )

    def _replace_months(
        self, df: DataFrame, including: Iterable[Month], clustered: bool
    ) -> list[Month]:
        # Overwriting a partition removes its success marker, which identifies the written months
        # without a second scan. Only partitions that already had no marker need a file comparison.
        files_before = {
            month: self._files(month) for month in self._unfinished_months()
        }
        self._replace_folders(self._writer(df, clustered))
        written_months = [
            month
            for month in self._unfinished_months()
            if month not in files_before or self._files(month) != files_before[month]
        ]

        empty_months = sorted(set(including).difference(written_months))
        for month in empty_months:
            empty_df = create_empty_df(self.spark, df.drop(*self.period).schema)
            empty_df.write.parquet(f"{self.path}/{self._name(month)}", mode="overwrite")
        self._finish(written_months + empty_months, df.schema)
        return written_months

    def _writer(
        self, df: DataFrame, clustered: bool, *subpartition_columns: str
    ) -> _PartitionWriter:
        partition_columns = (*self.period, *subpartition_columns)
        clustered_df = df if clustered else df.hint("rebalance", *partition_columns)
        return _make_partition_writer(self._checked(clustered_df), *partition_columns)

    def _read_folders(
        self, months: list[Month], schema: StructType | None
    ) -> DataFrame:
        if months:
            paths = [f"{self.path}/{self._name(month)}" for month in months]
            df = self.spark.read.load(paths, "parquet", schema, basePath=self.path)
            return df if schema is None else df.select(*schema.names)
        if schema is None:
            raise TripmartError(f"{self.path} holds none of the requested months")
        return create_empty_df(self.spark, schema)

    def _finish(self, months: Iterable[Month], schema: StructType) -> None:
        markers = [f"{self._name(month)}/{SUCCESS_MARKER}" for month in months]
        run_concurrently(
            self.spark,
            lambda name: self.folder.write_text(name, schema.json()),
            markers,
        )

    def _unfinished_months(self) -> list[Month]:
        return sorted(set(self.months()).difference(self.finished_months()))

    def _files(self, month: Month) -> list[str]:
        return self.folder.find(f"{self._name(month)}/*")

    def _name(self, month: Month) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.period, month)
        )

    def _months_with(self, suffix: str) -> list[Month]:
        year_column, month_column = self.period
        pattern = re.compile(rf"{year_column}=(\d+)/{month_column}=(\d+){suffix}$")
        matches = map(
            pattern.search,
            self.folder.find(f"{year_column}=*/{month_column}=*{suffix}"),
        )
        return sorted(Month(int(match[1]), int(match[2])) for match in matches if match)


@dataclass(frozen=True, kw_only=True)
class DailyTable(MonthlyTable):
    """A monthly table that supports overwriting individual days of the ``time`` column.

    A month starts as a few large files. It is subpartitioned by day the first time one of its days
    is overwritten, and reverts to a single partition when the whole month is next overwritten.
    """

    time: str

    def replace_days(
        self, days: Collection[date], load_days: Callable[[list[date]], DataFrame]
    ) -> None:
        """Overwrite ``days`` with the rows returned by ``load_days``.

        For a month not yet partitioned by day, all of its days are loaded. If interrupted, retry
        the same call to complete the write.
        """
        months = set(map(Month.of, days))
        new_months = months.difference(self.months())
        split_months = months.intersection(self._split_months())
        if new_months:
            self.replace_months(
                load_days([day for month in new_months for day in month.days()])
            )
        for month in months - new_months - split_months:
            month_df = self._by_day(load_days(month.days())).drop(*self.period)
            writer = _make_partition_writer(month_df, "day")
            path = f"{self.path}/{self._name(month)}"
            writer(path, mode="overwrite", partitionOverwriteMode="static")
            self.folder.write_text(f"{self._name(month)}/{_DAY_SPLIT_MARKER}")
        if split_months:
            partitioned_days = [day for day in days if Month.of(day) in split_months]
            self._replace_single_days(partitioned_days, load_days(partitioned_days))
        self._finish(months - new_months, self.schema)

    def months_to_split(self, days: Collection[date]) -> set[Month]:
        """Return the months that overwriting ``days`` would rewrite in full."""
        return set(map(Month.of, days)).difference(self._split_months())

    def append(self, df: DataFrame) -> None:
        split_months = self._split_months()
        super().append(df.filter(~in_months(split_months)))
        if split_months:
            writer = _make_partition_writer(
                self._by_day(df.filter(in_months(split_months))), *self.period, "day"
            )
            writer(self.path, mode="append")

    def _replace_single_days(self, days: list[date], df: DataFrame) -> None:
        partitions = [f"{self._name(Month.of(day))}/day={day.day}" for day in days]
        files_before = {
            partition: self.folder.find(f"{partition}/*") for partition in partitions
        }
        self._replace_folders(
            _make_partition_writer(self._by_day(df), *self.period, "day")
        )
        for partition, files in files_before.items():
            if files and files == self.folder.find(f"{partition}/*"):
                empty_df = df.drop(*self.period).limit(0)
                empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")

    def _by_day(self, df: DataFrame) -> DataFrame:
        df = self._checked(df).withColumn("day", dayofmonth(self.time))
        return df.hint("rebalance", *self.period, "day")

    def _split_months(self) -> list[Month]:
        return self._months_with(f"/{_DAY_SPLIT_MARKER}")

    def _read_folders(
        self, months: list[Month], schema: StructType | None
    ) -> DataFrame:
        # A single scan cannot read directories with different partition depths.
        split_months = sorted(set(months).intersection(self._split_months()))
        unsplit_df = super()._read_folders(
            [month for month in months if month not in split_months], schema
        )
        return (
            unsplit_df.union(super()._read_folders(split_months, schema))
            if split_months
            else unsplit_df
        )


@dataclass(frozen=True, kw_only=True)
class MonthlyLog(MonthlyTable):
    """A monthly table subpartitioned by the ``entry`` column."""

    entry: str

    def record(self, df: DataFrame, clustered: bool = False) -> None:
        """Write ``df``, overwriting only the (month, entry) partitions it contains."""
        self._replace_folders(self._writer(df, clustered, self.entry))

    def months_of_entry(self, value: int) -> list[Month]:
        return self._months_with(f"/{self.entry}={value}")
