"""Track staged months with corrections that are not in their raw files, and the job responsible."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tripmart.months import Month
from tripmart.sources.storage import Folder


class CorrectionLog:
    """A log with one marker file per month. An empty file means the correction was discarded."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def jobs(self) -> dict[Month, str]:
        """Map each corrected month to the job that last corrected it."""
        file_names = [path.rpartition("/")[2] for path in self._folder.find("????-??")]
        return {
            Month.parse(name): job
            for name in file_names
            if (job := self._folder.read_text(name))
        }

    def record(self, months: Iterable[Month], job: str) -> None:
        for month in months:
            self._folder.write_text(str(month), job)

    def forget(self, months: Iterable[Month]) -> None:
        self.record(self.jobs().keys() & set(months), "")
