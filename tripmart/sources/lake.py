"""Storage locations of all tables in the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from tripmart import schemas
from tripmart.schemas import (
    DELIVERED_AT,
    LONG,
    PICKUP,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripmart.scratch import scratch_path
from tripmart.sources.corrections import CorrectionLog
from tripmart.sources.raw import RawLayer
from tripmart.sources.tables import DailyTable, MonthlyLog, MonthlyTable, Table

DIMENSION_SCHEMAS = {
    "dim_date": schemas.DIM_DATE_SCHEMA,
    "dim_time": schemas.DIM_TIME_SCHEMA,
    "dim_location": schemas.DIM_LOCATION_SCHEMA,
    "dim_payment": schemas.DIM_PAYMENT_SCHEMA,
}
_VERSIONED_FACT_SCHEMA = build_schema(schemas.FACT_SCHEMA, delivered_at=TIMESTAMP_NTZ)


@dataclass(frozen=True)
class Lake:
    """The raw, staging and curated layers, each in a directory accessible to all executors."""

    spark: SparkSession
    raw_dir: str
    staging_dir: str
    curated_dir: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake with the default layout: one subdirectory of ``root`` per layer."""
        return cls(spark, f"{root}/raw", f"{root}/staging", f"{root}/curated")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls.under(spark, scratch_path(spark, "lake"))

    @property
    def raw(self) -> RawLayer:
        return RawLayer(self.spark, self.raw_dir)

    @property
    def staged(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.staging_dir}/trips", schemas.STAGED_SCHEMA, time=PICKUP
        )

    @property
    def staged_with_lineage(self) -> DailyTable:
        """The staged table with the two lineage columns a merge adds; null in unmerged months."""
        schema = build_schema(
            schemas.STAGED_SCHEMA,
            delivered_at=TIMESTAMP_NTZ,
            versions=ArrayType(TIMESTAMP_NTZ),
        )
        return DailyTable(self.spark, self.staged.path, schema, time=PICKUP)

    @property
    def corrections(self) -> CorrectionLog:
        return CorrectionLog(self.spark, f"{self.staging_dir}/corrected_months")

    @property
    def load_failures(self) -> MonthlyTable:
        """Months rejected on their latest monthly load attempt, with the failure reason."""
        return MonthlyTable(
            self.spark,
            f"{self.staging_dir}/load_failures",
            schemas.LOAD_FAILURES_SCHEMA,
        )

    @property
    def compact(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.staging_dir}/compact_trips", schemas.COMPACT_SCHEMA
        )

    @property
    def rejected(self) -> RawLayer:
        """Rows rejected during staging, with their raw columns and rejection reasons."""
        return RawLayer(self.spark, f"{self.staging_dir}/rejected_trips")

    @property
    def fact(self) -> MonthlyTable:
        return self._curated("fact_trips", schemas.FACT_SCHEMA)

    @property
    def fact_with_lineage(self) -> MonthlyTable:
        """The fact table with ``delivered_at``; null in months without a streamed delivery."""
        return MonthlyTable(self.spark, self.fact.path, _VERSIONED_FACT_SCHEMA)

    @property
    def sequenced_fact(self) -> MonthlyTable:
        return self._curated("fact_trips_sequenced", schemas.SEQUENCED_FACT_SCHEMA)

    @property
    def fact_versions(self) -> MonthlyLog:
        """Every version of each reissued fact month. The original has a null ``delivered_at``."""
        path = f"{self.curated_dir}/fact_versions"
        return MonthlyLog(self.spark, path, _VERSIONED_FACT_SCHEMA, entry=DELIVERED_AT)

    @property
    def removed_facts(self) -> MonthlyLog:
        """Audit log of the rows each repair removed from the fact table, with the reason."""
        schema = build_schema(schemas.FACT_SCHEMA, reason=STRING, repair=LONG)
        return MonthlyLog(
            self.spark, f"{self.curated_dir}/removed_facts", schema, entry="repair"
        )

    @property
    def date_range(self) -> Table:
        return Table(self.spark, f"{self.curated_dir}/dim_date_range")

    @property
    def time_from_monday(self) -> Table:
        path = f"{self.curated_dir}/dim_time_from_monday"
        return Table(self.spark, path, schemas.DIM_TIME_FROM_MONDAY_SCHEMA)

    @property
    def zone_editions(self) -> Table:
        """All zone lookup snapshots added to the history, with one partition per snapshot."""
        return Table(
            self.spark,
            f"{self.staging_dir}/zone_editions",
            schemas.ZONE_SNAPSHOTS_SCHEMA,
        )

    @property
    def zone_history(self) -> Table:
        return Table(self.spark, f"{self.curated_dir}/dim_location_history")

    @property
    def volume_mart(self) -> MonthlyTable:
        return self._curated("mart_trip_volume", schemas.VOLUME_MART_SCHEMA)

    @property
    def fares_mart(self) -> Table:
        return Table(self.spark, f"{self.curated_dir}/mart_fares")

    @property
    def flows_mart(self) -> Table:
        return Table(self.spark, f"{self.curated_dir}/mart_zone_flows")

    @property
    def raw_quality(self) -> Table:
        return Table(self.spark, f"{self.curated_dir}/live_raw_quality")

    @property
    def hourly_demand(self) -> DailyTable:
        return self._live("hourly_demand", schemas.HOURLY_DEMAND_SCHEMA, "window_start")

    @property
    def sliding_takings(self) -> DailyTable:
        return self._live(
            "sliding_takings", schemas.SLIDING_REVENUE_SCHEMA, "window_start"
        )

    @property
    def busy_spells(self) -> DailyTable:
        return self._live("busy_spells", schemas.BUSY_SESSIONS_SCHEMA, "first_pickup")

    def dimension(self, name: str) -> Table:
        return Table(self.spark, f"{self.curated_dir}/{name}", DIMENSION_SCHEMAS[name])

    def _curated(self, name: str, schema: StructType) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.curated_dir}/{name}", schema)

    def _live(self, name: str, schema: StructType, time_column: str) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.curated_dir}/live_{name}", schema, time=time_column
        )
