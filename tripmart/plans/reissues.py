"""Jobs that reload, merge or roll back months reissued by the publisher."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tripmart.functions.clock import timestamp_ntz_literal
from tripmart.months import Month
from tripmart.operators.frames import collect_months
from tripmart.operators.joins import join_null_safe
from tripmart.plans.curation import build_fact
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import (
    DELIVERED_AT,
    FACT_SCHEMA,
    PERIOD_COLUMNS,
    SOURCE_PERIOD_COLUMNS,
    TIMESTAMP_NTZ,
)
from tripmart.sources.lake import Lake
from tripmart.staging.deliveries import get_latest_deliveries, merge_versions
from tripmart.staging.trips import stage, stage_for_writing
from tripmart.staging.validity import get_valid_records
from tripmart.star.facts import fact_rows


def reload_months(
    lake: Lake, reissued: DataFrame, rules: TripRules = TRIP_RULES
) -> list[Month]:
    """Overwrite each reissued month in the staged and fact tables with its latest delivery.

    A delivery with no valid rows leaves its month unchanged. Returns the overwritten months.
    """
    trips = stage_for_writing(get_latest_deliveries(reissued), rules)
    months = lake.staged.replace_months(trips, clustered=True)
    lake.corrections.record(months, "reload")
    return build_fact(lake, months)


def merge_deliveries(
    lake: Lake, reissued: DataFrame, rules: TripRules = TRIP_RULES
) -> list[Month]:
    """Upsert all deliveries into the staged table by trip, without deleting any rows.

    Reads and rewrites only the months with a valid delivered row, and returns those months.
    Rerunning after an interruption at any point produces the same table.
    """
    target = lake.staged_with_lineage
    target.finish_rewrite()
    months = collect_months(get_valid_records(reissued, rules), SOURCE_PERIOD_COLUMNS)
    target.require_finished(months)
    lake.corrections.record(months, "merge")
    delivered_trips = stage(reissued, rules, per=[DELIVERED_AT])
    return target.rewrite_months(
        merge_versions(target.read(months), delivered_trips), clustered=True
    )


def publish_versions(
    lake: Lake, reissued: DataFrame, rules: TripRules = TRIP_RULES
) -> list[Month]:
    """Publish the latest version of each reissued fact month, retaining the full version history.

    The fact table is written last, so an interruption loses no versions. Returns the changed months.
    """
    months = collect_months(get_valid_records(reissued, rules), SOURCE_PERIOD_COLUMNS)
    history = lake.fact_versions
    unversioned_months = set(months).difference(history.months())
    original_rows = lake.fact.read(unversioned_months)
    history.record(
        original_rows.withColumn(DELIVERED_AT, lit(None).cast(TIMESTAMP_NTZ)),
        clustered=True,
    )

    delivered_trips = stage_for_writing(reissued, rules, per=[DELIVERED_AT])
    history.record(fact_rows(delivered_trips, keep=[DELIVERED_AT]), clustered=True)
    _promote_latest_versions(lake, history.read(months), months)
    return months


def restore_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Roll the fact table back or forward to its state at ``as_of``, using only the version history.

    Months first delivered after that time are emptied. Returns the ``delivered_at`` of the active
    version of each restored month.
    """
    delivered_at = col(DELIVERED_AT)
    cutoff = timestamp_ntz_literal(as_of)
    eligible_versions = lake.fact_versions.read().filter(
        delivered_at.isNull() | (delivered_at <= cutoff)
    )
    return _promote_latest_versions(
        lake, eligible_versions, lake.fact_versions.months()
    )


def _promote_latest_versions(
    lake: Lake, versions: DataFrame, months: list[Month]
) -> DataFrame:
    latest_versions = versions.groupBy(*PERIOD_COLUMNS).agg(
        F.max(DELIVERED_AT).alias(DELIVERED_AT)
    )
    latest_rows = join_null_safe(
        versions, broadcast(latest_versions), [*PERIOD_COLUMNS, DELIVERED_AT]
    )
    lake.fact.replace_months(
        latest_rows.select(*FACT_SCHEMA.names), including=months, clustered=True
    )
    return latest_versions
