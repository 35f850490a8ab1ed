"""Migrate fact time keys from legacy (Monday = 0) to current (Sunday = 1) weekday numbering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tripmart.functions.calendar import day_in_period, day_of_week, pickup_date
from tripmart.functions.keys import time_key
from tripmart.months import Month
from tripmart.operators.frames import collect_months
from tripmart.sources.lake import Lake


def with_current_time_keys(fact: DataFrame) -> DataFrame:
    """Convert ``pickup_time_id``, and add the ``old_time_id`` and its ``key_form``.

    The two numbering schemes differ on every weekday, so the row's date identifies which was used.
    If the key matches neither, or the date is outside the row's month, the key is marked
    ``undecided`` and left unchanged.
    """
    key = col("pickup_time_id")
    day = when(day_in_period(col("pickup_date_id")), pickup_date())
    hour = when(key.between(0, 2399), (key / 100).cast("int"))
    current_key = time_key(hour, day_of_week(day))
    is_legacy = key == time_key(hour, day_of_week(day, monday_first=True))
    key_format = (
        when(key == current_key, "current")
        .when(is_legacy, "legacy")
        .otherwise("undecided")
    )
    converted_key = when(is_legacy, current_key).otherwise(key)
    return fact.withColumns(
        {"old_time_id": key, "key_form": key_format, "pickup_time_id": converted_key}
    )


def migrate_time_keys(lake: Lake) -> list[Month]:
    """Rewrite the fact months that have legacy keys, without a shuffle, and return them.

    Other months are not touched. Rerunning resumes an interrupted migration.
    """
    fact = lake.fact_with_lineage
    resumed_months = fact.finish_rewrite()
    legacy_months = collect_months(
        with_current_time_keys(fact.read()).filter(col("key_form") == "legacy")
    )
    if not legacy_months:
        return resumed_months
    converted = with_current_time_keys(fact.read(legacy_months)).select(
        *fact.schema.names
    )
    return sorted(resumed_months + fact.rewrite_months(converted, clustered=True))
