"""The four dimension tables. Each includes all members, even those no trip references."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from tripmart.functions.calendar import (
    day_of_week,
    days_of_month,
    part_of_day,
    weekend_flag,
)
from tripmart.functions.casts import to_integer
from tripmart.functions.keys import date_key, time_key
from tripmart.functions.labels import CASH_PAYMENT, PAYMENT_LABELS, label_at_index
from tripmart.months import Month, month_range
from tripmart.operators.frames import (
    create_df_from_rows,
    create_months_df,
    project_to_schema,
)
from tripmart.schemas import (
    DIM_PAYMENT_SCHEMA,
    DIM_TIME_SCHEMA,
    DIM_TIME_FROM_MONDAY_SCHEMA,
)

# Use lookups because date formatting converts through the session time zone, which may skip a date.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


@dataclass(frozen=True)
class Dimensions:
    dim_date: DataFrame
    dim_time: DataFrame
    dim_location: DataFrame
    dim_payment: DataFrame

    @classmethod
    def build(cls, zones: DataFrame, days: DataFrame) -> Dimensions:
        """Build all dimensions from the zone lookup and the ``full_date`` values in ``days``."""
        spark = zones.sparkSession
        return cls(
            dim_date(days), dim_time(spark), dim_location(zones), dim_payment(spark)
        )


def days_in_months(spark: SparkSession, months: Iterable[Month]) -> DataFrame:
    """Return one ``full_date`` row per day in the given months."""
    days = explode(days_of_month()).alias("full_date")
    return create_months_df(spark, sorted(set(months))).coalesce(1).select(days)


def days_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``full_date`` row per day from ``start`` to ``end``, inclusive."""
    months = month_range(Month(start.year, start.month), Month(end.year, end.month))
    return days_in_months(spark, months).filter(
        col("full_date").between(str(start), str(end))
    )


def dim_date(days: DataFrame) -> DataFrame:
    """Build the date dimension, with the composite key (``year``, ``date_key``)."""
    key = date_key(col("full_date")).alias("date_key")
    return days.select("full_date", key, *_build_calendar_columns(monday_first=False))


def build_dim_date_range(days: DataFrame) -> DataFrame:
    """Build a date dimension whose ``date_id`` counts from 1 across years, with Monday = 0."""
    key = datediff("full_date", days.agg(F.min("full_date")).scalar()) + 1
    return days.select(
        key.alias("date_id"), "full_date", *_build_calendar_columns(monday_first=True)
    )


def dim_time(spark: SparkSession, monday_first: bool = False) -> DataFrame:
    """Build the 168 hour-of-week rows, with Sunday = 1 or, for the sequenced fact, Monday = 0."""
    weekdays = lit(list(range(7) if monday_first else range(1, 8)))
    slots = spark.range(0, 24, numPartitions=1).select(
        col("id").alias("hour"), explode(weekdays).alias("day_of_week")
    )
    derived = {
        "time_key": time_key(col("hour"), col("day_of_week")),
        "part_of_day": part_of_day(col("hour")),
    }
    return slots.select(
        project_to_schema(
            DIM_TIME_FROM_MONDAY_SCHEMA if monday_first else DIM_TIME_SCHEMA, derived
        )
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """Build the location dimension: one row per zone in the lookup, with names unchanged."""
    return zones.select(
        to_integer(col("locationid")).alias("location_key"),
        "borough",
        col("zone_name").alias("zone"),
    )


def dim_payment(spark: SparkSession) -> DataFrame:
    """Build the payment dimension: one row per payment code, which also serves as the key."""
    rows = [
        (code, code, label, int(code == CASH_PAYMENT))
        for code, label in PAYMENT_LABELS.items()
    ]
    return create_df_from_rows(spark, rows, DIM_PAYMENT_SCHEMA).coalesce(1)


def _build_calendar_columns(monday_first: bool) -> list[Column]:
    day = col("full_date")
    return [
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        label_at_index(month(day) - 1, MONTH_NAMES).alias("month_name"),
        dayofmonth(day).alias("day"),
        label_at_index(weekday(day), DAY_NAMES).alias("day_name"),
        day_of_week(day, monday_first).alias("day_of_week"),
        weekend_flag(day).alias("weekend"),
    ]
