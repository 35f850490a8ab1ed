"""Star schema queries over the tables in a data directory. No output tables are written."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmart.months import Month, months_in_years
from tripmart.operators.frames import collect_months
from tripmart.sources import inputs
from tripmart.star.dimensions import Dimensions, days_in_months
from tripmart.star.relations import denormalize


class StoredStar(NamedTuple):
    fact: DataFrame
    dimensions: Dimensions
    months: list[Month]


def load_stored_star(spark: SparkSession, data_dir: str) -> StoredStar:
    """Load the stored facts, with dimensions and months covering their full calendar years."""
    fact = inputs.stored_facts(spark, data_dir)
    months = months_in_years(month.year for month in collect_months(fact))
    dimensions = Dimensions.build(
        inputs.zones(spark, data_dir), days_in_months(spark, months)
    )
    return StoredStar(fact, dimensions, months)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored facts for dashboards, without dropping or duplicating rows.

    An unmatched foreign key yields nulls in that dimension's columns only.
    """
    star = load_stored_star(spark, data_dir)
    return denormalize(star.fact, star.dimensions).select(
        "trip_id",
        "year",
        "month",
        "full_date",
        "quarter",
        "month_name",
        "day_name",
        "weekend",
        "hour",
        "part_of_day",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "payment_type",
        "is_cash",
        "vendor_id",
        "trip_distance",
        "revenue",
        "total_amount",
    )
