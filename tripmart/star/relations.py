"""Fact-to-dimension relationships, used for joins and referential integrity checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tripmart.operators.joins import broadcast_if_small
from tripmart.star.dimensions import Dimensions


class Relation(NamedTuple):
    """A foreign key and its dimension, with join keys renamed to match the fact table."""

    foreign_key: str
    members: DataFrame
    on: list[str]


def build_relations(dimensions: Dimensions) -> list[Relation]:
    """Build the five foreign key relations. Dates also join on year, as date keys repeat yearly."""
    dates = dimensions.dim_date.withColumnRenamed("date_key", "pickup_date_id").drop(
        "month"
    )
    times = dimensions.dim_time.withColumnRenamed("time_key", "pickup_time_id").drop(
        "day_of_week"
    )
    payments = dimensions.dim_payment.select(
        col("payment_key").alias("payment_type_id"), "payment_type", "is_cash"
    )

    def build_location_relation(role: str) -> Relation:
        key = f"{role}_location_id"
        renames = {
            "location_key": key,
            "borough": f"{role}_borough",
            "zone": f"{role}_zone",
        }
        return Relation(key, dimensions.dim_location.withColumnsRenamed(renames), [key])

    return [
        Relation("payment_type_id", payments, ["payment_type_id"]),
        build_location_relation("pickup"),
        build_location_relation("dropoff"),
        Relation("pickup_time_id", times, ["pickup_time_id"]),
        Relation("pickup_date_id", dates, ["year", "pickup_date_id"]),
    ]


def broadcast_dimensions(dimensions: Dimensions) -> Dimensions:
    """Add broadcast hints to the dimensions to avoid shuffling the fact table.

    The date, time and payment dimensions are bounded in size. The location dimension comes from
    input data, so it is counted and broadcast only if small.
    """
    return Dimensions(
        dim_date=broadcast(dimensions.dim_date),
        dim_time=broadcast(dimensions.dim_time),
        dim_location=broadcast_if_small(dimensions.dim_location),
        dim_payment=broadcast(dimensions.dim_payment),
    )


def denormalize(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join every dimension, keeping one row per fact. Unmatched keys get null attributes."""
    joined = fact
    for relation in build_relations(broadcast_dimensions(dimensions)):
        joined = joined.join(relation.members, relation.on, "left")
    return joined
