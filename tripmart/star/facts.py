"""The trip fact table. Foreign keys are computed, so missing dimension rows never drop a trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripmart.functions.keys import date_key, time_key
from tripmart.functions.measures import revenue
from tripmart.operators.frames import project_to_schema
from tripmart.operators.numbering import with_row_number
from tripmart.schemas import (
    FACT_SCHEMA,
    PERIOD_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    SEQUENCED_FACT_SCHEMA,
)
from tripmart.session import built_once

_SEQUENCE_ORDER = (
    PICKUP,
    *ROUTE_COLUMNS,
    "payment_type",
    "vendorid",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration",
    # Tie-breakers: downcasting can make the columns above equal while these differ in the last digit.
    "tip_rate",
    "fare_per_mile",
    "fare_per_minute",
    "avg_speed_mph",
)


def fact_rows(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project each staged trip to a fact row with the same ``trip_id``, without a shuffle."""
    return staged.select(*_build_fact_columns(), *keep)


def sequenced_fact_rows(compact: DataFrame) -> DataFrame:
    """Build legacy fact rows, where ``trip_id`` numbers the compact rows from 1 in time order."""
    projected = compact.select(
        *_SEQUENCE_ORDER, "pickup_hour", "pickup_dayofweek", *PERIOD_COLUMNS
    )
    numbered = with_row_number(projected, _SEQUENCE_ORDER, "trip_id")
    return numbered.select(
        project_to_schema(
            SEQUENCED_FACT_SCHEMA, _build_foreign_keys() | {"revenue": revenue()}
        )
    )


@built_once
def _build_fact_columns() -> list[Column]:
    return project_to_schema(FACT_SCHEMA, _build_foreign_keys())


def _build_foreign_keys() -> dict[str, Column]:
    return {
        "pickup_date_id": date_key(col(PICKUP)),
        "pickup_time_id": time_key(col("pickup_hour"), col("pickup_dayofweek")),
        "pickup_location_id": col("pulocationid"),
        "dropoff_location_id": col("dolocationid"),
        "payment_type_id": col("payment_type"),
        "vendor_id": col("vendorid"),
    }
