"""Factories for raw test records, each derived from one valid default trip."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.frames import create_df_from_rows
from tripmart.schemas import (
    DROPOFF,
    LONG,
    PICKUP,
    RAW_SCHEMA,
    REISSUED_SCHEMA,
    STRING,
    build_schema,
)
from tripmart.staging.trips import stage

ZONES = build_schema(
    locationid=LONG, borough=STRING, zone_name=STRING, service_zone=STRING
)

NAN = float("nan")
INFINITY = float("inf")


def record(
    pickup: str | datetime = "2024-01-06 08:00", seconds: float = 1800, **changes
) -> dict:
    """Build a valid raw record whose source month is its pickup month, then apply ``changes``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start + timedelta(seconds=seconds),
        "passenger_count": 2,
        "trip_distance": 5.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 2,
        "fare_amount": 20.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 5.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": 26.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "source_year": start.year,
        "source_month": start.month,
    } | changes


def make_month_records(year: int, month: int, count: int = 3, **changes) -> list[dict]:
    """Return ``count`` distinct valid trips in the given month."""
    pickups = (
        datetime(year, month, 2) + timedelta(minutes=index) for index in range(count)
    )
    return [record(pickup, **changes) for pickup in pickups]


def make_year_records(year: int, count: int = 3) -> list[dict]:
    return [
        row for month in range(1, 13) for row in make_month_records(year, month, count)
    ]


def make_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a raw DataFrame, using the reissued schema if the records have ``delivered_at``."""
    records = list(records)
    schema = REISSUED_SCHEMA if records and "delivered_at" in records[0] else RAW_SCHEMA
    return create_df_from_rows(
        spark, [[row[name] for name in schema.names] for row in records], schema
    )


def make_staged_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return stage(make_raw_df(spark, records))


def make_zones_df(spark: SparkSession) -> DataFrame:
    zone_rows = [
        (zone, f"Borough {zone // 100}", f"Zone {zone}", "Core")
        for zone in range(1, 266)
    ]
    return create_df_from_rows(spark, zone_rows, ZONES)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_parquet_files(path: str) -> set[Path]:
    """List Parquet files under ``path`` recursively. Each write produces new file names."""
    return set(Path(path).rglob("*.parquet"))
