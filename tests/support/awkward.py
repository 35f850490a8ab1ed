"""Generate a data directory of synthetic edge-case rows.

Trips cluster on a few routes around year ends, DST transitions and a leap day, with time gaps
at and near every threshold. Any value may be null, duplicated or out of range.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.rows import INFINITY, NAN, ZONES, record
from tripmart.schemas import (
    DATE,
    DOUBLE,
    DROPOFF,
    FACT_SCHEMA,
    FLOAT,
    INT,
    LONG,
    PICKUP,
    RAW_SCHEMA,
    REISSUED_SCHEMA,
    STRING,
    build_schema,
)

_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:50",
        "2023-01-31 23:55",
        "2023-11-05 01:30",
        "2023-12-31 23:45",
        "2024-02-22 23:58",
        "2024-02-29 23:58",
        "2024-03-03 01:55",
        "2024-03-10 01:55",
        "2024-09-30 23:52",
        "2024-11-03 00:50",
    )
]
_DELIVERY_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 0, 0, 0, 1),
]
_EDGE_CASE_AMOUNTS = [None, NAN, 0.0, -0.0, -7.25, 0.001, 26.500000001, 1e12]
_EDGE_CASE_VALUES = {
    "vendorid": [None, 7, 40_000, -1],
    "passenger_count": [None, 0, 7, 2**32 + 1],
    "ratecodeid": [None, 7, 99, 40_000, 2**32 + 1, 2**62, 2**62 + 1],
    "payment_type": [None, 0, 5, 6, 9, -(2**40)],
    "pulocationid": [None, 0, 266],
    "dolocationid": [None, -1, 999],
    "trip_distance": [*_EDGE_CASE_AMOUNTS, 30.0, 100.0, 1e300],
    "fare_amount": _EDGE_CASE_AMOUNTS,
    "extra": _EDGE_CASE_AMOUNTS,
    "mta_tax": [*_EDGE_CASE_AMOUNTS, -INFINITY],
    "tip_amount": _EDGE_CASE_AMOUNTS,
    "tolls_amount": [*_EDGE_CASE_AMOUNTS, INFINITY],
    "total_amount": [*_EDGE_CASE_AMOUNTS, INFINITY],
    "airport_fee": [None, NAN, 1.75],
}
_EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "n/a",
    "2023-02-29 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 02:30:60",
    "2024-03-10 02:30",
    "2024-03-10 02:30:00Z",
    "2024-03-10 02:30:00\n",
    "\t2024-03-10 02:30:00",
    "2024-03-10 02:30:00.1234567",
    "2024-3-10",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 12:00:00",
    "９９９９-01-01",
    "03/10/2024 02:30",
    " 2024-03-10 ",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    raw_records = _generate_records(rng, 1500)

    def write_table(name: str, rows: list[dict], schema: StructType) -> None:
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=400)

    def build_schema_variant(
        exclude: tuple[str, ...] = ("airport_fee",), **type_overrides
    ) -> StructType:
        base_types = {
            field.name: field.dataType
            for field in RAW_SCHEMA
            if field.name not in exclude
        }
        return build_schema(**dict(reversed((base_types | type_overrides).items())))

    def generate_overlapping_records() -> list[dict]:
        return _generate_records(rng, 150) + rng.sample(raw_records, 30)

    code_types = dict.fromkeys(
        ["passenger_count", "ratecodeid", "payment_type"], DOUBLE
    )
    id_types = dict.fromkeys(["vendorid", "pulocationid", "dolocationid"], LONG)
    renamed_records = [
        row
        | {
            "pickup_zone_id": row["pulocationid"],
            "dropoff_zone_id": row["dolocationid"],
        }
        for row in generate_overlapping_records()
    ]
    write_table("raw_trips", raw_records, RAW_SCHEMA)
    write_table(
        "reissued_trips", _generate_deliveries(rng, raw_records), REISSUED_SCHEMA
    )
    widened_records = [_widen_types(rng, row) for row in generate_overlapping_records()]
    write_table(
        "raw_trips_wide",
        widened_records,
        build_schema_variant(**code_types, **id_types),
    )
    write_table(
        "raw_trips_text",
        [_stringify_timestamps(rng, row) for row in generate_overlapping_records()],
        build_schema_variant(**{PICKUP: STRING, DROPOFF: STRING}),
    )
    write_table(
        "raw_trips_renamed",
        renamed_records,
        build_schema_variant(
            ("pulocationid", "dolocationid"), pickup_zone_id=INT, dropoff_zone_id=INT
        ),
    )
    write_table("stored_facts", _generate_facts(rng, 600), FACT_SCHEMA)
    write_table("zone_lookup", _build_zones(), ZONES)
    write_table(
        "zone_editions",
        _generate_zone_snapshots(rng),
        build_schema(ZONES, entry_id=LONG, valid_from=DATE),
    )
    write_table("raw_trips_recent", generate_overlapping_records(), RAW_SCHEMA)


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        row = _generate_trip(rng)
        rows.append(_corrupt_record(rng, row))
        while rng.random() < 0.35:
            row = _generate_duplicate(rng, row)
            rows.append(_corrupt_record(rng, row))
    return rows


def _generate_trip(rng: random.Random) -> dict:
    offset = 30 * rng.randrange(120) + rng.choice([0, 0, 0, 0.9, 0.000001])
    fare = rng.choice([4.1, 10.0, 12.3, 20.0, 30.0, 36.9, 95.0])
    return record(
        rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=offset),
        rng.choice([60, 300, 300, 600, 1800, 7200, 59.2, 7200.5, 0, -1]),
        vendorid=rng.choice([1, 2, None]),
        passenger_count=rng.randint(1, 6),
        trip_distance=rng.choice([0.5, 2.0, 12.75]),
        pulocationid=rng.choice([1, 1, 1, 64, 100, 265]),
        dolocationid=rng.choice([1, 63, 64, 128, 265]),
        payment_type=rng.choice([1, 1, 2]),
        fare_amount=fare,
        tip_amount=rng.choice([0.0, 5.0]),
        total_amount=fare + 6.5,
    )


def _generate_duplicate(rng: random.Random, row: dict) -> dict:
    """Return an exact copy, or one with new amounts, a reversal, shifted times or another source month."""
    shifts = [
        timedelta(seconds=rng.choice([-45, 0, 20, 59, 60, 60.000001])) for _ in range(2)
    ]
    changes = [
        {},
        {
            "tip_amount": 9.0,
            "total_amount": row["total_amount"] + rng.choice([0, 1e-9, 4]),
        },
        {
            "total_amount": -row["total_amount"] * rng.choice([1, 0.5]),
            "payment_type": 4,
        },
        {PICKUP: row[PICKUP] + shifts[0], DROPOFF: row[DROPOFF] + shifts[1]},
        {"source_month": row["source_month"] % 12 + 1},
    ]
    return row | rng.choice(changes)


def _corrupt_record(rng: random.Random, row: dict) -> dict:
    edge_cases = _EDGE_CASE_VALUES | {
        PICKUP: [None],
        DROPOFF: [None, datetime(9999, 12, 31)],
    }
    return row | {
        name: rng.choice(edge_cases[name]) for name in edge_cases if rng.random() < 0.02
    }


def _generate_deliveries(rng: random.Random, raw_records: list[dict]) -> list[dict]:
    rows = []
    for delivered_at in _DELIVERY_TIMES:
        reissued = [
            row
            for row in raw_records
            if row["source_month"] in (1, 3) and rng.random() < 0.8
        ]
        rows += [
            _corrupt_record(rng, row) | {"delivered_at": delivered_at}
            for row in reissued
        ]
    first, second, third = _DELIVERY_TIMES
    return [
        *rows,
        record("2025-05-05 10:00:00", delivered_at=third),
        record("2025-06-05 10:00:00", delivered_at=first, passenger_count=0),
        record("2024-10-05 10:00:00", delivered_at=first),
        record("2024-10-05 10:00:00", delivered_at=second, fare_amount=NAN),
    ]


def _widen_types(rng: random.Random, row: dict) -> dict:
    code_columns = ("passenger_count", "ratecodeid", "payment_type")
    widened = row | {name: row[name] and float(row[name]) for name in code_columns}
    edge_cases = {
        name: [NAN, INFINITY, 0.9, 6.9, -0.5, 2**31 - 0.5, 2.0**31]
        for name in code_columns
    }
    edge_cases["pulocationid"] = [2**32 + 1, -(2**31) - 1, -(2**31)]
    return widened | {
        name: rng.choice(edge_cases[name]) for name in edge_cases if rng.random() < 0.15
    }


def _stringify_timestamps(rng: random.Random, row: dict) -> dict:
    def format_timestamp(timestamp: datetime | None) -> str | None:
        if timestamp is None or rng.random() < 0.25:
            return rng.choice(_EDGE_CASE_TIME_STRINGS)
        return rng.choice([str(timestamp), timestamp.isoformat(), f"  {timestamp} "])

    return row | {
        PICKUP: format_timestamp(row[PICKUP]),
        DROPOFF: format_timestamp(row[DROPOFF]),
    }


def _generate_facts(rng: random.Random, count: int) -> list[dict]:
    measures = [field.name for field in FACT_SCHEMA if field.dataType == FLOAT]
    edge_cases = dict.fromkeys(measures, [None, NAN, 0.0, -0.0, 121.0, INFINITY]) | {
        "trip_id": [None, "", " ", "TRIP 1"],
        "pickup_date_id": [None, 0, 59, 60, 61, 366, 367],
        "pickup_time_id": [None, 0, 800, 815, 2380, 2410],
        "pickup_location_id": [None, 2, 266, 1000],
        "dropoff_location_id": [None, 0, 100],
        "payment_type_id": [None, -1, 7],
        "passenger_count": [None, 0, 7],
    }
    rows = []
    for _ in range(count):
        year = rng.choice([2019, 2020])
        month = rng.choice([2, 3, 12])
        pickup_date = datetime(year, month, rng.randint(1, 28))
        row = dict.fromkeys(FACT_SCHEMA.names, 1) | {
            "trip_id": f"trip {rng.randrange(count)}",
            "pickup_date_id": pickup_date.timetuple().tm_yday,
            "pickup_time_id": 870,
            "total_amount": rng.choice([10.0, 12.5, NAN, None]),
            "year": pickup_date.year,
            "month": pickup_date.month,
        }
        row |= {
            name: rng.choice(edge_cases[name])
            for name in edge_cases
            if rng.random() < 0.06
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _build_zones() -> list[dict]:
    zone_rows = [
        (1, "North", 'The "Old", Town', "Core"),
        (5, "north", " padded\t", "Outer"),
        (6, "North", "two\nlines\r\nor\rmore", "Outer"),
        (7, "N/A", "back\\slash\\", ""),
        (8, "null", '"', None),
        (63, "", "", None),
        (64, None, None, "Outer"),
        (128, "Île Sud", "#Brücke", "Outer"),
        (265, "Île Sud", "#Brücke", "Airfield"),
        (1000, "Far", "NULL", "Outer"),
        (2**32 + 100, "Farther", "N/A", "Outer"),
    ]
    return [dict(zip(ZONES.names, zone)) for zone in zone_rows]


def _generate_zone_snapshots(rng: random.Random) -> list[dict]:
    """Generate snapshots with renamed, missing or duplicate zones, effective on days with trips."""
    changes = [
        {},
        {},
        {},
        {"service_zone": "New"},
        {"borough": None},
        {"zone_name": "padded "},
    ]
    entries = [
        zone
        | rng.choice(changes)
        | {"valid_from": timestamp.date() + timedelta(days=day_offset)}
        for timestamp in _BOUNDARY_TIMESTAMPS[2:7]
        for day_offset in (0, 1)
        for zone in [*_build_zones(), dict.fromkeys(ZONES.names) | {"locationid": 100}]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return [entry | {"entry_id": entry_id} for entry_id, entry in enumerate(entries)]
