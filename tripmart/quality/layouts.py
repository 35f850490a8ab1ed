"""Schema validation for raw tables. These checks use metadata only and read no rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from tripmart.operators.frames import create_df_from_rows
from tripmart.schemas import BOOLEAN, DROPOFF, PICKUP, STRING, build_schema

# Required raw columns and their expected types.
REQUIRED_COLUMNS = {
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "pulocationid": "int",
    "dolocationid": "int",
}

# Optional. Some years store it as a double in order to hold nulls, others as an integer.
_PASSENGER_COLUMN = "passenger_count"

_REPORT_SCHEMA = build_schema(
    source_table=STRING,
    column_name=STRING,
    required=BOOLEAN,
    expected_type=STRING,
    actual_type=STRING,
    status=STRING,
)


class ColumnFinding(NamedTuple):
    column_name: str
    required: bool
    expected_type: str
    actual_type: str | None
    status: str


def inspect_schema(schema: StructType) -> list[ColumnFinding]:
    """Compare a raw schema with the expected columns, ignoring case, order and extra columns."""
    column_types = {field.name.lower(): field.dataType for field in schema}
    findings = []
    for name, expected in (REQUIRED_COLUMNS | {_PASSENGER_COLUMN: "double"}).items():
        actual = column_types[name].simpleString() if name in column_types else None
        if actual is None:
            status = "missing"
        elif actual == expected or (
            name == _PASSENGER_COLUMN and isinstance(column_types[name], IntegralType)
        ):
            status = "ok"
        else:
            status = "wrong_type"
        findings.append(
            ColumnFinding(name, name in REQUIRED_COLUMNS, expected, actual, status)
        )
    return findings


def get_schema_failure(schema: StructType) -> tuple[str | None, str | None]:
    """Return the first failed schema check and a description of all errors, or ``(None, None)``."""
    findings = inspect_schema(schema)
    missing = [
        f"{f.column_name} is missing"
        for f in findings
        if f.required and not f.actual_type
    ]
    type_mismatches = [
        f"{f.column_name} is {f.actual_type}, expected {f.expected_type}"
        for f in findings
        if f.status == "wrong_type"
    ]
    if not missing and not type_mismatches:
        return None, None
    return "required_columns" if missing else "column_types", "; ".join(
        missing + type_mismatches
    )


def schema_report(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the :func:`inspect_schema` findings for each named raw table."""
    rows = [
        (name, *finding)
        for name, raw_df in raw_tables.items()
        for finding in inspect_schema(raw_df.schema)
    ]
    return create_df_from_rows(spark, rows, _REPORT_SCHEMA)
