"""Schema projection and validation, and conversion between DataFrames and small local lists."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripmart.errors import SchemaError
from tripmart.functions.calendar import in_months
from tripmart.months import Month
from tripmart.schemas import INT, PERIOD_COLUMNS, build_schema


def project_to_schema(
    schema: StructType, derived: Mapping[str, Column]
) -> list[Column]:
    """Return columns cast to match ``schema``, using the ``derived`` expressions where provided."""
    return [
        (derived[field.name] if field.name in derived else col(field.name))
        .cast(field.dataType.simpleString())
        .alias(field.name)
        for field in schema
    ]


def validate_schema(df: DataFrame, expected: StructType, table_name: str) -> None:
    """Raise a single ``SchemaError`` listing any missing, mistyped or unexpected columns."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    errors += [
        f"{name} is unexpected" for name in actual_types if name not in expected_types
    ]
    if errors:
        raise SchemaError(
            f"{table_name} does not match its schema: {'; '.join(errors)}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    nulls = dict.fromkeys(schema.names, lit(None))
    return spark.range(0).select(project_to_schema(schema, nulls))


def create_df_from_columns(
    spark: SparkSession, columns: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from small lists or arrays, using Arrow so reads need no Python worker."""
    return spark.createDataFrame(pa.table(list(columns), names=schema.names), schema)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small, possibly empty collection of rows."""
    columns = list(zip(*rows))
    return (
        create_df_from_columns(spark, columns, schema)
        if columns
        else create_empty_df(spark, schema)
    )


def create_months_df(spark: SparkSession, months: Iterable[Month]) -> DataFrame:
    """Create a DataFrame with one (``year``, ``month``) row per month."""
    return create_df_from_rows(spark, months, build_schema(year=INT, month=INT))


def collect_months(
    df: DataFrame, period_cols: Sequence[str] = PERIOD_COLUMNS
) -> list[Month]:
    """Collect the distinct months in ``df``, sorted. The result size is bounded by the calendar."""
    return sorted(Month(*row) for row in df.select(*period_cols).distinct().collect())


def filter_months(
    df: DataFrame,
    months: Iterable[Month] | None,
    period_cols: Sequence[str] = PERIOD_COLUMNS,
) -> DataFrame:
    """Filter ``df`` to ``months``, or return it unfiltered if ``months`` is ``None``."""
    return df if months is None else df.filter(in_months(months, period_cols))
