"""Conform raw files from any year to a common schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructField, StructType

from tripmart.errors import SchemaError, TripmartError
from tripmart.functions.casts import cast_column, parse_time
from tripmart.operators.joins import union_all
from tripmart.schemas import (
    CONFORMED_SCHEMA,
    DROPOFF,
    PICKUP,
    SOURCE_PERIOD_COLUMNS,
    build_schema,
)
from tripmart.session import built_once

# Column aliases that the publisher has also used.
ALTERNATIVE_NAMES = {
    "pulocationid": "pickup_zone_id",
    "dolocationid": "dropoff_zone_id",
}


def conform(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert a raw DataFrame to ``CONFORMED_SCHEMA``, followed by the columns in ``keep``.

    Columns are matched by name, ignoring case and position. No rows are dropped and bad values
    never raise: NaN, unparseable timestamps and codes that overflow 32 bits become null. The
    conversion is idempotent.
    """
    return raw_df.select(*_build_conformed_columns(raw_df.schema), *keep)


def conform_all(raw_dfs: Iterable[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Conform DataFrames with different raw schemas and union them."""
    conformed_dfs = [conform(raw_df, keep) for raw_df in raw_dfs]
    if not conformed_dfs:
        raise TripmartError("there are no raw files to read")
    return union_all(conformed_dfs)


def parse_text_times(raw_df: DataFrame) -> DataFrame:
    """Return pickup and dropoff strings with their parsed values, flagging rows where both parse."""
    return raw_df.select(
        *SOURCE_PERIOD_COLUMNS,
        col(PICKUP).alias("pickup_text"),
        col(DROPOFF).alias("dropoff_text"),
        parse_time(col(PICKUP)).alias(PICKUP),
        parse_time(col(DROPOFF)).alias(DROPOFF),
    ).withColumn("usable", col(PICKUP).isNotNull() & col(DROPOFF).isNotNull())


def find_missing_columns(layout: StructType) -> list[str]:
    """Return the columns required for staging that are not in ``layout`` by name or alias."""
    return [
        name for name in CONFORMED_SCHEMA.names if not _find_source_fields(layout, name)
    ]


def with_alternative_names(layout: StructType) -> StructType:
    """Extend ``layout`` with column aliases so that it also reads files with renamed columns."""
    alias_types = {
        alias: layout[name].dataType
        for name, alias in ALTERNATIVE_NAMES.items()
        if name in layout.names and alias not in layout.names
    }
    return build_schema(layout, **alias_types)


def _find_source_fields(layout: StructType, name: str) -> list[StructField]:
    return [
        field
        for field in layout
        if field.name.lower() in (name, ALTERNATIVE_NAMES.get(name))
    ]


@built_once
def _build_conformed_columns(layout: StructType) -> list[Column]:
    if missing := find_missing_columns(layout):
        raise SchemaError(f"raw trips lack the columns {', '.join(missing)}")

    def conform_column(target: StructField) -> Column:
        source_fields = _find_source_fields(layout, target.name)
        values = [
            cast_column(col(field.name), field.dataType, target.dataType)
            for field in source_fields
        ]
        return coalesce(*values).alias(target.name)

    return [conform_column(field) for field in CONFORMED_SCHEMA]
