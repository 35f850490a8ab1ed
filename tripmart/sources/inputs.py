"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# The raw tables, one for each schema that the publisher has used.
RAW_TABLES = ("raw_trips", "raw_trips_wide", "raw_trips_text", "raw_trips_renamed")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips in the current schema, each tagged with the month of its source file."""
    return table(spark, data_dir, "raw_trips")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all raw tables, keyed by name, each with its own stored schema."""
    return {name: table(spark, data_dir, name) for name in RAW_TABLES}


def reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reissued monthly files with their delivery timestamps."""
    return table(spark, data_dir, "reissued_trips")


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a fact table written by earlier loads, which may have any kind of data quality issue."""
    return table(spark, data_dir, "stored_facts")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup: unique ``locationid``, ``borough``, ``zone_name``, ``service_zone``."""
    return table(spark, data_dir, "zone_lookup")
