"""Staging queries over the tables in a data directory. No output tables are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.schemas import CONFORMED_SCHEMA, NATURAL_KEY
from tripmart.scratch import materialize
from tripmart.sources import inputs
from tripmart.staging.conform import conform_all, parse_text_times
from tripmart.staging.deliveries import diff_deliveries
from tripmart.staging.trips import stage


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips as a lazy plan, so consumers benefit from column pruning."""
    return stage(inputs.raw_trips(spark, data_dir))


def materialize_staged_trips(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the staged trips' natural key and ``columns`` for jobs that scan them twice."""
    return materialize(
        staged_trips(spark, data_dir).select(*NATURAL_KEY, *columns), "trips"
    )


def parse_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse string timestamps, flagging unparseable rows instead of dropping them.

    Returns one row per input row. Use it to check how much of a string-typed year is usable
    before staging it.
    """
    return parse_text_times(inputs.table(spark, data_dir, "raw_trips_text"))


def union_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw tables under the conformed schema, tagging each row with its source table.

    Returns one row per input row, valid or not, so one job can span years despite schema drift.
    """
    raw_dfs = [
        df.withColumn("source_table", lit(name))
        for name, df in inputs.read_raw_tables(spark, data_dir).items()
    ]
    return conform_all(raw_dfs, keep=["source_table"]).select(
        "source_table", *CONFORMED_SCHEMA.names
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip-level diff for each reissued file.

    One row per delivery and added, removed or amended trip, so a correction can be reviewed
    before it overwrites a month.
    """
    raw = inputs.raw_trips(spark, data_dir)
    reissued = inputs.reissued_trips(spark, data_dir)
    return diff_deliveries(raw, reissued)
