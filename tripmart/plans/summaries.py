"""Monthly aggregates of stored tables, used in job summaries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tripmart.functions.keys import packed_key
from tripmart.months import Month
from tripmart.operators.joins import merge_monthly_summaries, union_all
from tripmart.schemas import PERIOD_COLUMNS, SOURCE_PERIOD_COLUMNS
from tripmart.sources.lake import Lake


def monthly_totals(df: DataFrame, count_alias: str, **sum_columns: str) -> DataFrame:
    """Return each month's row count, plus any sums specified as ``alias="column"``."""
    return df.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias(count_alias),
        *[F.sum(column).alias(name) for name, column in sum_columns.items()]
    )


def raw_totals(lake: Lake, months: Iterable[Month] | None = None) -> DataFrame:
    """Return the ``raw_rows`` count of each landed month, across all layouts."""
    periods = [
        layout.select(*SOURCE_PERIOD_COLUMNS).toDF(*PERIOD_COLUMNS)
        for layout in lake.raw.layouts(months)
    ]
    return monthly_totals(union_all(periods), "raw_rows")


def layer_totals(lake: Lake) -> DataFrame:
    """Return monthly raw, staged and fact row counts, with distinct fact trips and revenue."""
    fact_totals = (
        lake.fact.read()
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(packed_key(col("trip_id"))).alias("distinct_trips"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return merge_monthly_summaries(
        [
            raw_totals(lake),
            monthly_totals(lake.staged.read(), "staged_rows"),
            fact_totals,
        ]
    )
