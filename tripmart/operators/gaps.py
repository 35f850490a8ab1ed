"""Gap filling for months, hours and days with no data, which ``groupBy`` omits."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tripmart.months import Month
from tripmart.operators.frames import create_months_df
from tripmart.schemas import PERIOD_COLUMNS


def fill_gaps(
    totals: DataFrame, by: Sequence[str], bucket_col: str, buckets: Column
) -> DataFrame:
    """Return exactly one row per ``by`` group and element of the ``buckets`` array.

    ``totals`` must have at most one row per group and ``bucket_col``. Buckets are low-cardinality
    (e.g. hours of the day), so each group fits in a small map. This fills gaps in a single pass,
    without rescanning ``totals`` or using a cross join. Metrics are null in the added rows.
    """
    metric_cols = [name for name in totals.columns if name not in (*by, bucket_col)]
    entry = when(col(bucket_col).isNotNull(), struct(bucket_col, struct(*metric_cols)))
    return (
        totals.groupBy(*by)
        .agg(map_from_entries(collect_list(entry)).alias("_by_slot"))
        .withColumn(bucket_col, explode(buckets))
        .withColumn("_figures", try_element_at("_by_slot", bucket_col))
        .select(*by, bucket_col, "_figures.*")
    )


def fill_missing_months(
    totals: DataFrame, months: Iterable[Month] | None = None
) -> DataFrame:
    """Return one row per month in ``months``, by default all twelve of each year in ``totals``."""
    if months is None:
        return fill_gaps(totals, ["year"], "month", sequence(lit(1), lit(12)))
    return create_months_df(totals.sparkSession, months).join(
        totals, list(PERIOD_COLUMNS), "left"
    )
