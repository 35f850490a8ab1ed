"""Merge time spans separated by small gaps (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit


def merge_spans(spans: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    """Merge the spans in each group that are at most ``max_gap`` apart.

    Spans have numeric ``first``, ``last`` and ``events`` columns and must not overlap within a
    group. Each group is a single window partition, so keep its span count bounded, for example to
    one per time bucket.
    """
    group_window = Window.partitionBy(*by).orderBy("first")
    is_run_start = coalesce(
        col("first") - lag("last").over(group_window) > max_gap, lit(True)
    )
    return (
        spans.withColumn("_opens_run", is_run_start)
        .withColumn("_run", count_if("_opens_run").over(group_window))
        .groupBy(*by, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_run")
    )
