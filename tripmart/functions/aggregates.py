"""Aggregate expressions shared by several summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def trips_and_revenue() -> list[Column]:
    return [count("*").alias("trips"), F.sum("revenue").alias("revenue")]


def sum_where(condition: Column, column: str | Column) -> Column:
    """Sum ``column`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(
        when(condition, col(column) if isinstance(column, str) else column).otherwise(0)
    )
