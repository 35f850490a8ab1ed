"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in a single task's memory. This module
instead computes value counts, sums them per magnitude band to find the few bands that contain a
target rank, and sorts only those bands.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tripmart.functions.predicates import any_of
from tripmart.operators.histograms import magnitude_band, value_counts
from tripmart.operators.running import with_running_totals


class Percentile(NamedTuple):
    """The value at position ``fraction * (n - 1)`` among a column's sorted non-null values.

    Fractional positions use linear interpolation, or the lower value if ``interpolate`` is false.
    """

    column: str
    fraction: float
    interpolate: bool = True


def exact_percentiles(
    df: DataFrame, by: Sequence[str], percentiles: Mapping[str, Percentile]
) -> DataFrame:
    """Compute exact percentiles, returning one row per group that has non-null values.

    The output has the ``by`` columns, a double column per entry in ``percentiles``, and
    ``group_size``, the largest non-null count among the requested columns.
    """
    columns = list(
        dict.fromkeys(percentile.column for percentile in percentiles.values())
    )
    fractions = sorted({percentile.fraction for percentile in percentiles.values()})

    def contains_target_rank(start: Column, end: Column) -> Column:
        return any_of(
            (start - 1 < _position(f)) & (_position(f) < end) for f in fractions
        )

    ranked = with_running_totals(
        value_counts(df, by, columns).filter(col("value").isNotNull()),
        by=[*by, "column_name"],
        order="value",
        block=magnitude_band(col("value")),
        weights=["copies"],
        only_blocks=contains_target_rank(col("copies_before"), col("copies_through")),
    )
    return (
        ranked.withColumn("first_rank", col("copies_running") - col("copies"))
        .filter(contains_target_rank(col("first_rank"), col("copies_running")))
        .groupBy(*by)
        .agg(
            *[
                _aggregate_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            ],
            F.max("copies_total").alias("group_size"),
        )
    )


def _position(fraction: float) -> Column:
    return (col("copies_total") - 1) * float(fraction)


def _aggregate_percentile(percentile: Percentile) -> Column:
    """Build the aggregate expression that computes one percentile from a group's ranked values."""
    is_target_column = col("column_name") == percentile.column
    position = _position(percentile.fraction)

    def value_at(rank: Column) -> Column:
        contains_rank = (col("first_rank") <= rank) & (rank < col("copies_running"))
        return F.max(
            when(is_target_column & contains_rank, col("value").cast("double"))
        )

    lower = value_at(floor(position))
    if not percentile.interpolate:
        return lower
    upper = value_at(ceil(position))
    weight = F.max(when(is_target_column, position - floor(position)))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
