"""Exact distributions, as counts per distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    when,
)

from tripmart.functions.labels import label_at_index

_BANDS_PER_DOUBLING = 8


def value_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per group and ``column_name``, in one pass.

    Nulls are counted too. Counts are partially aggregated before the shuffle, and the shuffle key
    includes the value, so a large group does not overload a single task.
    """
    return (
        df.select(*by, posexplode(array(*columns)).alias("_position", "value"))
        .groupBy(*by, "_position", "value")
        .agg(count("*").alias("copies"))
        .select(
            *by,
            label_at_index(col("_position"), columns).alias("column_name"),
            "value",
            "copies"
        )
    )


def magnitude_band(value: Column) -> Column:
    """Return a log-scale band index, non-decreasing in ``value``, for partitioning a histogram.

    There are eight bands per power of two. Regardless of the data, a band holds at most 1.4 million
    distinct 32-bit floats, and there are fewer than 4,500 bands.
    """
    min_exponent, max_exponent = -150.0, 129.0
    exponent = greatest(log2(F.abs(value)), lit(min_exponent))
    exponent = least(exponent, lit(max_exponent)) - min_exponent
    band = floor(exponent * _BANDS_PER_DOUBLING)
    return when(value < 0, -band).otherwise(band)
