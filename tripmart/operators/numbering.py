"""Consecutive global row numbers for a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripmart.operators.frames import create_df_from_rows
from tripmart.operators.ranges import range_partition_count
from tripmart.schemas import INT, LONG, build_schema
from tripmart.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Partition count, rather than size, grows with the data. The input
    partition id breaks ties, so even duplicate rows are spread across tasks. Range bounds are
    resampled on every execution, so the sorted rows are materialized once for both passes to read.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            range_partition_count(df.sparkSession, df.count()), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_part"),
            monotonically_increasing_id().alias("_serial"),
        ),
        "ordered",
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += row_count

    # One row per range partition, so it is small enough to broadcast.
    offsets_df = create_df_from_rows(
        df.sparkSession, offsets, build_schema(_part=INT, _shift=LONG)
    )
    return sorted_df.join(broadcast(offsets_df), "_part").select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )
