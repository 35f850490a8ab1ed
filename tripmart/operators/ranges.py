"""Partition counts that bound range partition size, independent of the shuffle partition setting."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

# Sorting this many trips takes about 200 MB per task. Range boundaries are sampled, so a partition
# may be slightly larger.
MAX_RANGE_ROWS = 500_000

# Smaller partitions do not justify the overhead of a separate task and output file.
_MIN_RANGE_ROWS = 50_000

_NUM_HASH_BUCKETS = 64


def range_partition_count(spark: SparkSession, size: int) -> int:
    """Return the partition count for ``size`` rows: up to one per core, or more if oversized."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // _MIN_RANGE_ROWS)
    return max(1, parallelism, ceil(size / MAX_RANGE_ROWS))


def balanced_partition_count(df: DataFrame, column: str) -> int | None:
    """Return the ``range_partition_count`` for ``df``, or ``None`` if ``column`` is too skewed.

    A column is too skewed if a single value exceeds the partition row limit. Rows are counted per
    hash bucket to minimize the shuffle, so a hot key shows up as a bucket far above the mean.
    """
    bucket_counts = df.groupBy(pmod(xxhash64(column), _NUM_HASH_BUCKETS)).count()
    sizes = [size for _, size in bucket_counts.collect()]
    if max(sizes, default=0) - sum(sizes) / _NUM_HASH_BUCKETS > MAX_RANGE_ROWS:
        return None
    return range_partition_count(df.sparkSession, sum(sizes))
