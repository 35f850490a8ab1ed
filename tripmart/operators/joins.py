"""Join and union helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tripmart.functions.predicates import all_of
from tripmart.operators.bloom import bloom_filter_rows
from tripmart.schemas import PERIOD_COLUMNS
from tripmart.scratch import materialize

# Lookup tables are narrow, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Keys are counted in a fixed number of hash buckets. A bucket is hot if it holds more than
# 1 / _HOT_BUCKET_DIVISOR of all rows.
_NUM_BUCKETS = 1 << 16
_HOT_BUCKET_DIVISOR = 1 << 14


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    non_null_keys: bool = False,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns.

    Set ``non_null_keys`` if either side has no null keys, so that Spark can use its faster hash
    table for integer keys.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in right_aliases.items()]
    condition = all_of(
        key == other if non_null_keys else key.eqNullSafe(other)
        for key, other in key_pairs
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger table is returned unchanged and uses a shuffle join, where Spark splits skewed keys.
    """
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def materialize_lookup(summary: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of unknown size before joining it back to its source rows.

    In a single plan, Spark would shuffle the source rows before learning that the aggregate is
    small. It also could not split skewed keys, as the aggregate would already be partitioned by key.
    """
    return broadcast_if_small(materialize(summary, label))


class Lookup:
    """A materialized lookup ``table`` of any size that supports skew-tolerant joins.

    A small table is broadcast. A large one uses a salted join: rows with a hot key are distributed
    across many tasks, and matching lookup rows are replicated to each. Detecting hot keys takes an
    extra pass over the input, unless ``uses`` names a table column holding the input row count of
    each potentially hot key.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], uses: str | None = None):
        self._table = table
        self._on = list(on)
        self._uses = uses
        self._size = table.count()

    def join(
        self, df: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``df`` to the table with a null-safe inner, left, semi or anti join.

        The join keys must have the same types on both sides, and ``df`` must be deterministic.
        Set ``costly`` to materialize ``df`` instead of computing it twice. Inner and semi joins
        apply a Bloom filter on the join keys before the shuffle.
        """
        if df.select(*self._on).dtypes != self._table.select(*self._on).dtypes:
            raise ValueError(
                f"the keys {self._on} differ in type, and so would hash differently"
            )
        if self._size <= MAX_BROADCAST_ROWS:
            non_null_keys = not any(df.schema[name].nullable for name in self._on)
            return join_null_safe(
                df, broadcast(self._table), self._on, how, non_null_keys
            )
        if how in ("inner", "left_semi"):
            df = bloom_filter_rows(df, self._table, self._on, self._size)
        return self._salted(materialize(df, "probes") if costly else df, how)

    def _salted(self, df: DataFrame, how: str) -> DataFrame:
        bucket = pmod(xxhash64(*self._on), _NUM_BUCKETS)
        count_col = self._uses
        df, table = (side.withColumn("_bucket", bucket) for side in (df, self._table))
        hot_buckets = (
            _find_hot_buckets(table, F.sum(count_col))
            if count_col
            else _find_hot_buckets(df, count("*"))
        )
        df, table = (
            side.join(broadcast(hot_buckets), "_bucket", "left") for side in (df, table)
        )

        # Unlike a random salt, this hash is stable across task retries. The numeric columns spread
        # rows within a partition, and the partition id spreads identical rows.
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        num_salts = coalesce("_salts", lit(1))
        df = df.withColumn(
            "_salt", pmod(xxhash64(spark_partition_id(), *numeric_cols), num_salts)
        )
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        joined = join_null_safe(df, table, [*self._on, "_salt"], how)
        return joined.drop("_bucket", "_salts", "_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` that is used only once. See ``Lookup``."""
    return Lookup(lookup, on, uses).join(df, how)


def _find_hot_buckets(bucketed: DataFrame, size: Column) -> DataFrame:
    """Return buckets whose ``size`` exceeds the skew threshold, with their number of ``_salts``."""
    bucket_sizes = materialize(
        bucketed.groupBy("_bucket").agg(size.alias("size")), "buckets"
    )
    rows_per_salt = max(
        (bucket_sizes.agg(F.sum("size")).first()[0] or 0) / _HOT_BUCKET_DIVISOR, 1
    )
    salt_counts = bucket_sizes.select(
        "_bucket", ceil(col("size") / rows_per_salt).alias("_salts")
    )
    return salt_counts.filter(col("_salts") > 1)


def merge_monthly_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Merge summaries that each have one row per month, keeping every month present in any input.

    If a summary is missing a month, its counts are 0 and its other columns are null.
    """
    unioned = union_all(summaries)
    metric_types = {
        name: dtype for name, dtype in unioned.dtypes if name not in PERIOD_COLUMNS
    }
    merged = unioned.groupBy(*PERIOD_COLUMNS).agg(
        *[F.max(name).alias(name) for name in metric_types]
    )
    return merged.fillna(
        0, [name for name, dtype in metric_types.items() if dtype == "bigint"]
    )
