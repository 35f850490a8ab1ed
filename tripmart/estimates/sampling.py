"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from tripmart.functions.keys import null_safe_hash
from tripmart.operators.joins import join_null_safe, materialize_lookup
from tripmart.operators.running import compute_block_offsets

# Rows are assigned to 2**14 buckets by the leading bits of their hash.
_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key_columns: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``one_in`` rows per stratum, rounded up, and add a ``weight`` column.

    Each row is hashed on the seed and its unique ``key_columns``, and the lowest hashes are kept,
    so the sample does not depend on input order or partitioning. A first pass counts the rows per
    hash bucket. Only buckets that contribute to the sample are then shuffled, and each bucket is
    ranked independently.
    """
    hashed_df = df.withColumn(
        "_ticket", xxhash64(lit(seed), null_safe_hash(key_columns))
    )
    hashed_df = hashed_df.withColumn("_lot", shiftright("_ticket", 64 - _BUCKET_BITS))
    selected_buckets_df = (
        compute_block_offsets(
            hashed_df.withColumn("_rows", lit(1)), strata, "_lot", ["_rows"]
        )
        .withColumn("_drawn", ceil(col("_rows_total") / one_in))
        .filter(col("_rows_before") < col("_drawn"))
    )
    bucket_window = Window.partitionBy("_lot", *strata).orderBy("_ticket", *key_columns)
    return (
        join_null_safe(
            hashed_df,
            materialize_lookup(selected_buckets_df, "winning-lots"),
            ["_lot", *strata],
        )
        .withColumn("_rank", col("_rows_before") + row_number().over(bucket_window))
        .filter(col("_rank") <= col("_drawn"))
        .select(*df.columns, (col("_rows_total") / col("_drawn")).alias("weight"))
    )
