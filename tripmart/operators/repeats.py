"""Detect duplicate keys without shuffling full rows, most of which are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from tripmart.operators.joins import join_lookup
from tripmart.scratch import materialize


def flag_possible_duplicates(
    df: DataFrame, key_columns: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for every row with a duplicate on ``key_columns``.

    Only 64-bit hashes of the key are shuffled, so a rare collision can flag a unique row.
    """
    hashed = df.withColumn("_hash", xxhash64(*key_columns))
    counts = hashed.groupBy("_hash").agg(count("*").alias("_copies"))
    duplicate_hashes = materialize(counts.filter(col("_copies") > 1), "repeated-keys")
    flagged = join_lookup(hashed, duplicate_hashes, ["_hash"], "left", uses="_copies")
    return flagged.select(*df.columns, col("_copies").isNotNull().alias(flag_column))
