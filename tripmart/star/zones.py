"""Zone lookup joins for trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.functions.casts import to_integer
from tripmart.operators.joins import broadcast_if_small


def with_zone(
    df: DataFrame, zones: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Left join zone attributes on ``join_key``, each given as ``new_name="lookup_column"``.

    Attributes are null for zones missing from the lookup.
    """
    lookup = zones.select(
        to_integer(col("locationid")).alias(join_key),
        *[col(source).alias(name) for name, source in columns.items()],
    )
    return df.join(broadcast_if_small(lookup), join_key, "left")


def with_pickup_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone(df, zones, "pulocationid", pickup_borough="borough")
