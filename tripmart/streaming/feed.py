"""Stream files from an inbox directory, and replay stored tables through it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.functions.calendar import month_ordinal
from tripmart.operators.frames import collect_months
from tripmart.schemas import SOURCE_PERIOD_COLUMNS
from tripmart.scratch import scratch_path
from tripmart.sources.parquet import write_folders
from tripmart.sources.storage import Folder
from tripmart.staging.conform import with_alternative_names


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int = 2**40
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories.

    Files may use either name of a renamed column. A type mismatch fails the stream.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes, "recursiveFileLookup": True}
    return spark.readStream.load(
        path, "parquet", with_alternative_names(schema), **options
    )


def replay(
    df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery], parts: int = 3
) -> None:
    """Backfill a streaming job from a stored table, in source month order.

    The parts are written in one pass, then moved into a new inbox one at a time. The job runs until
    caught up for each part, like a scheduled run, so every restart resumes from its checkpoint.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    folder = Folder(spark, root)
    parts_df = df.withColumn("part", _assign_part_number(df, parts))
    write_folders(parts_df, root, ["part"], compression="zstd")
    folder.make_subfolder("inbox")
    for part in range(parts):
        if folder.has(f"part={part}"):
            folder.move(f"part={part}", f"inbox/{part}")
        start_query(read_inbox(spark, f"{root}/inbox", df.schema)).awaitTermination()


def _assign_part_number(df: DataFrame, parts: int) -> Column:
    """Assign rows to parts in source month order, splitting each boundary month by row hash."""
    months = collect_months(df, SOURCE_PERIOD_COLUMNS)
    position = month_ordinal(SOURCE_PERIOD_COLUMNS) * parts + pmod(
        xxhash64(*df.columns), parts
    )
    boundaries = range(1, parts) if months else []
    past_boundary = [
        position >= months[i * len(months) // parts].ordinal * parts + i
        for i in boundaries
    ]
    return sum((flag.cast("int") for flag in past_boundary), lit(0))
