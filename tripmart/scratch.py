"""Scratch storage that is shared by all executors and survives executor loss.

Data is stored under ``spark.checkpoint.dir``. Lazy DataFrames may read it until the session ends,
so nothing is deleted except when a ``ScratchTable`` overwrites its own data. Configure a retention
policy on the directory.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import TripmartError


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise TripmartError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/tripmart/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage and isolate it from source changes."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is columnar and has size statistics, so a downstream join
    broadcasts it if it is small and shuffles it otherwise.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTable:
    """A scratch table that is overwritten on each iteration, so only one copy is stored."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._path = scratch_path(spark, purpose)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` must not depend on the table."""
        df.write.parquet(self._path, mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(self._path)
