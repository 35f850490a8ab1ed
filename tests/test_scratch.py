from types import SimpleNamespace

import pytest

from tripmart.errors import TripmartError
from tripmart.scratch import checkpoint, materialize, scratch_path, shared_folder


def fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a stub SparkSession with a dummy cluster master URL."""
    context = SimpleNamespace(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "work").startswith("hdfs:///shared/tripmart/work-")
    assert scratch_path(session, "work") != scratch_path(session, "work")


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(TripmartError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session())


def test_checkpointed_and_materialized_data_survive_source_overwrite(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(3).write.parquet(path)
    snapshots = [
        checkpoint(spark.read.parquet(path)),
        materialize(spark.read.parquet(path), "test"),
    ]
    spark.range(9).write.parquet(path, mode="overwrite")
    assert [df.count() for df in snapshots] == [3, 3]
