"""Partitioned Parquet writes."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import settings

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}


def write_folders(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str = "error",
    **options: str
) -> None:
    """Write ``rows`` partitioned by ``columns``, without sorting them first.

    By default, each task buffers and sorts all its rows to write one file at a time. With
    concurrent writers it keeps one file open per partition, and only falls back to sorting the
    remaining rows if it reaches the writer limit.
    """
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.options(**options).parquet(path, mode, list(columns))


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Keep the config set until the session's last write ends; it must not change mid-write."""
    with _lock:
        if not _active_writes[spark]:
            _conf_overrides[spark] = ExitStack()
            _conf_overrides[spark].enter_context(
                settings(spark, _CONCURRENT_WRITERS_CONF)
            )
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _conf_overrides.pop(spark).close()
