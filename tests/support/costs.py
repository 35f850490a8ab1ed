"""Collect execution metrics from Spark's event log and generate enough trips to measure them."""

import json
import random
import tempfile
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support.rows import make_raw_df, record

TRIP_COUNT = 30_000


class ExecutionMetrics(NamedTuple):
    shuffled_bytes: int
    write_memory: (
        int  # peak execution memory, in bytes, of any task writing directly from a scan
    )
    shuffled_rows: list[int]  # shuffle records read per task


def write_trips(spark: SparkSession, data_dir: Path) -> str:
    """Write ``TRIP_COUNT`` unsorted synthetic trips spanning two months and return the directory."""
    rng = random.Random(0)
    records = [
        record(
            datetime(2024, 1, 30) + timedelta(seconds=offset),
            rng.randrange(60, 3600),
            pulocationid=rng.randrange(1, 9),
            dolocationid=rng.randrange(1, 9),
        )
        for offset in rng.sample(range(4 * 86_400), TRIP_COUNT)
    ]
    pq.write_table(
        make_raw_df(spark, records).toArrow(), data_dir / "raw_trips.parquet"
    )
    reissued_df = make_raw_df(spark, [record(delivered_at=datetime(2024, 3, 1))])
    pq.write_table(reissued_df.toArrow(), data_dir / "reissued_trips.parquet")
    return str(data_dir)


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    tasks = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    writer_peak_memory = [
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
        and task["Input Metrics"]["Records Read"]
    ]
    shuffle_bytes_written = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    shuffle_records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    return ExecutionMetrics(
        shuffle_bytes_written, max(writer_peak_memory, default=0), shuffle_records_read
    )


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "events").read_text().splitlines()
        ]
