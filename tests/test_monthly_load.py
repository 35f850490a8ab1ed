"""Tests for per-file failure handling in the scheduled load, using synthetic corruption."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support.rows import (
    list_parquet_files,
    make_month_records,
    make_raw_df,
    values,
)
from tripmart.months import Month, month_range
from tripmart.plans import monthly
from tripmart.rules import LoadPolicy, RawLimits
from tripmart.schemas import SOURCE_PERIOD_COLUMNS

MONTHS = month_range(Month(2024, 1), Month(2024, 6))


@pytest.fixture
def publish(spark, tmp_path):
    def write_source_file(month, drop_columns=(), corrupt=bytes):
        raw_df = make_raw_df(spark, make_month_records(2024, month)).drop(
            *SOURCE_PERIOD_COLUMNS, *drop_columns
        )
        pq.write_table(raw_df.toArrow(), path := tmp_path / f"2024-{month:02d}.parquet")
        path.write_bytes(corrupt(path.read_bytes()))

    return write_source_file


@pytest.fixture
def load(lake, tmp_path):
    def run_load(retry=False):
        template = f"{tmp_path}/{{year}}-{{month}}.parquet"
        policy = LoadPolicy(RawLimits(2))
        summary_df = monthly.load_monthly_files(lake, template, MONTHS, policy, retry)
        return [
            row[1:] for row in values(summary_df, "period", "status", "staged_rows")
        ]

    return run_load


def test_file_failures_are_isolated_and_retry_loads_corrected_files(
    lake, publish, load
):
    publish(1)
    publish(2, corrupt=lambda data: data[: len(data) // 2])
    publish(3, corrupt=lambda data: data[:4] + b"\xff" * 400 + data[404:])
    publish(4, drop_columns=["passenger_count"])
    publish(5)
    failures = [("unreadable", 0), ("unreadable", 0), ("staging_columns", 0)]
    assert load() == [("staged", 3), *failures, ("staged", 3), ("source_present", 0)]
    recorded_failures = values(lake.load_failures.read(), "month", "missing_column")
    assert recorded_failures == [
        (2, None),
        (3, None),
        (4, "passenger_count"),
        (6, None),
    ]

    january_partition = f"{lake.raw_dir}/source_year=2024/source_month=1"
    files_before_retry = list_parquet_files(lake.compact.path) | list_parquet_files(
        january_partition
    )
    for month in range(1, 6):
        publish(month)
    expected_after_retry = [
        ("kept", 3),
        *[("staged", 3)] * 3,
        ("kept", 3),
        ("source_present", 0),
    ]
    assert load(retry=True) == expected_after_retry
    assert values(lake.load_failures.read(), "month") == [6]
    assert files_before_retry < list_parquet_files(
        lake.compact.path
    ) | list_parquet_files(lake.raw_dir)


def test_connection_timeout_is_not_treated_as_corrupt_file(publish, load, monkeypatch):
    def raise_timeout(*_):
        raise PySparkException("Connection timed out")

    publish(1)
    monkeypatch.setattr(monthly, "read_monthly_file", raise_timeout)
    with pytest.raises(PySparkException, match="timed out"):
        load()
