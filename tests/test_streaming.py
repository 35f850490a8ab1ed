"""Test streaming jobs batch by batch, restarting the query before each batch."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_table
from tests.support.rows import (
    list_parquet_files,
    make_month_records,
    make_raw_df,
    record,
    values,
)
from tripmart.plans import curation, staging
from tripmart.rules import RawLimits
from tripmart.schemas import RAW_SCHEMA, REISSUED_SCHEMA
from tripmart.session import settings
from tripmart.sources.lake import Lake
from tripmart.sources.tables import DailyTable, MonthlyTable, Table
from tripmart.staging.trips import stage
from tripmart.streaming import dashboards, layers, spells
from tripmart.streaming.feed import read_inbox, replay
from tripmart.streaming.state import StreamState

JOBS = {
    "staged": layers.maintain_staged,
    "fact_with_lineage": layers.maintain_latest_facts,
    "hourly_demand": dashboards.maintain_hourly_demand,
    "busy_spells": spells.maintain_busy_spells,
}
JUNE = datetime(2024, 6, 1)


def crash_after(func):
    """Wrap ``func`` to simulate a job failure right after it completes."""

    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise ConnectionError

    return wrapper


@pytest.fixture
def feed(spark, tmp_path):
    """Write records to the inbox, then run a job until it has processed all available input."""

    def run(records, job, *args, **kwargs):
        df = make_raw_df(spark, records)
        inbox = str(tmp_path / "inbox")
        df.coalesce(1).write.parquet(inbox, mode="append")
        state = StreamState(str(tmp_path / "state"))
        job(
            read_inbox(spark, inbox, df.schema), *args, state, **kwargs
        ).awaitTermination()

    return run


def test_duplicate_replaces_stored_record_only_if_ranked_higher(feed, lake):
    def ingest_and_get_passenger_counts(**overrides):
        feed([record(**overrides)], layers.maintain_staged, lake.staged)
        return values(lake.staged.read(), "passenger_count")

    assert ingest_and_get_passenger_counts(passenger_count=1) == [1]
    assert ingest_and_get_passenger_counts(
        passenger_count=2, total_amount=26.500000001
    ) == [2]
    assert ingest_and_get_passenger_counts(passenger_count=3, fare_amount=25.0) == [2]
    assert ingest_and_get_passenger_counts(passenger_count=9, total_amount=99.0) == [2]


def test_stream_does_not_overwrite_month_staged_by_batch_load(spark, feed, lake):
    staging.stage_months(lake, make_raw_df(spark, make_month_records(2024, 1)))
    feed(make_month_records(2024, 2, count=1), layers.maintain_staged, lake.staged)
    with pytest.raises(StreamingQueryException, match="another job wrote 2024-01"):
        feed([record()], layers.maintain_staged, lake.staged)
    assert values(lake.staged.read(), "month") == [1, 1, 1, 2]


def test_hourly_demand_retracts_superseded_record(feed, lake):
    job = (dashboards.maintain_hourly_demand, lake.hourly_demand)
    feed([record(), record("2024-01-06 07:59:59.999999")], *job)
    feed([record("2024-06-01 00:00:00")], *job)
    feed([record(total_amount=30.0, passenger_count=5, tip_amount=None)], *job)
    assert values(
        lake.hourly_demand.read(), "window_start", "trips", "passengers", "revenue"
    ) == [
        (datetime(2024, 1, 6, 7), 1, 2, 26.0),
        (datetime(2024, 1, 6, 8), 1, 5, None),
        (datetime(2024, 6, 1, 0), 1, 2, 26.0),
    ]


def test_partially_failed_batch_is_counted_exactly_once(feed, lake, zones, monkeypatch):
    job = (dashboards.maintain_sliding_takings, zones, lake.sliding_takings)
    feed([record()], *job)

    def fail_write(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyTable, "replace_days", fail_write)
        feed([record()], *job)
    feed([record(pulocationid=200)], *job)

    takings = values(
        lake.sliding_takings.read(), "pickup_borough", "reports", "takings"
    )
    assert takings == [("Borough 0", 2, 53.0)] * 4 + [("Borough 2", 1, 26.5)] * 4


def test_monthly_quality_status_updates_as_files_arrive(spark, feed, lake):
    def ingest_and_get_quality(records):
        feed(
            records,
            layers.maintain_raw_quality,
            lake.raw_quality,
            limits=RawLimits(100),
        )
        return values(
            lake.raw_quality.read(), "row_count", "enough_rows", "content_passed"
        )

    assert ingest_and_get_quality([record(seconds=-1)]) == [(1, False, False)]
    assert ingest_and_get_quality([record()] * 99) == [(100, True, True)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_out_of_order_batches_do_not_mix_deliveries(spark, feed, lake):
    raw_df = make_raw_df(
        spark, make_month_records(2024, 1) + make_month_records(2024, 2)
    )
    staging.stage_months(lake, raw_df)
    curation.build_fact(lake)
    february_files = list_parquet_files(f"{lake.fact.path}/year=2024/month=2")
    may, june, july = (datetime(2024, month, 1) for month in (5, 6, 7))
    june_rows = make_month_records(2024, 1, count=2, delivered_at=june)
    job = (layers.maintain_latest_facts, lake.fact_with_lineage)

    feed([june_rows[0], record(passenger_count=0, delivered_at=july)], *job)
    feed(june_rows, *job)
    feed(make_month_records(2024, 1, count=5, delivered_at=may), *job)

    actual = values(lake.fact_with_lineage.read(), "month", "delivered_at")
    assert actual == [(1, june)] * 2 + [(2, None)] * 3
    assert list_parquet_files(f"{lake.fact.path}/year=2024/month=2") == february_files


def test_late_trip_merges_sessions_across_year_boundary(feed, lake):
    def ingest_and_get_sessions(*pickups):
        feed(
            [record(pickup) for pickup in pickups],
            spells.maintain_busy_spells,
            lake.busy_spells,
        )
        sessions = values(
            lake.busy_spells.read(), "first_pickup", "last_pickup", "trips"
        )
        return [
            (f"{first:%H:%M}", f"{last:%H:%M}", trips)
            for first, last, trips in sessions
        ]

    assert ingest_and_get_sessions("2024-01-01 00:05:00", "2023-12-31 23:45:00") == [
        ("23:45", "23:45", 1),
        ("00:05", "00:05", 1),
    ]
    assert ingest_and_get_sessions("2023-12-31 23:55:00", "2023-12-31 23:45:00") == [
        ("23:45", "00:05", 3)
    ]
    assert ingest_and_get_sessions(
        "2024-01-01 00:15:00", "2024-01-01 00:25:00.000001"
    ) == [
        ("23:45", "00:15", 4),
        ("00:25", "00:25", 1),
    ]


def test_query_with_trigger_interval_keeps_running(spark, lake, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    state = StreamState(str(tmp_path / "state"), interval="100 milliseconds")
    query = layers.maintain_staged(
        read_inbox(spark, str(inbox), RAW_SCHEMA), lake.staged, state
    )
    try:
        for month in (1, 2):
            make_raw_df(spark, make_month_records(2024, month)).write.parquet(
                str(tmp_path / "sending")
            )
            (tmp_path / "sending").rename(inbox / str(month))
            # The first call may return after a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.staged.read().count() == 3 * month
    finally:
        query.stop()


def test_replay_emits_months_in_order_split_across_batches(spark, tmp_path):
    raw_df = make_raw_df(
        spark, [row for m in (3, 1, 2) for row in make_month_records(2024, m, count=40)]
    )
    state, batches = StreamState(str(tmp_path)), []

    def collect_batch(batch_df, _):
        batches.append(values(batch_df, "source_month"))

    replay(raw_df, lambda stream_df: state.start(stream_df, collect_batch))

    assert [set(batch) for batch in batches] == [{1, 2}, {2, 3}, {3}]
    assert sum(batches, []) == values(raw_df, "source_month")


def test_incremental_batches_in_one_month_match_single_batch(spark, tmp_path):
    rng, inbox = random.Random(0), tmp_path / "inbox"
    inbox.mkdir()
    for file_index in range(20):
        midnights = [datetime(2024, 1, rng.randint(5, 6)) for _ in range(3)]
        pickups = [day + timedelta(minutes=8 * rng.randint(-3, 3)) for day in midnights]
        totals = [{"total_amount": rng.choice([9.0, 30.0])} for _ in pickups]
        rows = [
            record(pickup, delivered_at=JUNE, **total)
            for pickup, total in zip(pickups, totals)
        ]
        pq.write_table(
            make_raw_df(spark, rows).toArrow(), inbox / f"{file_index}.parquet"
        )

    def start_query(name, max_files):
        table = getattr(Lake.under(spark, f"{tmp_path}/{name}-{max_files}"), name)
        stream_df = spark.readStream.load(
            str(inbox), "parquet", REISSUED_SCHEMA, maxFilesPerTrigger=max_files
        )
        return table, JOBS[name](stream_df, table, StreamState(f"{table.path}-state"))

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        runs = [(*start_query(name, 1), *start_query(name, 20)) for name in JOBS]
    for (
        incremental_table,
        incremental_query,
        single_batch_table,
        single_batch_query,
    ) in runs:
        incremental_query.awaitTermination()
        single_batch_query.awaitTermination()
        assert incremental_query.lastProgress["batchId"] == 19
        assert_same_table(incremental_table.read(), single_batch_table.read())


@pytest.mark.parametrize("name", ["staged", "hourly_demand", "busy_spells"])
def test_late_row_does_not_rewrite_other_days(feed, lake, name):
    table = getattr(lake, name)
    feed([record(), record("2024-01-20 08:00")], JOBS[name], table)
    feed([record("2024-01-20 08:00", total_amount=30.0)], JOBS[name], table)
    other_day_files = list_parquet_files(f"{table.path}/year=2024/month=1/day=20")
    feed([record(total_amount=30.0)], JOBS[name], table)
    assert set() < other_day_files < list_parquet_files(table.path)
    assert table.read().count() == 2


def test_appends_rows_from_current_delivery_and_skips_older_delivery(feed, lake):
    job = (layers.maintain_latest_facts, lake.fact_with_lineage)
    feed([record(delivered_at=JUNE)], *job)
    initial_files = list_parquet_files(lake.fact.path)
    feed([record(seconds=90, delivered_at=datetime(2024, 5, 1))], *job)
    assert list_parquet_files(lake.fact.path) == initial_files
    feed([record(seconds=90, delivered_at=JUNE)], *job)
    assert (
        list_parquet_files(lake.fact.path) > initial_files
        and lake.fact.read().count() == 2
    )


@pytest.mark.parametrize("name", ["staged", "fact_with_lineage"])
def test_crash_after_append_does_not_duplicate_trips(feed, lake, monkeypatch, name):
    table = getattr(lake, name)
    feed([record(delivered_at=JUNE)], JOBS[name], table)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MonthlyTable, "extend", crash_after(MonthlyTable.extend))
        feed([record(seconds=90, delivered_at=JUNE)], JOBS[name], table)
    feed([record(delivered_at=JUNE)], JOBS[name], table)
    assert table.read().count() == 2


def test_reprocessing_applied_batch_leaves_files_unchanged(feed, lake, monkeypatch):
    original_start = StreamState.start
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            StreamState,
            "start",
            lambda self, df, func, _: original_start(self, df, crash_after(func)),
        )
        feed([record()], layers.maintain_staged, lake.staged)
    initial_files = list_parquet_files(lake.staged.path)
    feed([record(passenger_count=0)], layers.maintain_staged, lake.staged)
    assert list_parquet_files(lake.staged.path) == initial_files != set()


def test_raw_quality_recovers_from_crash_before_success_marker(feed, lake, monkeypatch):
    def crash_before_marker(table, _):
        Path(table.path, "_SUCCESS").unlink()
        raise ConnectionError

    job = (layers.maintain_raw_quality, lake.raw_quality)
    feed([record()], *job)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite", crash_before_marker)
        feed([record()], *job)
    feed([record()], *job)
    assert values(lake.raw_quality.read(), "row_count") == [3]


def test_stream_stages_renamed_columns_like_batch_load(spark, lake, tmp_path):
    current_df = make_raw_df(spark, [record()])
    column_mapping = {
        "pulocationid": "pickup_zone_id",
        "dolocationid": "dropoff_zone_id",
    }
    renamed_df = make_raw_df(spark, make_month_records(2024, 2)).withColumnsRenamed(
        column_mapping
    )
    for df in (current_df, renamed_df):
        df.write.parquet(f"{tmp_path}/inbox", mode="append")
    stream_df = read_inbox(spark, f"{tmp_path}/inbox", RAW_SCHEMA)
    state = StreamState(f"{tmp_path}/state")
    layers.maintain_staged(stream_df, lake.staged, state).awaitTermination()
    assert_same_table(lake.staged.read(), stage(current_df).union(stage(renamed_df)))
