"""Tests for per-trip shuffle, storage and memory costs."""

from collections import Counter
from datetime import datetime, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tests.support.compare import assert_same_table
from tests.support.costs import TRIP_COUNT, measure_execution
from tests.support.rows import list_parquet_files, make_raw_df, record, values
from tripmart.operators import ranges
from tripmart.operators.asof import join_asof_forward
from tripmart.operators.frames import create_df_from_rows
from tripmart.operators.numbering import with_row_number
from tripmart.patterns import queries as patterns
from tripmart.plans import queries as plans
from tripmart.plans.curation import build_fact, sync_fact
from tripmart.plans.staging import stage_months
from tripmart.plans.summaries import layer_totals
from tripmart.schemas import DROPOFF, INT, TIMESTAMP_NTZ, build_schema
from tripmart.session import settings
from tripmart.sources import inputs
from tripmart.staging.compact import stage_compact
from tripmart.staging.deliveries import merge_versions
from tripmart.staging.trips import stage
from tripmart.star.facts import sequenced_fact_rows
from tripmart.streaming import queries as streaming
from tripmart.streaming.feed import replay
from tripmart.streaming.layers import maintain_staged
from tripmart.streaming.state import StreamState

ONE_SHUFFLE_PARTITION = {"spark.sql.shuffle.partitions": "1"}


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", TRIP_COUNT // 15)


@pytest.fixture
def copies_dir(spark, tmp_path):
    """Write ``TRIP_COUNT`` duplicates of a synthetic trip with increasing totals to a directory."""
    df = spark.range(1, TRIP_COUNT + 1).crossJoin(
        broadcast(make_raw_df(spark, [record()]))
    )
    df = df.withColumn("total_amount", col("id").cast("double")).drop("id")
    df.write.parquet(f"{tmp_path}/raw_trips.parquet")
    return str(tmp_path)


def test_next_pickup_wait_shuffles_only_natural_keys(spark, trips_dir):
    metrics = measure_execution(
        spark, patterns.next_pickup_wait(spark, trips_dir).collect
    )
    assert 0 < metrics.shuffled_bytes < 150 * TRIP_COUNT


def test_asof_join_finds_next_event_across_dense_and_sparse_hours(spark):
    def time_at(minute):
        return datetime(2024, 1, 1) + timedelta(minutes=minute)

    schema = build_schema(key=INT, at=TIMESTAMP_NTZ, id=INT)
    events = [
        (1, time_at(minute), -n)
        for n, minute in enumerate([70, 90] * 2500 + [10, 200, 200])
    ]
    probes = [
        (1, time_at(minute), n)
        for n, minute in enumerate([5, 20, 70, 71, 95, 130, 201] * 3)
    ]
    dfs = [create_df_from_rows(spark, rows, schema) for rows in (probes * 2, events)]
    actual = (
        join_asof_forward(*dfs, "key", "at", "id")
        .select(*schema.names, "next")
        .collect()
    )
    expected = [
        (
            *probe,
            min((event[1:] for event in events if event[1] >= probe[1]), default=None),
        )
        for probe in probes * 2
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    "query",
    [
        plans.run_monthly_load,
        plans.build_fact_sequenced,
        plans.dim_time_from_monday,
        plans.stage_trips_compact,
        streaming.stream_raw_quality,
        streaming.stream_zone_hourly_demand,
        plans.land_raw_months,
    ],
)
def test_write_tasks_do_not_buffer_rows(spark, trips_dir, query):
    assert (
        measure_execution(spark, lambda: query(spark, trips_dir)).write_memory
        < 64 * TRIP_COUNT
    )


def test_sync_does_not_shuffle_trips_in_unchanged_months(spark, trips_dir, lake):
    build_fact(lake, stage_months(lake, inputs.raw_trips(spark, trips_dir)))
    assert measure_execution(spark, lambda: sync_fact(lake)).shuffled_bytes < TRIP_COUNT


def test_distinct_count_shuffles_fewer_bytes_than_full_trip_ids(spark, trips_dir):
    totals_df = layer_totals(plans.create_lake_with_fact(spark, trips_dir))
    assert measure_execution(spark, totals_df.collect).shuffled_bytes < 56 * TRIP_COUNT
    assert totals_df.agg(F.sum("distinct_trips")).first()[0] == TRIP_COUNT


def test_merge_hashes_trip_ids_after_final_shuffle(spark, lake, capsys):
    stage_months(lake, make_raw_df(spark, [record()]))
    reissued_df = make_raw_df(spark, [record(delivered_at=datetime(2024, 3, 1))])
    merge_versions(
        lake.staged_with_lineage.read(), stage(reissued_df, per=["delivered_at"])
    ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange ", 1)
    assert "sha2" in post_shuffle_plan
    assert "sha2" not in pre_shuffle_plan and "trip_id" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "query",
    [
        plans.build_fact_trips,
        streaming.stream_stage_trips,
    ],
)
def test_stored_trip_ids_compress_well_below_64_bytes(spark, trips_dir, query):
    files = query(spark, trips_dir).inputFiles()
    footers = [pq.read_metadata(unquote(urlparse(file).path)) for file in files]
    id_chunks = [
        meta.row_group(n).column(0)
        for meta in footers
        for n in range(meta.num_row_groups)
    ]
    assert {chunk.path_in_schema for chunk in id_chunks} == {"trip_id"}
    assert sum(chunk.total_compressed_size for chunk in id_chunks) < 45 * TRIP_COUNT


def test_row_numbering_scales_task_count_not_task_size(spark):
    num_rows = 4 * ranges.MAX_RANGE_ROWS

    def number_descending():
        numbered_df = with_row_number(spark.range(num_rows), [desc("id")], "number")
        assert (
            numbered_df.filter(col("number") == num_rows - col("id")).count()
            == num_rows
        )

    with settings(spark, ONE_SHUFFLE_PARTITION):
        metrics = measure_execution(spark, number_descending)
    assert max(metrics.shuffled_rows) < 1.5 * ranges.MAX_RANGE_ROWS
    assert ranges.range_partition_count(spark, 1000 * num_rows) == 4000


def test_sequenced_fact_prunes_unused_columns_before_sort(spark):
    fact_df = sequenced_fact_rows(stage_compact(make_raw_df(spark, [record()])))
    sorted_columns = set(spark.read.parquet(*fact_df.inputFiles()).columns)
    assert "fare_amount" in sorted_columns
    assert not sorted_columns & {
        DROPOFF,
        "pickup_weekend",
        "rate_code_name",
        "payment_type_name",
    }


@pytest.mark.parametrize(
    "folder, trips", [("trips_dir", TRIP_COUNT), ("copies_dir", 1)]
)
def test_hourly_demand_is_recomputed_in_bounded_tasks(
    spark, request, small_ranges, folder, trips
):
    data_dir = request.getfixturevalue(folder)

    def recompute():
        assert (
            sum(values(streaming.stream_zone_hourly_demand(spark, data_dir), "trips"))
            == trips
        )

    with settings(spark, ONE_SHUFFLE_PARTITION):
        assert (
            max(measure_execution(spark, recompute).shuffled_rows)
            < 1.5 * ranges.MAX_RANGE_ROWS
        )


def test_fact_build_shuffles_each_trip_once(spark, trips_dir, small_ranges):
    metrics = measure_execution(spark, lambda: plans.build_fact_trips(spark, trips_dir))
    assert TRIP_COUNT <= sum(metrics.shuffled_rows) < 1.1 * TRIP_COUNT


def test_range_partitioned_staging_writes_same_trips_to_few_files(
    spark, trips_dir, lake, small_ranges
):
    raw_df = inputs.raw_trips(spark, trips_dir)
    higher_total_df = raw_df.withColumn("total_amount", col("total_amount") + 1)
    months = stage_months(lake, raw_df.union(higher_total_df))
    assert_same_table(lake.staged.read(), stage(higher_total_df))
    assert len(list_parquet_files(lake.staged.path)) < ranges.range_partition_count(
        spark, 2 * TRIP_COUNT
    ) + len(months)


def test_heavily_duplicated_trip_does_not_cause_task_skew(
    spark, copies_dir, small_ranges
):
    def build():
        assert values(plans.build_fact_trips(spark, copies_dir), "total_amount") == [
            TRIP_COUNT
        ]

    assert max(measure_execution(spark, build).shuffled_rows) < ranges.MAX_RANGE_ROWS


def test_stream_shuffles_each_trip_in_new_month_once(spark, trips_dir, lake, tmp_path):
    def start_query(stream_df):
        return maintain_staged(stream_df, lake.staged, StreamState(f"{tmp_path}/state"))

    metrics = measure_execution(
        spark, lambda: replay(inputs.raw_trips(spark, trips_dir), start_query, parts=1)
    )
    assert lake.staged.read().count() == TRIP_COUNT
    assert TRIP_COUNT <= sum(metrics.shuffled_rows) < 1.1 * TRIP_COUNT
