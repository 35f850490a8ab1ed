"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    lit,
    rand,
    spark_partition_id,
)

from tests.support.rows import make_month_records, make_raw_df
from tripmart.marts import queries as marts
from tripmart.months import Month
from tripmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tripmart.operators.repeats import flag_possible_duplicates
from tripmart.patterns import queries as patterns
from tripmart.plans.staging import stage_months
from tripmart.quality import queries as quality
from tripmart.quality.raw_gate import raw_report
from tripmart.session import settings
from tripmart.sources import inputs
from tripmart.staging.queries import staged_trips
from tripmart.staging.trips import stage_by_month
from tripmart.star.facts import fact_rows
from tripmart.star.queries import star_join

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that executes a DataFrame and returns only its final (post-AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield get_final_plan


def test_staging_preaggregates_then_shuffles_once_then_hashes(
    spark, sample_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(staged_trips(spark, sample_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_max" in pre_shuffle
    assert "sha2" in post_shuffle and "sha2" not in pre_shuffle
    assert "GreaterThanOrEqual(pulocationid,1)" in pre_shuffle
    assert "store_and_fwd_flag" not in pre_shuffle


def test_stage_by_month_shuffles_twice_before_adding_hash_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(stage_by_month(inputs.raw_trips(spark, sample_dir)))
    last_stage, middle_stage, first_stage = plan.split("Exchange ")
    assert "partial_max" in first_stage
    assert "sha2" in last_stage and "sha2" not in first_stage + middle_stage


@pytest.mark.parametrize(
    "query",
    [
        quality.duplicate_trip_audit,
        quality.fact_key_and_volume_checks,
        quality.repeated_trip_ids,
    ],
)
def test_duplicate_report_preaggregates_and_shuffles_once(
    spark, sample_dir, plan_of, query
):
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        plan = plan_of(query(spark, sample_dir))
    _, pre_shuffle = re.split(
        r"Exchange hashpartitioning\([^)]*(?:trip_id|tpep_pickup)", plan
    )
    assert "partial_count" in pre_shuffle and plan.count("FileScan") == 1


def test_fact_table_is_built_without_shuffle(spark, lake, plan_of):
    stage_months(lake, make_raw_df(spark, make_month_records(2024, 1)))
    assert "Exchange" not in plan_of(fact_rows(lake.staged.read()))


def test_raw_report_prunes_columns_and_pushes_down_month_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        raw_report(inputs.raw_trips(spark, sample_dir), months=[Month(2024, 2)])
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 9
    assert "EqualTo(source_month,2)" in plan


def test_star_join_does_not_shuffle_fact_table(spark, sample_dir, plan_of):
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        plan = plan_of(star_join(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 5
    assert "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast(spark, plan_of):
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        joined_df = spark.range(5).join(
            broadcast_if_small(spark.range(11), max_rows=10), "id"
        )
        assert "Broadcast" not in plan_of(joined_df)


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    num_pairs = MAX_BROADCAST_ROWS + 1
    key = least(floor(col("id") / 2), lit(num_pairs)).alias("key")
    skewed_df = spark.range(0, 4 * num_pairs, numPartitions=8).select(key)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, NO_AUTOMATIC_BROADCASTS | skew_join_conf):
        flagged_df = flag_possible_duplicates(
            skewed_df.withColumn("noise", rand(1)), ["key"], "repeated"
        )
        flagged_df = flagged_df.filter("repeated").withColumn(
            "task", spark_partition_id()
        )
        task_counts_df = flagged_df.groupBy("task").agg(
            count_if(col("key") == num_pairs), F.max("noise")
        )
        assert "SortMergeJoin" in plan_of(task_counts_df)
        hot_key_counts = [row[1] for row in task_counts_df.collect()]
    assert sum(hot_key_counts) == 2 * num_pairs
    assert max(hot_key_counts) <= sum(hot_key_counts) / 2


@pytest.mark.parametrize(
    "query",
    [
        quality.vendor_rejection_rates,
        quality.raw_day_gaps,
        marts.borough_flow_matrix,
        marts.borough_monthly_growth,
        marts.fare_by_distance,
        marts.payment_mix_by_month,
        marts.revenue_subtotals,
        marts.route_travel_times,
        marts.time_slot_demand,
        marts.tip_rate_distribution,
        marts.zone_net_flow,
        patterns.next_pickup_wait,
        patterns.peak_concurrent_trips,
        patterns.shareable_trips,
    ],
)
def test_summary_scans_trips_once_and_stays_distributed(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet .*raw_trips", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
