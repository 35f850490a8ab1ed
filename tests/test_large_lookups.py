"""Tests for correctness and skew handling in joins to lookup tables too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, zeroifnull

from tests.support.compare import assert_same_table
from tripmart.marts.queries import route_fare_outliers
from tripmart.models.queries import trip_anomaly_scores
from tripmart.operators import bloom
from tripmart.operators.asof import join_asof_forward
from tripmart.operators.components import connected_components
from tripmart.operators.joins import join_lookup
from tripmart.patterns.queries import near_duplicate_trip_groups
from tripmart.quality.queries import reversed_trips


@pytest.mark.parametrize(
    ("hot_key", "how", "uses"),
    [(None, "left", None), (0, "inner", "count"), (1, "left", None)],
)
def test_hot_key_duplicates_are_distributed_across_tasks(
    spark, large_lookups, hot_key, how, uses
):
    id_col = col("id")
    join_key = when(id_col % 2 == 0, hot_key).otherwise(id_col)
    skewed_df = spark.range(6000, numPartitions=24).select(join_key.alias("key"))
    lookup_df = skewed_df.groupBy("key").count().filter(zeroifnull("key") % 3 == 0)

    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, uses)
    actual = joined_df.withColumn("task", spark_partition_id()).collect()

    key_counts = Counter(n if n % 2 else hot_key for n in range(6000))
    expected = {(k, None if (k or 0) % 3 else n): n for k, n in key_counts.items()}
    expected = {row: n for row, n in expected.items() if how == "left" or row[1]}
    assert joined_df.columns == ["key", "count"]
    assert Counter(row[:2] for row in actual) == expected
    hot_rows_per_task = Counter(row.task for row in actual if row.key == hot_key)
    assert max(hot_rows_per_task.values()) <= key_counts[hot_key] / 3


@pytest.mark.parametrize(
    ("how", "keys"), [("left_semi", [None, 1]), ("left_anti", [2, 3])]
)
def test_semi_and_anti_joins_preserve_duplicates(spark, large_lookups, how, keys):
    df = spark.range(400).select(nullif(col("id") % 4, lit(0)).alias("key"))
    lookup_df = spark.range(2).select(nullif("id", lit(0)).alias("key"))
    actual = join_lookup(df, lookup_df, ["key"], how).collect()
    assert Counter(key for (key,) in actual) == dict.fromkeys(keys, 100)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom.bloom_filter_rows(
        spark.range(100_000), spark.range(5000), ["id"], 5000
    )
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.filter("id >= 5000").count() < 950


@pytest.mark.parametrize("n_keys", [200, 5000])
def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch, n_keys):
    monkeypatch.setattr(bloom, "MAX_WORDS", 16)
    filtered_df = bloom.bloom_filter_rows(
        spark.range(9000), spark.range(n_keys), ["id"], n_keys
    )
    assert filtered_df.filter(col("id") < n_keys).count() == n_keys


def test_connected_components_handles_star_graph(spark, large_lookups):
    edges_df = spark.range(500).select("id", lit(1).cast("long").alias("hub"))
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 500)
    ]


def test_asof_join_distributes_hot_timestamp_across_tasks(spark, large_lookups):
    noon = lit("2024-01-05 12:00:00").cast("timestamp_ntz")
    skewed_df = spark.range(3000).withColumns({"zone": lit(1), "at": noon})
    joined_df = join_asof_forward(skewed_df, skewed_df, "zone", "at", "id")
    actual = joined_df.select("next.id", spark_partition_id()).collect()
    assert Counter(event_id for event_id, _ in actual) == {0: 3000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 1000


def test_join_of_empty_inputs_returns_no_rows(spark, large_lookups):
    empty_df = spark.range(0)
    assert join_lookup(empty_df, empty_df, ["id"], "left").collect() == []


def test_rejects_mismatched_join_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="differ in type"):
        join_lookup(df, df.select(col("id").cast("int")), ["id"])


@pytest.mark.parametrize(
    "query",
    [
        route_fare_outliers,
        near_duplicate_trip_groups,
        reversed_trips,
        trip_anomaly_scores,
    ],
)
def test_salted_join_matches_broadcast_join(spark, awkward_dir, request, query):
    broadcast_result = query(spark, awkward_dir).toArrow()
    request.getfixturevalue("large_lookups")
    assert broadcast_result.num_rows > 0
    assert_same_table(query(spark, awkward_dir), broadcast_result)
