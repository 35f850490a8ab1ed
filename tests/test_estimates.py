"""Tests comparing approximate queries with exact results from DuckDB."""

import math

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.support.compare import run_sql
from tests.support.rows import values
from tripmart.estimates import queries
from tripmart.estimates.sampling import stratified_sample
from tripmart.estimates.sketches import QUANTILE_MEASURES
from tripmart.functions.keys import null_safe_hash
from tripmart.schemas import PICKUP
from tripmart.sql_text import load_sql


def get_rows_by_stratum(data_dir):
    rows = run_sql(load_sql("stratum_contents"), data_dir).to_pylist()
    return {(row["year"], row["month"], row["pickup_borough"]): row for row in rows}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(load_sql("exact_distinct_counts"), data_dir).to_pydict()
    actual = (
        queries.approx_distinct_trips(spark, data_dir)
        .orderBy("period")
        .toArrow()
        .to_pydict()
    )
    assert (actual["period"], actual["raw_rows"]) == (
        exact["period"],
        exact["raw_rows"],
    )
    for column in ("distinct_trips", "distinct_routes"):
        assert actual[column] == pytest.approx(exact[column], rel=0.05, abs=3)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    strata = get_rows_by_stratum(data_dir)

    rows = queries.approx_trip_quantiles(spark, data_dir).collect()

    assert len(rows) == len(strata) * len(QUANTILE_MEASURES)
    for row in rows:
        sorted_values = strata[row.year, row.month, row.pickup_borough][row.measure]
        assert row.trips == len(sorted_values)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.005) * row.trips), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.trips), row.trips)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_sample_size_is_exact_per_stratum(spark, data_dir):
    strata = get_rows_by_stratum(data_dir)

    sample = queries.stratified_trip_sample(spark, data_dir).collect()

    assert len({row.trip_id for row in sample}) == len(sample)
    for key, stratum in strata.items():
        stratum_sample = [
            row for row in sample if (row.year, row.month, row.pickup_borough) == key
        ]
        assert len(stratum_sample) == math.ceil(len(stratum["ids"]) / 100)
        assert {row.trip_id for row in stratum_sample} <= set(stratum["ids"])
        assert sum(row.weight for row in stratum_sample) == pytest.approx(
            len(stratum["ids"])
        )
    first_half_estimate = sum(row.weight for row in sample if row[PICKUP].day <= 15)
    error = abs(
        first_half_estimate - sum(stratum["early"] for stratum in strata.values())
    )
    assert error / sum(row.weight for row in sample) <= 3 / math.sqrt(len(sample))


def test_sample_selects_lowest_hashes_regardless_of_input_order(spark):
    input_df = spark.range(200_001).withColumn("stratum", lit(None).cast("string"))

    def sample_ids(df, seed):
        return values(
            stratified_sample(df, ["stratum"], ["id"], one_in=100, seed=seed), "id"
        )

    sample_hash = xxhash64(lit(1), null_safe_hash(["id"]))
    lowest_hash_ids = values(input_df.orderBy(sample_hash).limit(2001), "id")
    assert (
        sample_ids(input_df, 1)
        == sample_ids(input_df.repartition(3), 1)
        == lowest_hash_ids
    )
    assert sample_ids(input_df, 2) != lowest_hash_ids
