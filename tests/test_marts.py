"""Tests for mart aggregation edge cases that the sample data does not cover."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import record, make_staged_df, values
from tripmart.marts.fares import find_fare_outliers, fare_summary
from tripmart.marts.volume import subtotals
from tripmart.marts.zones import busiest_routes, find_demand_spikes
from tripmart.star.facts import fact_rows


@pytest.mark.parametrize(
    ("fares", "flagged"),
    [
        ([4.1] * 4 + [12.31], [12.31]),
        ([4.1] * 3 + [12.31], []),
        ([4.1] * 4 + [12.304], []),
        ([0.001] * 4 + [0.01], [0.01]),
    ],
)
def test_fare_outlier_requires_five_trips_and_one_cent_above_3x_median(
    spark, fares, flagged
):
    records = [record(vendorid=i, fare_amount=fare) for i, fare in enumerate(fares)]
    assert (
        values(find_fare_outliers(make_staged_df(spark, records)), "fare_amount")
        == flagged
    )


def test_busiest_routes_returns_top_k_and_breaks_ties_by_lowest_zone_id(spark, zones):
    records = [
        record(vendorid=i, dolocationid=zone_id)
        for i, zone_id in enumerate([9, 9, 7, 5])
    ]
    routes_df = busiest_routes(fact_rows(make_staged_df(spark, records)), zones, k=2)
    assert values(routes_df, "flow_rank", "dropoff_location_id") == [(1, 9), (2, 5)]


def test_fare_summary_resolves_borough_for_large_zone_ids(spark, zones):
    fact_df = fact_rows(make_staged_df(spark, [record()])).withColumn(
        "pickup_location_id", lit(1010)
    )
    offset_zones_df = zones.withColumn("locationid", col("locationid") + 1000)
    assert values(fare_summary(fact_df, offset_zones_df), "pickup_borough") == [
        "Borough 0"
    ]


def test_subtotals_sum_trips_and_count_distinct_routes(spark, zones):
    records = [
        record(),
        record("2024-02-06 08:00"),
        record("2024-04-06 08:00", dolocationid=84),
    ]
    totals_df = subtotals(make_staged_df(spark, records), zones).filter(
        "NOT (by_borough OR by_payment)"
    )
    assert values(totals_df, "period", "trips", "routes", "revenue") == [
        ("2024", 3, 2, 78),
        ("2024-01", 1, 1, 26),
        ("2024-02", 1, 1, 26),
        ("2024-04", 1, 1, 26),
        ("2024-Q1", 2, 1, 52),
        ("2024-Q2", 1, 1, 26),
        ("all", 3, 2, 78),
    ]


def test_demand_spike_baseline_excludes_weeks_without_data(spark):
    pickups_by_day = {1: 2, 15: 4, 22: 9}
    pickup_times = [
        datetime(2024, 1, day, 8, n)
        for day, count in pickups_by_day.items()
        for n in range(count)
    ]
    records = map(record, pickup_times)
    spikes_df = find_demand_spikes(make_staged_df(spark, records))
    assert spikes_df.collect() == [(10, datetime(2024, 1, 22, 8), 9, 2, 3.0, 3.0)]
