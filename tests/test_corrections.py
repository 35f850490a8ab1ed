"""Tests for jobs that correct stored partitions: reloads, merges, rollbacks and repairs."""

from dataclasses import replace
from datetime import datetime
from itertools import permutations

import pytest

from tests.support.compare import assert_same_table
from tests.support.rows import (
    list_parquet_files,
    make_month_records,
    make_raw_df,
    record,
    values,
)
from tripmart.months import Month
from tripmart.plans import curation, publishing, reissues, staging
from tripmart.plans.repair import repair_fact
from tripmart.schemas import FACT_SCHEMA
from tripmart.star.queries import load_stored_star

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


@pytest.fixture
def loaded(spark, lake):
    """Return a lake with three January and three February trips in its staged and fact tables."""
    raw_df = make_raw_df(
        spark, make_month_records(2024, 1) + make_month_records(2024, 2)
    )
    staging.stage_months(lake, raw_df)
    curation.build_fact(lake)
    return lake


def february_files(table):
    return list_parquet_files(f"{table.path}/year=2024/month=2")


def test_reload_overwrites_only_months_with_valid_trips_in_latest_delivery(
    spark, loaded
):
    deliveries_df = make_raw_df(
        spark,
        make_month_records(2024, 1, count=5, delivered_at=MAY)
        + make_month_records(2024, 1, count=1, delivered_at=JUNE)
        + make_month_records(2024, 2, count=5, delivered_at=MAY)
        + make_month_records(2024, 2, passenger_count=0, delivered_at=JUNE),
    )
    files_before = february_files(loaded.staged) | february_files(loaded.fact)
    for _ in range(2):
        assert reissues.reload_months(loaded, deliveries_df) == [Month(2024, 1)]
        assert values(loaded.staged.read(), "month") == [1, 2, 2, 2]
        assert values(loaded.fact.read(), "month") == [1, 2, 2, 2]
    assert february_files(loaded.staged) | february_files(loaded.fact) == files_before


def test_refresh_drops_stale_groups_and_reads_only_target_partitions(
    spark, loaded, zones
):
    publishing.publish_marts(loaded, zones)
    evening_df = make_raw_df(spark, [record("2024-01-06 18:00:00", delivered_at=MAY)])
    for path in february_files(loaded.fact):
        path.write_bytes(b"unreadable on purpose")

    publishing.refresh_volume(loaded, reissues.reload_months(loaded, evening_df))

    mart_rows = values(loaded.volume_mart.read(), "month", "part_of_day", "trips")
    assert mart_rows == [(1, "Evening", 1), (2, "Morning", 3)]


@pytest.mark.parametrize("order", list(permutations([MAY, JUNE])))
def test_merge_is_order_independent_and_idempotent(spark, loaded, order):
    deliveries = {
        MAY: make_month_records(2024, 1, count=4, total_amount=40.0, delivered_at=MAY)[
            1:
        ],
        JUNE: make_month_records(2024, 1, count=2, total_amount=9.0, delivered_at=JUNE)[
            1:
        ],
    }
    files_before = february_files(loaded.staged)

    for delivered_at in [*order, order[0]]:
        reissues.merge_deliveries(loaded, make_raw_df(spark, deliveries[delivered_at]))

    january_df = loaded.staged_with_lineage.read([Month(2024, 1)])
    assert values(january_df, "total_amount", "delivered_at", "versions") == [
        (9.0, JUNE, [None, MAY, JUNE]),
        (26.5, None, [None]),
        (40.0, MAY, [None, MAY]),
        (40.0, MAY, [MAY]),
    ]
    assert february_files(loaded.staged) == files_before


def test_restore_rolls_fact_table_back_and_forward(spark, loaded):
    original_fact = loaded.fact.read().toArrow()
    june_delivery = make_month_records(2024, 1, 2, delivered_at=JUNE)
    june_delivery += make_month_records(2024, 3, 1, delivered_at=JUNE)
    may_delivery = make_month_records(2024, 1, 1, delivered_at=MAY)
    for delivery in (june_delivery, may_delivery, june_delivery):
        reissues.publish_versions(loaded, make_raw_df(spark, delivery))
        assert values(loaded.fact.read(), "month") == [1, 1, 2, 2, 2, 3]

    reissues.restore_as_of(loaded, MAY)
    assert values(loaded.fact.read(), "month") == [1, 2, 2, 2]
    reissues.restore_as_of(loaded, datetime(2024, 4, 30))
    assert_same_table(loaded.fact.read(), original_fact)
    reissues.restore_as_of(loaded, JUNE)
    assert values(loaded.fact.read(), "month") == [1, 1, 2, 2, 2, 3]


def test_in_place_repair_is_lossless_and_idempotent(spark, lake, awkward_dir):
    star = load_stored_star(spark, awkward_dir)
    lake.fact.replace_months(star.fact)
    row_counts = []
    for _ in range(2):
        repair_fact(lake, lake.fact.read(), star.dimensions)
        removed_df = lake.removed_facts.read()
        assert_same_table(
            lake.fact.read().union(removed_df.select(FACT_SCHEMA.names)), star.fact
        )
        row_counts.append(lake.fact.read().count())
    assert row_counts[0] == row_counts[1]
    expected_reasons = {
        "missing_id",
        "repeated_id",
        "orphan_pickup_time_id",
        "date_outside_month",
    }
    assert expected_reasons < set(values(removed_df, "reason"))


def test_removed_rows_accumulate_across_repairs_but_not_reruns(
    spark, lake, awkward_dir
):
    star = load_stored_star(spark, awkward_dir)
    for _ in range(2):
        repair_fact(lake, star.fact, star.dimensions)
    weekday_dims = replace(
        star.dimensions, dim_date=star.dimensions.dim_date.filter("weekend = 0")
    )
    repair_fact(lake, lake.fact.read(), weekday_dims)

    removed_df = lake.removed_facts.read()
    assert removed_df.select("repair").distinct().count() == 2
    assert_same_table(
        lake.fact.read().union(removed_df.select(FACT_SCHEMA.names)), star.fact
    )
