"""Tests for load jobs: written output, preservation of existing data and rerun behaviour."""

import os
from datetime import date

import pytest

from tests.support.compare import assert_same_table
from tests.support.rows import (
    list_parquet_files,
    make_month_records,
    make_raw_df,
    record,
    values,
    make_year_records,
)
from tripmart.errors import QualityError, TripmartError
from tripmart.months import Month, month_range
from tripmart.plans import curation, loads, monthly, staging
from tripmart.plans.landing import land_months
from tripmart.plans.summaries import layer_totals
from tripmart.rules import LoadPolicy, RawLimits, TripRules
from tripmart.sources import catalog
from tripmart.sources.lake import DIMENSION_SCHEMAS, Lake
from tripmart.sources.tables import MonthlyTable
from tripmart.star.relations import denormalize

POLICY = LoadPolicy(RawLimits(min_rows=2), min_fact_rows=3)
FIRST_QUARTER = month_range(Month(2024, 1), Month(2024, 3))


def test_loading_second_year_preserves_existing_facts_and_dimension_keys(
    spark, lake, zones
):
    raw_df = make_raw_df(spark, make_year_records(2023) + make_year_records(2024))
    first_summary_df = loads.load_year(lake, [raw_df], zones, 2023, POLICY)
    first_year_files = list_parquet_files(lake.fact.path)

    loads.load_year(lake, [raw_df], zones, "2024", POLICY)

    assert values(first_summary_df, "status", "fact_rows") == [("passed", 3)] * 12
    assert first_year_files < list_parquet_files(lake.fact.path)
    march_df = denormalize(lake.fact.read(), curation.read_dimensions(lake)).filter(
        "month = 3"
    )
    assert (
        values(march_df, "full_date") == [date(2023, 3, 2)] * 3 + [date(2024, 3, 2)] * 3
    )


def test_one_rejected_month_fails_yearly_load(spark, lake, zones):
    raw_df = make_raw_df(spark, make_year_records(2024)).filter("source_month != 8")
    with pytest.raises(QualityError, match="2024-08: source_present"):
        loads.load_year(lake, [raw_df], zones, 2024, POLICY)
    assert len(lake.raw.finished_months()) == 11
    assert lake.staged.months() == []


def test_fact_rows_are_retained_when_curated_check_fails(spark, lake, zones):
    raw_df = make_raw_df(spark, [*make_year_records(2024), record(payment_type=9)])
    with pytest.raises(QualityError, match="2024-01: orphan_keys on payment_type_id"):
        loads.load_year(lake, [raw_df], zones, 2024, POLICY)
    assert lake.fact.read().count() == 37


def test_load_year_rejects_missing_year(lake, zones):
    with pytest.raises(ValueError, match="four-digit year"):
        loads.load_year(lake, [], zones, None)


@pytest.mark.parametrize("layer", ["raw", "staged", "fact"])
def test_backfill_recovers_from_partial_write_in_any_layer(
    spark, lake, zones, monkeypatch, layer
):
    raw_df = make_raw_df(
        spark, [row for month in (1, 2, 3) for row in make_month_records(2024, month)]
    )
    loads.backfill_months(lake, [raw_df], zones, [Month(2024, 1)])
    january_files = list_parquet_files(lake.raw_dir) | list_parquet_files(
        lake.fact.path
    )
    original_replace_months = MonthlyTable.replace_months

    def fail_mid_write(table, df, **options):
        if table.path != getattr(lake, layer).path:
            return original_replace_months(table, df, **options)
        table.append(df.limit(1))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthlyTable, "replace_months", fail_mid_write)
        loads.backfill_months(lake, [raw_df], zones, FIRST_QUARTER, months_per_step=1)
    loads.backfill_months(lake, [raw_df], zones, FIRST_QUARTER, months_per_step=1)

    totals = values(
        layer_totals(lake), "raw_rows", "staged_rows", "fact_rows", "distinct_trips"
    )
    assert totals == [(3, 3, 3, 3)] * 3
    assert january_files < list_parquet_files(lake.raw_dir) | list_parquet_files(
        lake.fact.path
    )
    assert [lake.dimension(name).read().count() for name in DIMENSION_SCHEMAS] == [
        366,
        168,
        265,
        7,
    ]


def test_landed_month_is_immutable(spark, lake):
    original_df = make_raw_df(spark, [record(), record(), record(seconds=-5)])
    assert land_months(lake, [original_df]) == [Month(2024, 1)]
    assert land_months(lake, [make_raw_df(spark, [record(fare_amount=99.0)])]) == []
    assert_same_table(lake.raw.layouts()[0], original_df)


def test_monthly_load_skips_invalid_months_and_is_idempotent(spark, lake):
    raw_df = make_raw_df(
        spark, make_month_records(2023, 12) + make_month_records(2024, 1, count=1)
    )
    missing_fare_df = make_raw_df(spark, make_month_records(2024, 3)).drop(
        "fare_amount"
    )
    months = month_range(Month(2023, 12), Month(2024, 3))
    first_summary_df = monthly.load_monthly(
        lake, [raw_df, missing_fare_df], months, POLICY
    )
    files_before = list_parquet_files(lake.raw_dir) | list_parquet_files(
        lake.staging_dir
    )

    second_summary_df = monthly.load_monthly(
        lake, [raw_df, missing_fare_df], months, POLICY
    )

    assert values(first_summary_df, "period", "status", "staged_rows") == [
        ("2023-12", "staged", 3),
        ("2024-01", "min_rows", 0),
        ("2024-02", "source_present", 0),
        ("2024-03", "required_columns", 0),
    ]
    assert_same_table(second_summary_df, first_summary_df)
    assert (
        list_parquet_files(lake.raw_dir) | list_parquet_files(lake.staging_dir)
        == files_before
    )


def test_only_requested_months_are_staged_and_built(spark, lake):
    raw_df = make_raw_df(spark, make_year_records(2024))
    staging.stage_months(lake, raw_df, [Month(2024, 2), Month(2024, 5)])
    assert curation.build_fact(lake, [Month(2024, 5), Month(2024, 6)]) == [
        Month(2024, 5)
    ]
    assert lake.staged.months() == [Month(2024, 2), Month(2024, 5)]


def test_sequenced_fact_is_never_renumbered(spark, lake):
    for month in (2, 1):
        staging.stage_compact_months(
            lake, make_raw_df(spark, make_month_records(2024, month))
        )
        curation.build_sequenced_fact(lake)
    assert values(lake.sequenced_fact.read(), "trip_id", "month") == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_quarantine_reflects_latest_run_per_month(spark, lake):
    invalid_records = [
        record(passenger_count=8),
        record("2024-02-06 08:00:00", passenger_count=8),
    ]
    raw_df = make_raw_df(spark, invalid_records)
    for _ in range(2):
        quarantined_df = staging.quarantine_rejects(lake, raw_df)
    assert_same_table(quarantined_df.drop("reasons"), raw_df)

    staging.quarantine_rejects(
        lake, raw_df, [Month(2024, 1)], TripRules(passengers=(1, 8))
    )
    assert values(lake.rejected.read(), "source_month", "reasons") == [
        (2, "passengers")
    ]


def test_misfiled_trips_are_reassigned_once_without_overwriting_staged_rows(
    spark, lake
):
    raw_df = make_raw_df(
        spark,
        [
            record(),
            record(source_month=2, total_amount=99.0),
            record("2024-05-06 08:00:00", source_month=7),
            record("2009-01-01 08:00:00", source_year=2024),
        ],
    )
    staging.stage_months(lake, raw_df)

    outcomes = [
        values(staging.reassign_misfiled_trips(lake, raw_df, [2024]), "outcome")
        for _ in range(2)
    ]

    assert outcomes == [
        ["already_staged", "out_of_range", "refiled"],
        ["already_staged", "already_staged", "out_of_range"],
    ]
    assert values(lake.staged.read(), "month", "total_amount") == [(1, 26.5), (5, 26.5)]


def test_reregistering_points_catalog_tables_at_new_lake(spark, zones, tmp_path):
    roots = [str(tmp_path / "first"), os.path.relpath(tmp_path / "it's second")]
    lakes = [Lake.under(spark, root) for root in roots]
    for count, lake in enumerate(lakes, start=1):
        raw_df = make_raw_df(spark, make_month_records(2024, 1, count))
        loads.backfill_months(lake, [raw_df], zones, FIRST_QUARTER)
        catalog.register_star(lake, "registered")

    from_clause = (
        "registered.fact_trips JOIN registered.dim_payment USING (payment_type_id)"
    )
    assert values(spark.sql(f"SELECT * FROM {from_clause}"), "payment_type") == [
        "Cash",
        "Cash",
    ]
    assert lakes[0].fact.read().count() == 1


def test_registering_never_drops_a_managed_table(spark, lake):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.fact_trips")
    with pytest.raises(TripmartError, match="not an external table"):
        catalog.register_star(lake, "occupied")
    assert spark.table("occupied.fact_trips").count() == 3
