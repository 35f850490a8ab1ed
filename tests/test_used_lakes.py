"""Jobs on a lake that already holds data, some of it stale, corrected or half-written."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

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
from tripmart.months import Month
from tripmart.plans import curation, gates, loads, migration, reissues, repair, staging
from tripmart.plans.summaries import layer_totals
from tripmart.rules import LoadPolicy, RawLimits, TripRules
from tripmart.schemas import FACT_SCHEMA
from tripmart.session import settings
from tripmart.sources.tables import MonthlyTable
from tripmart.star.queries import load_stored_star

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
MAY = datetime(2024, 5, 1)


@pytest.fixture
def raw(spark):
    return make_raw_df(spark, make_month_records(2024, 1) + make_month_records(2024, 2))


@pytest.fixture
def loaded(lake, raw, zones):
    loads.backfill_months(lake, [raw], zones, [JANUARY, FEBRUARY])
    return lake


@pytest.fixture
def stopped_in_swap(monkeypatch):
    """Run a job that crashes during a partition overwrite, after writing only one new row."""

    def run(table, job, *args):
        original_replace_months = MonthlyTable._replace_months

        def crash_during_overwrite(target, df, including, clustered):
            if target.path != table.path:
                return original_replace_months(target, df, including, clustered)
            target._replace_folders(target._writer(df.orderBy("month").limit(1), True))
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(MonthlyTable, "_replace_months", crash_during_overwrite)
            job(*args)

    return run


def test_partially_staged_data_is_not_loaded_into_fact(
    spark, loaded, raw, zones, stopped_in_swap
):
    loaded.fact.rewrite_months(loaded.fact.read([JANUARY]).limit(2))
    stopped_in_swap(loaded.staged, staging.stage_months, loaded, raw)
    for job in (curation.build_fact, curation.sync_fact):
        with pytest.raises(TripmartError, match="2024-01 .* has not finished"):
            job(loaded)
    loads.backfill_months(loaded, [raw], zones, [JANUARY, FEBRUARY])
    assert values(layer_totals(loaded), "staged_rows", "fact_rows") == [(3, 3)] * 2


def test_month_dropped_by_staging_rebuild_is_removed_from_fact(loaded, raw, zones):
    staging.rebuild_staged(loaded, raw.filter("source_month = 1"))
    curation.curate(loaded, zones, [JANUARY, FEBRUARY])
    assert values(loaded.fact.read(), "month") == [1, 1, 1]


def test_year_reload_clears_and_fails_month_with_no_valid_trips(spark, lake, zones):
    rows = [row for row in make_year_records(2024) if row["source_month"] != 2]
    rows += make_month_records(2024, 2, passenger_count=3)
    sources = [make_raw_df(spark, rows)]
    policy = LoadPolicy(RawLimits(min_rows=2), min_fact_rows=3)
    loads.backfill_months(lake, sources, zones, [JANUARY, FEBRUARY])
    strict_policy = replace(policy, rules=TripRules(passengers=(1, 2)))
    february_df = loads.try_load_year(
        lake, sources, zones, 2024, strict_policy
    ).summary.filter("month = 2")
    metrics = values(february_df, "staged_rows", "fact_rows", "revenue", "status")
    assert metrics == [(0, 0, None, "failed_checks")]


def test_sync_rebuilds_only_changed_months_and_is_idempotent(spark, loaded):
    changed_rows = make_month_records(2024, 1, count=5)[1:]
    changed_rows[0]["tip_amount"] = None
    staging.stage_months(loaded, make_raw_df(spark, changed_rows))
    february_files = list_parquet_files(f"{loaded.fact.path}/year=2024/month=2")
    columns = ("missing_trips", "surplus_trips", "changed_trips", "action")

    assert values(curation.sync_fact(loaded), *columns) == [
        (0, 0, 0, "kept"),
        (2, 1, 1, "rebuilt"),
    ]
    assert values(curation.sync_fact(loaded), *columns) == [(0, 0, 0, "kept")] * 2
    assert february_files < list_parquet_files(loaded.fact.path)


def test_staging_discards_corrections_only_when_requested(spark, loaded, raw):
    reissues.reload_months(
        loaded, make_raw_df(spark, make_month_records(2024, 1, 5, delivered_at=MAY))
    )
    misfiled_trip = record("2024-02-09 10:00", source_month=3)
    staging.reassign_misfiled_trips(loaded, make_raw_df(spark, [misfiled_trip]), [2024])
    for job in (staging.stage_months, staging.rebuild_staged):
        with pytest.raises(
            TripmartError, match=r"2024-01 \(reload\), 2024-02 \(refile\)"
        ):
            job(loaded, raw)
    assert loaded.staged.read().count() == 5 + 4

    staging.stage_months(loaded, raw, discard_corrections=True)
    staging.stage_months(loaded, raw)
    assert loaded.staged.read().count() == 3 + 3


def test_merge_recovers_from_interrupted_overwrite(spark, loaded, stopped_in_swap):
    delivery_df = make_raw_df(spark, [record(total_amount=40.0, delivered_at=MAY)])
    stopped_in_swap(loaded.staged, reissues.merge_deliveries, loaded, delivery_df)
    with pytest.raises(TripmartError, match="stopped part-way"):
        loaded.staged.read()
    reissues.merge_deliveries(loaded, delivery_df)
    assert values(loaded.staged.read(), "total_amount") == [26.5] * 6 + [40.0]


def test_repair_recovers_from_interrupted_overwrite(
    spark, lake, awkward_dir, stopped_in_swap
):
    star = load_stored_star(spark, awkward_dir)
    lake.fact.replace_months(star.fact)
    stopped_in_swap(lake.fact, repair.repair_in_place, lake, star.dimensions)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repair.repair_in_place(lake, star.dimensions)
    removed_df = lake.removed_facts.read().select(FACT_SCHEMA.names)
    assert_same_table(lake.fact.read().union(removed_df), star.fact)
    assert len(list_parquet_files(lake.fact.path)) == len(lake.fact.months())


def test_migration_recovers_from_crash_and_skips_up_to_date_months(
    loaded, stopped_in_swap
):
    original = loaded.fact.read().toArrow()
    monday_based_key = col("pickup_time_id") - 20
    legacy_df = loaded.fact.read([JANUARY]).withColumn(
        "pickup_time_id", monday_based_key
    )
    loaded.fact.rewrite_months(legacy_df)
    february_files = list_parquet_files(f"{loaded.fact.path}/year=2024/month=2")

    stopped_in_swap(loaded.fact, migration.migrate_time_keys, loaded)
    assert [migration.migrate_time_keys(loaded) for _ in range(2)] == [[JANUARY], []]
    assert_same_table(loaded.fact.read(), original)
    assert february_files < list_parquet_files(loaded.fact.path)


def test_reconciliation_detects_missing_fact_rows(loaded):
    assert values(gates.reconcile(loaded, [2024]), "fact_rows") == [3, 3]
    loaded.fact.rewrite_months(loaded.fact.read([FEBRUARY]).limit(2))
    with pytest.raises(QualityError) as exc_info:
        gates.reconcile(loaded, [2024])
    assert [failure.partition(" (")[0] for failure in exc_info.value.failures] == [
        "2024-02: money_unaccounted on fact",
        "2024-02: rows_unaccounted on fact",
    ]


def test_adding_zone_snapshots_is_order_independent_and_idempotent(lake, zones):
    def make_snapshot(month, df):
        return df.withColumn("valid_from", lit(date(2024, month, 1)))

    initial_df = zones.filter("locationid <= 2")
    renamed_df = initial_df.filter("locationid = 1").withColumn(
        "zone_name", lit("zone 1")
    )
    latest_df = make_snapshot(5, initial_df)
    unchanged_df = make_snapshot(2, initial_df)
    for df in (
        latest_df,
        initial_df,
        make_snapshot(3, renamed_df),
        unchanged_df,
        make_snapshot(3, renamed_df),
    ):
        curation.add_zone_snapshots(lake, df)
    march, may = date(2024, 3, 1), date(2024, 5, 1)
    assert values(
        lake.zone_history.read(), "locationid", "version", "valid_from", "valid_to"
    ) == [
        (1, 1, None, march),
        (1, 2, march, may),
        (1, 3, may, None),
        (2, 1, None, march),
        (2, 2, may, None),
    ]
