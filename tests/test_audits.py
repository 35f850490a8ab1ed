"""Test audits and data profiles on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support.rows import NAN, make_raw_df, record, make_staged_df, values
from tripmart.months import months_in_years
from tripmart.quality import audits, coverage, fact_gate
from tripmart.quality.clock_changes import find_dst_affected_trips
from tripmart.rules import TripRules
from tripmart.staging.deliveries import diff_deliveries
from tripmart.star.dimensions import Dimensions, days_in_months
from tripmart.star.facts import fact_rows


def test_out_of_range_and_null_codes_are_reported_as_stored(spark):
    codes = [2**40, 9, 9, None, 5]
    current_df = make_raw_df(spark, [record(payment_type=code) for code in codes])
    widened_df = make_raw_df(spark, [record("2022-03-01")]).withColumn(
        "payment_type", lit(NAN)
    )
    unmapped_df = coverage.find_unmapped_codes([current_df, widened_df])
    assert values(
        unmapped_df, "column_name", "code", "raw_rows", "months", "first_period"
    ) == [
        ("payment_type", None, 2, 2, "2022-03"),
        ("payment_type", 9, 2, 1, "2024-01"),
        ("payment_type", 2**40, 1, 1, "2024-01"),
    ]


def test_redelivered_trip_is_not_counted_as_late_arrival(spark):
    on_time_rows = [record(seconds=seconds) for seconds in (60, 70, 80)]
    late_rows = [record(seconds=seconds, source_month=2) for seconds in (60, 90, 90)]
    delays_df = coverage.arrival_delays(make_raw_df(spark, on_time_rows + late_rows))
    columns = ("months_late", "raw_rows", "first_arrivals", "arrived_share")
    assert values(delays_df, *columns) == [(0, 3, 3, 0.75), (1, 3, 1, 1.0)]


def test_detects_missing_and_low_volume_days(spark):
    daily_counts = dict.fromkeys(range(1, 30), 8) | {3: 0, 4: 1, 5: 2}
    rows = [
        record(datetime(2024, 2, day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    low_volume_df = coverage.find_low_volume_days(make_raw_df(spark, rows))
    actual = values(low_volume_df, "full_date", "raw_rows", "typical_rows")
    assert actual == [(date(2024, 2, 3), 0, 8), (date(2024, 2, 4), 1, 8)]


def test_rule_impact_counts_newly_accepted_and_rejected_trips(spark):
    rows = [
        record(),
        record(seconds=90),
        record(seconds=600, passenger_count=0, tip_amount=0.0),
    ]
    proposed_rules = TripRules(passengers=(0, 6), minutes=(2, 120))
    impact_df = audits.rule_impact(make_raw_df(spark, rows), proposed_rules)
    assert impact_df.collect() == [(2024, 1, 2, 2, 1, 1, 52.0, 47.0)]


def test_key_usage_reports_default_and_unknown_values(spark, zones):
    rows = [
        record(seconds=60 + n, payment_type=code) for n, code in enumerate([1, 1, 2, 9])
    ]
    dimensions = Dimensions.build(zones, days_in_months(spark, months_in_years([2024])))
    usage_df = fact_gate.key_usage(fact_rows(make_staged_df(spark, rows)), dimensions)
    metrics_by_key = {row.foreign_key: row[3:] for row in usage_df.collect()}
    assert metrics_by_key["payment_type_id"] == (3, 2, 0.75, 0.5)
    assert metrics_by_key["pickup_location_id"] == (1, 1, 1.0, 1.0)


def test_duplicate_id_counts_are_exact_across_partitions(spark):
    trip_df = fact_rows(make_staged_df(spark, [record()])).drop("year", "month")
    partitions = [(2023, 12)] * 2 + [(2024, 1)] * 30 + [(2024, 2)] * 9
    duplicates_df = trip_df.withColumn(
        "place", explode(lit([list(partition) for partition in partitions]))
    )
    duplicates_df = duplicates_df.withColumns(
        {"year": col("place")[0], "month": col("place")[1]}
    )
    (actual,) = fact_gate.find_duplicate_ids(duplicates_df.repartition(8)).collect()
    assert actual[1:] == (41, 3, 2, 30, "2023-12", "2024-02", 1)


def test_refunds_are_matched_to_original_trips(spark):
    refunds = [(60, -26.5), (60, -1.0), (70, -10.0), (90, -26.5)]
    rows = [record(seconds=seconds) for seconds in (60, 70, 80)]
    rows += [
        record(seconds=s, total_amount=total, payment_type=4) for s, total in refunds
    ]
    reversals_df = audits.find_reversals(make_raw_df(spark, rows))
    columns = ("refund", "reversal_rows", "fully_reversed")
    assert values(reversals_df, *columns) == [(10, 1, False), (26.5, 2, True)]


def test_totals_are_reconciled_with_itemized_charges(spark):
    rows = [record(total_amount=total) for total in (26.5, 26.504, 29.0, 25.5, NAN)]
    discrepancies_df = audits.charge_discrepancies(
        make_raw_df(spark, [*rows, record(tip_amount=None)])
    )
    assert discrepancies_df.collect() == [(2024, 1, 1, 5, 2, 1, 7.5, 1.0)]


def test_delivery_diff_reports_added_removed_and_amended_trips(spark):
    delivered_at = datetime(2024, 5, 1)
    original_df = make_raw_df(
        spark, [record(seconds=seconds) for seconds in (60, 70, 80)]
    )
    totals = {60: 26.5, 70: 30.0, 90: 9.0}
    delivery = [
        record(seconds=s, total_amount=t, delivered_at=delivered_at)
        for s, t in totals.items()
    ]
    changes_df = diff_deliveries(original_df, make_raw_df(spark, delivery))
    assert values(
        changes_df, "change_type", "changed_columns", "old_total", "new_total"
    ) == [
        ("added", None, None, 9.0),
        ("amended", "total_amount", 26.5, 30.0),
        ("removed", None, 26.5, None),
    ]


@pytest.mark.parametrize(
    ("zone", "pickup", "minutes", "expected"),
    [
        (
            "America/New_York",
            "2026-03-08 01:30",
            150,
            [("crosses_change", 90, "wrongly_rejected")],
        ),
        ("America/New_York", "2026-03-08 01:30", 30, [("skipped_time", None, None)]),
        (
            "America/New_York",
            "2026-11-01 01:50",
            -40,
            [("ambiguous_time", 20, "wrongly_rejected")],
        ),
        ("America/New_York", "2026-11-01 01:10", 20, [("ambiguous_time", 20, "none")]),
        (
            "America/New_York",
            "2026-11-01 00:50",
            70,
            [("crosses_change", 130, "wrongly_accepted")],
        ),
        (
            "Australia/Lord_Howe",
            "2026-10-04 01:50",
            50,
            [("crosses_change", 20, "none")],
        ),
        ("Europe/Paris", "2026-03-08 01:30", 150, []),
    ],
)
def test_detects_durations_affected_by_dst_transitions(
    spark, zone, pickup, minutes, expected
):
    affected_df = find_dst_affected_trips(
        make_raw_df(spark, [record(pickup, 60 * minutes)]), zone
    )
    assert values(affected_df, "finding", "true_minutes", "effect") == expected
