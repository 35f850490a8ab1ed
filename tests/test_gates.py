import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import (
    NAN,
    make_month_records,
    make_raw_df,
    record,
    make_staged_df,
    values,
)
from tripmart.errors import QualityError, SchemaError
from tripmart.months import Month, months_in_years
from tripmart.quality.audits import reconcile_layers
from tripmart.quality.fact_gate import fact_report, count_rule_violations
from tripmart.quality.profiles import monthly_drift
from tripmart.quality.raw_gate import validate_raw_months, require_accepted
from tripmart.quality.report import require_passed
from tripmart.rules import RawLimits
from tripmart.schemas import PICKUP
from tripmart.staging.trips import stage
from tripmart.star.dimensions import Dimensions, days_in_months
from tripmart.star.facts import fact_rows

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
LIMITS = RawLimits(min_rows=100)


def failed_checks(raw_df, limits=LIMITS):
    return values(validate_raw_months([raw_df], limits, [JANUARY]), "failed_checks")[0]


@pytest.mark.parametrize(
    ("sound", "faulty", "expected"),
    [
        (100, [], None),
        (99, [], "min_rows"),
        (0, [], "source_present"),
        (99, [record(**{PICKUP: None})], "timestamps_not_null"),
        (94, [record(seconds=-1)] + [record(seconds=0)] * 5, None),
        (98, [record(seconds=-1)] * 2, "negative_duration"),
        (95, [record(trip_distance=None)] * 5, None),
        (
            94,
            [record(trip_distance=None), record(trip_distance=NAN)] * 3,
            "column_null_rate",
        ),
        (0, [record(fare_amount=None)], "min_rows,column_null_rate,total_null_rate"),
    ],
)
def test_raw_validation_thresholds_are_inclusive(spark, sound, faulty, expected):
    assert failed_checks(make_raw_df(spark, [record()] * sound + faulty)) == expected


def test_total_null_rate_is_checked_independently(spark):
    raw_df = make_raw_df(
        spark, [record()] * 96 + [record(fare_amount=None, total_amount=None)] * 4
    )
    assert (
        failed_checks(raw_df, RawLimits(100, max_total_null_share=0.01))
        == "total_null_rate"
    )


def test_invalid_schema_skips_remaining_checks(spark):
    raw_df = make_raw_df(spark, [record()])

    def with_cast(column, data_type):
        return raw_df.withColumn(column, col(column).cast(data_type))

    assert (
        failed_checks(with_cast(PICKUP, "string").drop("fare_amount"))
        == "required_columns"
    )
    assert failed_checks(with_cast("pulocationid", "long")) == "column_types"
    assert failed_checks(with_cast("passenger_count", "string")) == "column_types"
    assert failed_checks(with_cast(PICKUP, "timestamp")) == "column_types"
    assert failed_checks(raw_df.drop("passenger_count")) == "min_rows"
    assert (
        failed_checks(raw_df.withColumnRenamed("pulocationid", "PULocationID"))
        == "min_rows"
    )


def test_raw_validation_reports_every_rejected_month(spark):
    results_df = validate_raw_months(
        [make_raw_df(spark, [record()])], LIMITS, [JANUARY, FEBRUARY]
    )
    with pytest.raises(QualityError) as exc_info:
        require_accepted(results_df)
    assert exc_info.value.failures == ["2024-01: min_rows", "2024-02: source_present"]


def test_raw_validation_reports_missing_columns_and_type_mismatches(spark):
    raw_df = (
        make_raw_df(spark, [record()])
        .drop("fare_amount")
        .withColumn("pulocationid", lit("7"))
    )
    with pytest.raises(QualityError) as exc_info:
        require_accepted(validate_raw_months([raw_df], LIMITS, [JANUARY]))
    assert exc_info.value.failures == [
        "2024-01: required_columns (fare_amount is missing; pulocationid is string, expected int)"
    ]


def test_fact_validation_reports_every_failure(spark, zones):
    records = [
        record(seconds=100 + n, payment_type=code)
        for n, code in enumerate([1, 9, 9, None])
    ]
    fact_df = fact_rows(make_staged_df(spark, records))
    card_df = fact_df.filter("payment_type_id = 1")
    invalid_df = fact_df.union(card_df).union(
        card_df.withColumn("trip_id", lit(None).cast("string"))
    )
    dimensions = Dimensions.build(zones, days_in_months(spark, months_in_years([2023])))

    with pytest.raises(QualityError) as exc_info:
        require_passed(
            fact_report(invalid_df, dimensions, [JANUARY, FEBRUARY], min_rows=1), "gate"
        )

    assert exc_info.value.failures == [
        "2024: cross_month_duplicates on trip_id (observed 1, threshold 0)",
        "2024-01: key_not_null on trip_id (observed 1, threshold 0)",
        "2024-01: key_unique on trip_id (observed 1, threshold 0)",
        "2024-01: orphan_keys on payment_type_id (observed 2, threshold 0)",
        "2024-01: orphan_keys on pickup_date_id (observed 1, threshold 0)",
        "2024-02: min_rows on all (observed 0, threshold 1)",
    ]


def test_fact_schema_error_lists_every_mismatch(spark):
    fact_df = fact_rows(make_staged_df(spark, [record()]))
    invalid_df = fact_df.withColumnRenamed("extra", "surcharge").withColumn(
        "trip_id", lit(1)
    )
    error_pattern = "trip_id is int.*extra is missing.*surcharge is unexpected"
    with pytest.raises(SchemaError, match=error_pattern):
        count_rule_violations(invalid_df)


def test_reconciliation_reports_rows_lost_between_layers(spark):
    raw_df = make_raw_df(
        spark, [*make_month_records(2024, 1), record(), record(), record(seconds=0)]
    )
    staged_df = stage(raw_df)
    incomplete_fact_df = fact_rows(staged_df).filter("pickup_date_id = 2")
    (report_row,) = reconcile_layers(raw_df, staged_df, incomplete_fact_df).collect()
    assert tuple(report_row) == (2024, 1, 6, 1, 1, 4, 3, 5 * 26.5, 26.5, 3 * 26.5)


def test_drift_detects_unit_change_across_empty_month(spark):
    km_records = make_month_records(2024, 3, trip_distance=8.05)
    drift_df = monthly_drift(
        make_staged_df(spark, make_month_records(2024, 1) + km_records)
    )
    assert values(drift_df, "measure", "previous_period", "max_gap") == [
        ("fare_amount", "2024-01", 0.0),
        ("trip_distance", "2024-01", 1.0),
        ("trip_duration_minutes", "2024-01", 0.0),
    ]
