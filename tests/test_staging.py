from datetime import datetime
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr

from tests.support.compare import assert_same_table
from tests.support.rows import NAN, make_raw_df, record, make_staged_df, values
from tripmart.errors import SchemaError
from tripmart.rules import TripRules
from tripmart.schemas import DROPOFF, PICKUP, STAGED_SCHEMA
from tripmart.session import settings
from tripmart.staging.compact import stage_compact
from tripmart.staging.conform import conform, conform_all
from tripmart.staging.queries import staged_trips
from tripmart.staging.trips import stage
from tripmart.staging.validity import get_rejected_records
from tripmart.star.facts import fact_rows


def test_valid_trip_is_enriched(spark):
    staged_df = make_staged_df(spark, [record()])
    expected = {
        "trip_id": sha256(
            b"1||2024-01-06 08:00:00||2024-01-06 08:30:00||10||20||1||2"
        ).hexdigest(),
        "pickup_hour": 8,
        "pickup_dayofweek": 7,
        "pickup_weekend": 1,
        "rate_code_name": "Standard",
        "payment_type_name": "Cash",
        "tip_rate": 0.25,
        "fare_per_mile": 4.0,
        "fare_per_minute": pytest.approx(2 / 3),
        "trip_duration_minutes": 30.0,
        "avg_speed_mph": 10.0,
        "revenue": 26.0,
        "year": 2024,
        "month": 1,
    }
    assert staged_df.schema.simpleString() == STAGED_SCHEMA.simpleString()
    assert staged_df.select(*expected).first().asDict() == expected
    assert values(fact_rows(staged_df), "pickup_date_id", "pickup_time_id") == [
        (6, 870)
    ]


def test_trip_id_encodes_nulls_and_trims_trailing_zeros(spark):
    staged_df = make_staged_df(
        spark, [record("2024-01-06 08:00:00.120", 59.88, ratecodeid=None)]
    )
    hash_input = b"1||2024-01-06 08:00:00.12||2024-01-06 08:01:00||10||20||NULL||2"
    assert values(staged_df, "trip_id") == [sha256(hash_input).hexdigest()]


@pytest.mark.parametrize(
    ("row", "reasons"),
    [
        (record(seconds=60), None),
        (record(seconds=7200.9), None),
        (record("2024-01-06 08:00:00.900", 59.2), None),
        (
            record(
                "2024-01-31 23:50:00",
                passenger_count=6,
                pulocationid=1,
                dolocationid=265,
            ),
            None,
        ),
        (record(tip_amount=None, vendorid=None, payment_type=9), None),
        (record(seconds=59), "duration"),
        (record(seconds=7201), "duration"),
        (record(seconds=0), "chronology,duration"),
        (record(passenger_count=0), "passengers"),
        (record(passenger_count=2**32 + 1), "passengers"),
        (
            record(trip_distance=0.0, fare_amount=NAN, total_amount=None),
            "distance,fare,total",
        ),
        (record(pulocationid=0, dolocationid=266), "pickup_zone,dropoff_zone"),
        (record(source_year=2023), "period"),
        (record(**{DROPOFF: None}), "timestamps,chronology,duration"),
        (record(**{PICKUP: None}), "timestamps,chronology,duration,period"),
    ],
)
def test_record_is_either_staged_or_rejected_with_reasons(spark, row, reasons):
    raw_df = make_raw_df(spark, [row])
    assert stage(raw_df).count() == (0 if reasons else 1)
    assert values(get_rejected_records(raw_df), "reasons") == (
        [reasons] if reasons else []
    )


def test_deduplication_keeps_highest_ranked_valid_record(spark):
    duplicates = [
        record(),
        record(total_amount=30.0, tip_amount=NAN, passenger_count=3),
        record(total_amount=30.0, tip_amount=-1.0, passenger_count=4),
        record(total_amount=99.0, passenger_count=0),
    ]
    assert values(
        make_staged_df(spark, duplicates), "total_amount", "passenger_count"
    ) == [(30.0, 4)]


def test_tie_breakers_apply_in_priority_order(spark):
    columns = "total_amount fare_amount tip_amount extra mta_tax tolls_amount trip_distance".split()
    higher_ranked, lower_ranked = [], []
    for vendor_id, (first, second) in enumerate(
        pairwise([*columns, "passenger_count"])
    ):
        higher_ranked.append(record(vendorid=vendor_id, **{first: 4, second: 3}))
        lower_ranked.append(record(vendorid=vendor_id, **{first: 3, second: 4}))
    assert_same_table(
        make_staged_df(spark, lower_ranked + higher_ranked),
        make_staged_df(spark, higher_ranked),
    )


def test_trip_rules_reject_unbounded_zone_range():
    with pytest.raises(ValueError, match="zones must be"):
        TripRules(zones=(1, 10**6))


def test_stage_applies_custom_rules(spark):
    raw_df = make_raw_df(spark, [record(passenger_count=8, seconds=9000)])
    assert stage(raw_df, TripRules(passengers=(1, 8), minutes=(1, 150))).count() == 1


def test_trip_id_is_stable_under_schema_drift(spark):
    raw_df = make_raw_df(spark, [record()])
    drifted_df = raw_df.withColumns(
        {
            "ratecodeid": col("ratecodeid").cast("double"),
            PICKUP: col(PICKUP).cast("string"),
        }
    ).withColumnsRenamed({"vendorid": "VendorID", "pulocationid": "pickup_zone_id"})
    assert_same_table(stage(conform_all([raw_df, drifted_df])), stage(raw_df))


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="dolocationid, extra"):
        conform(make_raw_df(spark, [record()]).drop("extra", "dolocationid"))


def test_stage_compact_keeps_duplicates_and_fractional_seconds(spark):
    valid = record(datetime(2024, 1, 7, 8), 90.6, ratecodeid=7, vendorid=40_000)
    too_short = record("2024-01-06 08:00:00.900", 59.2)
    compact_df = stage_compact(make_raw_df(spark, [valid, valid, too_short]))
    columns = ("trip_duration", "pickup_dayofweek", "rate_code_name", "vendorid")
    assert values(compact_df, *columns) == [(pytest.approx(1.51), 6, None, None)] * 2


@pytest.mark.parametrize(
    "changes",
    [
        {"spark.sql.session.timeZone": "Pacific/Apia"},
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"},
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "9000",
        },
    ],
)
def test_staging_does_not_depend_on_session_settings(spark, awkward_dir, changes):
    expected = staged_trips(spark, awkward_dir).toArrow()
    with settings(spark, changes):
        assert_same_table(staged_trips(spark, awkward_dir), expected)


def test_stage_compact_drops_trip_with_far_future_dropoff(spark):
    far_future = expr("TIMESTAMP_NTZ '+56000-01-01 00:00:00'")
    raw_df = make_raw_df(spark, [record()])
    assert (
        stage_compact(
            raw_df.union(raw_df.withColumn("tpep_dropoff_datetime", far_future))
        ).count()
        == 1
    )
