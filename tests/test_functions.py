from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.types import TimestampType

from tests.support.rows import INFINITY, NAN
from tripmart.functions import calendar, casts, clock
from tripmart.functions.keys import null_safe_hash
from tripmart.functions.labels import RATE_LABELS, decode
from tripmart.functions.predicates import in_range
from tripmart.operators.frames import create_df_from_rows
from tripmart.schemas import (
    DOUBLE,
    INT,
    LONG,
    SHORT,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column expression maps each ``cases`` key to its value."""

    def assert_cases(transform, data_type, cases: dict) -> None:
        df = create_df_from_rows(
            spark, [(value,) for value in cases], build_schema(given=data_type)
        )
        actual = df.select(transform(col("given"))).toArrow().column(0).to_pylist()
        assert actual == list(cases.values())

    return assert_cases


def test_to_integer_truncates_and_returns_null_on_overflow(check):
    doubles = {
        1.9: 1,
        -1.9: -1,
        2**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        NAN: None,
        INFINITY: None,
    }
    check(casts.to_integer, DOUBLE, doubles)
    check(casts.to_integer, LONG, {-(2**31): -(2**31), 2**32 + 1: None, None: None})
    check(
        lambda code: casts.to_integer(code, SHORT), INT, {32_767: 32_767, 32_768: None}
    )


def test_parse_time_accepts_only_complete_iso_dates_and_timestamps(check):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 23:59:59.5": datetime(1, 1, 1, 23, 59, 59, 500_000),
    }
    # These inputs are intentionally malformed.
    malformed = [
        "2023-02-29",
        "0000-01-01",
        "2024-01",
        "2024-01-01 10:00",
        "2024-01-01\n",
        "",
    ]
    check(casts.parse_time, STRING, valid_cases | dict.fromkeys([*malformed, None]))


def test_cast_column_parses_numeric_strings(check):
    check(
        lambda text: casts.cast_column(text, STRING, INT),
        STRING,
        {"7": 7, "2.9": 2, "x": None},
    )
    check(
        lambda text: casts.cast_column(text, STRING, DOUBLE),
        STRING,
        {"2.5": 2.5, "NaN": None},
    )


def test_to_timestamp_ntz_uses_utc(check):
    def epoch_to_ntz(seconds):
        return casts.to_timestamp_ntz(timestamp_seconds(seconds), TimestampType())

    check(
        epoch_to_ntz,
        LONG,
        {0: datetime(1970, 1, 1), 1_710_037_800: datetime(2024, 3, 10, 2, 30)},
    )


def test_timestamp_conversions_are_exact_and_ignore_dst(check):
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 900_000),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    units = {
        clock.micros: timedelta(microseconds=1),
        clock.whole_seconds: timedelta(seconds=1),
    }
    for convert, unit in units.items():
        check(
            convert,
            TIMESTAMP_NTZ,
            {ts: (ts - datetime(1, 1, 1)) // unit for ts in times},
        )
    check(
        lambda ts: clock.from_micros(clock.micros(ts)),
        TIMESTAMP_NTZ,
        dict(zip(times, times)),
    )


def test_part_of_day_changes_at_12_17_and_22(check):
    cases = {0: "Morning", 11: "Morning", 12: "Afternoon", 16: "Afternoon"}
    cases |= {17: "Evening", 21: "Evening", 22: "Night", None: None}
    check(calendar.part_of_day, INT, cases)


def test_decode_maps_known_codes_to_labels(check):
    fallbacks = {7: "Unknown", None: "Unknown"}
    check(
        lambda code: decode(code, RATE_LABELS, "Unknown"), INT, RATE_LABELS | fallbacks
    )
    check(lambda code: decode(code, RATE_LABELS), INT, {99: "Null/Unknown", 7: None})


def test_in_range_bounds_are_inclusive(check):
    microsecond = 1 / 60e6
    cases = {
        1.0: True,
        120.0: True,
        1 - microsecond: False,
        120 + microsecond: False,
        NAN: False,
    }
    check(lambda minutes: in_range(minutes, 1, 120), DOUBLE, cases)


def test_null_safe_hash_distinguishes_null_positions(spark):
    df = create_df_from_rows(
        spark, [(1, None), (None, 1), (None, None)], build_schema(a=INT, b=INT)
    )
    assert df.select(null_safe_hash(["a", "b"])).distinct().count() == 3
