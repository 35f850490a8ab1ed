from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import (
    list_parquet_files,
    make_month_records,
    make_raw_df,
    values,
)
from tripmart.errors import SchemaError, TripmartError
from tripmart.months import Month, months_in_years
from tripmart.operators.frames import create_df_from_rows
from tripmart.schemas import INT, SOURCE_PERIOD_COLUMNS, STRING, build_schema
from tripmart.session import settings
from tripmart.sources.raw import read_monthly_files
from tripmart.sources.tables import MonthlyTable, Table
from tripmart.sources.zones import read_zone_csv
from tripmart.staging.conform import conform_all

NOTES_SCHEMA = build_schema(note=STRING, year=INT, month=INT)
JANUARY = Month(2024, 1)
FEBRUARY = Month(2024, 2)
MARCH = Month(2024, 3)


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path / "my notes"), NOTES_SCHEMA)


@pytest.fixture
def notes(spark):
    return lambda note, *months: create_df_from_rows(
        spark, [(note, *month) for month in months], NOTES_SCHEMA
    )


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == [
        ("note", "string"),
        ("year", "int"),
        ("month", "int"),
    ]
    assert table.read().count() == 0


def test_replace_months_leaves_other_partitions_untouched(table, notes):
    table.replace_months(notes("old", JANUARY, FEBRUARY))
    january_files = list_parquet_files(f"{table.path}/year=2024/month=1")

    assert table.replace_months(notes("new", FEBRUARY, MARCH)) == [FEBRUARY, MARCH]

    assert values(table.read(), "month", "note") == [(1, "old"), (2, "new"), (3, "new")]
    assert list_parquet_files(f"{table.path}/year=2024/month=1") == january_files


def test_replace_months_rejects_schema_mismatch(table, notes):
    with pytest.raises(SchemaError, match="note is int, expected string"):
        table.replace_months(notes("note", JANUARY).withColumn("note", lit(1)))
    assert table.months() == []


def test_partition_without_new_rows_is_cleared_only_on_request(table, notes):
    table.replace_months(notes("old", JANUARY, FEBRUARY))
    assert table.replace_months(notes("new"), including=[FEBRUARY]) == []
    assert values(table.read(), "month") == [1]


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, table, notes):
    table.replace_months(notes("old", JANUARY, FEBRUARY))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(notes("new", FEBRUARY))
    assert table.finished_months() == table.months() == [FEBRUARY]


def test_add_months_keeps_complete_partitions_and_replaces_partial_ones(table, notes):
    table.add_months(notes("first", JANUARY))
    table.append(notes("half-written", FEBRUARY, MARCH))

    assert table.add_months(notes("second", JANUARY, FEBRUARY)) == [FEBRUARY]

    assert table.finished_months() == [JANUARY, FEBRUARY]
    assert values(table.read([JANUARY, FEBRUARY]), "note") == ["first", "second"]


def test_read_scans_only_requested_partitions(table, notes):
    table.replace_months(notes("note", JANUARY, FEBRUARY))
    assert {Path(path).parent.name for path in table.read([FEBRUARY]).inputFiles()} == {
        "month=2"
    }


@pytest.mark.parametrize("kind", [Table, MonthlyTable])
def test_table_is_created_once_even_in_existing_directory(spark, tmp_path, notes, kind):
    table = kind(spark, str(tmp_path), NOTES_SCHEMA)
    assert table.create(notes("first", JANUARY))
    assert not table.create(notes("second", JANUARY))
    assert values(table.read(), "note") == ["first"]


def test_create_does_not_overwrite_data_of_unknown_origin(table, notes):
    table.replace_months(notes("precious", JANUARY))
    with pytest.raises(TripmartError, match="holds data"):
        table.create(notes("new", FEBRUARY))
    assert values(table.read(), "note") == ["precious"]


def test_landing_preserves_each_monthly_file_schema(spark, lake, tmp_path):
    for month, dtype in [(1, "long"), (2, "double"), (4, "long")]:
        raw_df = make_raw_df(spark, make_month_records(2024, month)).drop(
            *SOURCE_PERIOD_COLUMNS
        )
        raw_df = raw_df.withColumn(
            "passenger_count", col("passenger_count").cast(dtype)
        )
        raw_df.write.parquet(f"{tmp_path}/source/2024/{month:02d}")

    source_dfs = read_monthly_files(
        spark, f"{tmp_path}/source/{{year}}/{{month}}", months_in_years([2024])
    )
    for df in source_dfs:
        lake.raw.add_months(df)

    landed_dfs = lake.raw.layouts()
    assert [dict(df.dtypes)["passenger_count"] for df in landed_dfs] == [
        "bigint",
        "double",
    ]
    assert values(conform_all(landed_dfs), "source_month") == [
        1,
        1,
        1,
        2,
        2,
        2,
        4,
        4,
        4,
    ]


def test_zone_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('zone,note,LocationID,Borough\n" a, ""b"" ",x,1,N/A\n,x,two,""\n')
    zones_df = read_zone_csv(spark, str(path))
    assert values(zones_df, *zones_df.columns) == [
        (None, None, None, None),
        (1, "N/A", ' a, "b" ', None),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("LocationID,Zone\n1,a\n", "lacks the columns Borough"),
        ("LocationID,Borough,Zone\n7,a,b\n7,c,d\n", "lists zone 7 more than once"),
    ],
)
def test_rejects_invalid_zone_csv(spark, tmp_path, text, complaint):
    path = tmp_path / "zones.csv"
    path.write_text(text)
    with pytest.raises(TripmartError, match=complaint):
        read_zone_csv(spark, str(path))
