"""End-to-end tests for CLI commands, invoked as a scheduler would invoke them."""

from datetime import datetime

import pytest

from tests.support.rows import make_month_records, make_raw_df, record, values
from tripmart.cli import main
from tripmart.schemas import SOURCE_PERIOD_COLUMNS
from tripmart.sources.zones import write_zone_csv


@pytest.fixture(scope="module")
def publisher(spark, zones, tmp_path_factory):
    """Create a source directory with a year of monthly files, the zone lookup and a reissue.

    Each monthly file includes an invalid row and a January trip, which is misfiled in other months.
    """
    source_dir = tmp_path_factory.mktemp("publisher")
    for month in range(1, 13):
        invalid_row = record(passenger_count=0)
        january_row = record(seconds=60 * month)
        rows = [*make_month_records(2024, month), invalid_row, january_row]
        month_df = make_raw_df(spark, rows).drop(*SOURCE_PERIOD_COLUMNS).coalesce(1)
        month_df.write.parquet(f"{source_dir}/trips_2024-{month:02d}")
    write_zone_csv(zones, f"{source_dir}/zones")
    reissued_rows = make_month_records(
        2024, 3, count=5, delivered_at=datetime(2024, 6, 1)
    )
    make_raw_df(spark, reissued_rows).write.parquet(f"{source_dir}/reissued")
    return source_dir


@pytest.fixture
def run(publisher, tmp_path):
    """Return a CLI runner for the ``lake`` fixture. Uppercase placeholders expand to options."""
    options = {
        "SOURCE": f"--source={publisher}/trips_{{year}}-{{month}}",
        "ZONES": f"--zones={publisher}/zones",
        "DELIVERIES": f"--deliveries={publisher}/reissued",
    }
    lake_option = f"--lake={tmp_path}/lake"
    return lambda line: main(
        [*[options.get(arg, arg) for arg in line.split()], lake_option]
    )


def test_load_publish_reissue_and_rollback_end_to_end(spark, run, lake, capsys):
    assert run("load-year --year 2024 SOURCE ZONES --min-rows 5 --min-fact-rows 3") == 0
    assert capsys.readouterr().out.count(" passed") == 12
    assert run("publish-marts ZONES") == run("register --database loaded") == 0
    assert values(lake.flows_mart.read(), "trips") == [37]
    assert spark.table("loaded.fact_trips").count() == 37

    assert run("publish-versions DELIVERIES") == 0
    assert lake.fact.read().count() == 39
    assert run("restore --as-of 2024-05-01") == 0
    assert lake.fact.read().count() == 37
    assert (
        run("reload DELIVERIES")
        == run("refresh-volume --first 2024-03 --last 2024-03")
        == 0
    )
    assert sum(values(lake.volume_mart.read(), "trips")) == 39


def test_pipeline_steps_run_individually(run, lake):
    steps = [
        "land --years 2024 SOURCE",
        "check-raw --years 2024 --min-rows 5",
        "stage --years 2024",
        "curate --years 2024 ZONES",
        "refile --years 2024",
        "merge DELIVERIES",
        "repair",
        "migrate-weekdays",
        "reconcile --years 2024",
        "check-star --years 2024 --min-fact-rows 3",
    ]
    assert [run(step) for step in steps] == [0] * len(steps)
    assert lake.rejected.read().count() == 12 + 11
    assert lake.fact.read().count() == 37 + 11 + 2

    assert run("rebuild-staging") == run("stage --years 2024") == 1
    assert (
        run("rebuild-staging --discard-corrections")
        == run("sync-fact --years 2024")
        == 0
    )
    assert lake.staged.read().count() == lake.fact.read().count() == 37


def test_month_ranges_load_into_both_fact_tables(run, lake):
    assert run("load-monthly --first 2023-12 --last 2024-02 SOURCE --min-rows 5") == 0
    assert (
        run("sequence")
        == run("load-range --first 2023-12 --last 2024-02 SOURCE ZONES")
        == 0
    )
    assert lake.sequenced_fact.read().count() == lake.fact.read().count() == 7
    assert run("catch-up --years 2024 SOURCE ZONES") == 0
    assert lake.fact.read().count() == 37


def test_status_reports_load_progress_per_month(run, capsys):
    assert (
        run("land --years 2024 SOURCE") == run("status --years 2023 2024 SOURCE") == 0
    )
    lines = {
        line.split()[0]: line.split()[2:]
        for line in capsys.readouterr().out.splitlines()
    }
    assert lines["period"] == ["published", "landed", "staged", "curated"]
    assert lines["2023-12"] == ["False"] * 4
    assert lines["2024-01"] == ["True", "True", "False", "False"]


def test_builds_individual_dimensions(run, lake):
    assert run("load-zones ZONES") == 0
    assert run("calendar --first-day 2023-12-31 --last-day 2024-01-01") == 0
    assert lake.dimension("dim_location").read().count() == 265
    days = values(lake.date_range.read(), "date_id", "day_name", "day_of_week")
    assert days == [(1, "Sunday", 6), (2, "Monday", 0)]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream-raw-quality", "raw_quality", 1),
        ("stream-staged", "staged", 1),
        ("stream-deliveries", "fact", 1),
        ("stream-demand", "hourly_demand", 1),
        ("stream-takings ZONES", "sliding_takings", 4),
        ("stream-spells", "busy_spells", 1),
    ],
)
def test_stream_processes_available_input(
    spark, run, lake, tmp_path, command, table, rows
):
    duplicates = [record(delivered_at=datetime(2024, 6, 1))] * 2
    make_raw_df(spark, duplicates).write.parquet(f"{tmp_path}/inbox")
    assert run(f"{command} --inbox {tmp_path}/inbox --state {tmp_path}/state") == 0
    assert getattr(lake, table).read().count() == rows


def test_failed_quality_gate_exits_1_and_reports_reason(run, capsys):
    assert run("load-year --year 2024 SOURCE ZONES") == 1
    assert "2024-07: min_rows" in capsys.readouterr().err


def test_rebuild_from_empty_raw_layer_preserves_staged_table(run, lake):
    assert run("load-range --first 2024-02 --last 2024-02 SOURCE ZONES") == 0
    assert run("rebuild-staging") == 1
    assert lake.staged.read().count() == 3


def test_check_star_exits_1_when_tables_are_missing(run, capsys):
    assert run("check-star --years 2024") == 1
    assert "dim_date has not been written yet" in capsys.readouterr().err


def test_missing_zone_lookup_exits_1(run, tmp_path, capsys):
    assert run(f"publish-marts --zones {tmp_path}/absent.csv") == 1
    assert "no zone list" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    ["load-year", "load-year --year 24", "load-range --first 2024-02 --last 2024-01"],
)
def test_missing_or_malformed_argument_exits_2(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(f"{line} SOURCE ZONES")
