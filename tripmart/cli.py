"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``.

Each command is a function whose parameter names define its options. The exit code is 1 if a job
rejects its input or a quality gate fails, and 2 for a missing or malformed argument.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.errors import TripmartError
from tripmart.months import Month, month_range, months_in_years, parse_year
from tripmart.operators.frames import create_months_df
from tripmart.plans import (
    curation,
    gates,
    landing,
    loads,
    publishing,
    reissues,
    staging,
)
from tripmart.plans.migration import migrate_time_keys
from tripmart.plans.monthly import load_monthly_files
from tripmart.plans.repair import repair_in_place
from tripmart.rules import MIN_FACT_ROWS, LoadPolicy, RawLimits
from tripmart.schemas import RAW_SCHEMA, REISSUED_SCHEMA
from tripmart.session import create_session
from tripmart.sources.catalog import register_star
from tripmart.sources.lake import Lake
from tripmart.sources.raw import read_monthly_files
from tripmart.sources.zones import read_zone_csv
from tripmart.staging.conform import conform_all
from tripmart.star.dimensions import days_between, build_dim_date_range
from tripmart.streaming import dashboards, layers, spells
from tripmart.streaming.feed import read_inbox
from tripmart.streaming.state import StreamState

# An option is required unless it has a default.
_OPTIONS = {
    "lake": {"help": "root folder of the raw, staging and curated layers"},
    "source": {"help": "path of a monthly Parquet file, with {year} and {month} in it"},
    "zones": {"help": "the zone list as a CSV file"},
    "deliveries": {"help": "Parquet rows of reissued months, with delivered_at"},
    "editions": {
        "help": "Parquet rows of later zone lists, with valid_from and entry_id"
    },
    "discard_corrections": {"action": "store_true", "default": False},
    "year": {"type": parse_year},
    "years": {"type": parse_year, "nargs": "+"},
    "first": {"type": Month.parse, "metavar": "YYYY-MM"},
    "last": {"type": Month.parse, "metavar": "YYYY-MM"},
    "first_day": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "last_day": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "as_of": {"type": datetime.fromisoformat, "help": "a wall-clock time in ISO form"},
    "min_fact_rows": {"type": int, "default": MIN_FACT_ROWS},
    "database": {"default": "default"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "state": {"help": "the stream's own folder for its checkpoint and journal"},
    "interval": {
        "default": None,
        "help": "such as '5 minutes'; without it, stop when caught up",
    },
    **{
        limit.name: {"type": limit.type, "default": limit.default}
        for limit in fields(RawLimits)
    },
}

# Parameters that are built from multiple options.
_OPTION_GROUPS = {
    "limits": [limit.name for limit in fields(RawLimits)],
    "state": ["state", "interval"],
}

_COMMANDS: list[Callable[..., DataFrame | StreamingQuery | None]] = []


def command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


@command
def load_year(lake, source, zones, year, limits, min_fact_rows):
    """Ingest, stage and curate one year, validating the raw and curated layers."""
    sources = read_monthly_files(lake.spark, source, months_in_years([year]))
    policy = LoadPolicy(limits, min_fact_rows=min_fact_rows)
    return loads.load_year(lake, sources, zones, year, policy)


@command
def load_range(lake, source, zones, first, last):
    """Build one star schema from a range of months whose source schemas may differ."""
    months = month_range(first, last)
    loads.load_range(
        lake, read_monthly_files(lake.spark, source, months), zones, months
    )


@command
def load_monthly(lake, source, first, last, limits):
    """Ingest and validate each month, then stage the passing months in compact form."""
    return load_monthly_files(
        lake, source, month_range(first, last), LoadPolicy(limits)
    )


@command
def retry_monthly(lake, source, first, last, limits):
    """Re-ingest and retry the months that the monthly load has not staged."""
    months = month_range(first, last)
    return load_monthly_files(lake, source, months, LoadPolicy(limits), retry=True)


@command
def catch_up(lake, source, zones, years):
    """Backfill months left incomplete by an earlier load, skipping quality gates."""
    months = months_in_years(years)
    loads.backfill_months(
        lake, read_monthly_files(lake.spark, source, months), zones, months
    )


@command
def status(lake, source, years):
    """Show each month's load status, from the source to the fact table."""
    return landing.build_month_manifest(lake, source, months_in_years(years))


@command
def land(lake, source, years):
    """Ingest the source months that are not yet in the raw layer."""
    landing.land_months(
        lake, read_monthly_files(lake.spark, source, months_in_years(years))
    )


@command
def check_raw(lake, years, limits):
    """Fail unless every month has been ingested and passes the raw quality gate."""
    gates.check_raw(lake, years, limits)


@command
def stage(lake, years, discard_corrections):
    """Stage the ingested months and quarantine rejected rows."""
    ingested_months = sorted(
        set(months_in_years(years)).intersection(lake.raw.finished_months())
    )
    source_dfs = lake.raw.layouts(ingested_months)
    raw_df = conform_all(source_dfs)
    staging.stage_months(
        lake, raw_df, ingested_months, discard_corrections=discard_corrections
    )
    for source_df in source_dfs:
        staging.quarantine_rejects(lake, source_df)


@command
def rebuild_staging(lake, discard_corrections):
    """Rebuild the entire staged table from the raw layer."""
    if not lake.raw.finished_months():
        raise TripmartError(
            "no month has landed, so a rebuild would only empty the staged table"
        )
    raw_df = conform_all(lake.raw.layouts())
    staging.rebuild_staged(lake, raw_df, discard_corrections=discard_corrections)


@command
def refile(lake, years):
    """Stage these years' valid trips found in another month's file, and update the fact table."""
    outcomes_df = staging.reassign_misfiled_trips(
        lake, conform_all(lake.raw.layouts()), years
    )
    curation.build_fact(
        lake, curation.find_stale_fact_months(lake, lake.corrections.jobs())
    )
    return outcomes_df.groupBy("outcome").count()


@command
def curate(lake, zones, years):
    """Build the fact and dimension tables from the staged table."""
    curation.curate(lake, zones, months_in_years(years))


@command
def sync_fact(lake, years):
    """Rebuild only the monthly fact partitions that differ from the staged table."""
    return curation.sync_fact(lake, months_in_years(years))


@command
def zone_history(lake, zones, editions):
    """Add the initial zone list and later snapshots to the location dimension history."""
    curation.add_zone_snapshots(lake, zones)
    curation.add_zone_snapshots(lake, editions)


@command
def load_zones(lake, zones):
    """Overwrite only the location dimension."""
    curation.build_location_dimension(lake, zones)


@command
def calendar(lake, first_day, last_day):
    """Build the date dimension with a continuous key across years, if it does not exist."""
    lake.date_range.create(
        build_dim_date_range(days_between(lake.spark, first_day, last_day))
    )


@command
def sequence(lake):
    """Build the fact table with gapless IDs from compact staging, if it does not exist."""
    curation.build_sequenced_fact(lake)


@command
def check_star(lake, years, min_fact_rows):
    """Fail unless the stored star schema passes the key, foreign key and volume checks."""
    gates.check_star(lake, years, min_fact_rows)


@command
def reconcile(lake, years):
    """Fail unless staged and fact row counts and amounts reconcile with the raw layer."""
    return gates.reconcile(lake, years)


@command
def migrate_weekdays(lake):
    """Migrate fact table time keys that use the legacy Monday-based weekday numbering."""
    return create_months_df(lake.spark, migrate_time_keys(lake))


@command
def repair(lake):
    """Move invalid and duplicate rows out of the fact table."""
    repair_in_place(lake, curation.read_dimensions(lake))


@command
def reload(lake, deliveries):
    """Overwrite reissued months in the staged and fact tables with their latest delivery."""
    return create_months_df(lake.spark, reissues.reload_months(lake, deliveries))


@command
def merge(lake, deliveries):
    """Upsert reissued trips into the staged table and rebuild the affected fact partitions."""
    curation.build_fact(lake, reissues.merge_deliveries(lake, deliveries))


@command
def publish_versions(lake, deliveries):
    """Overwrite reissued months in the fact table, keeping the full version history."""
    reissues.publish_versions(lake, deliveries)


@command
def restore(lake, as_of):
    """Restore the fact table to a point in time from its version history."""
    return reissues.restore_as_of(lake, as_of)


@command
def publish_marts(lake, zones):
    """Overwrite the volume, fares and flows marts."""
    publishing.publish_marts(lake, zones)


@command
def refresh_volume(lake, first, last):
    """Recompute a range of months in the volume mart."""
    publishing.refresh_volume(lake, month_range(first, last))


@command
def register(lake, database):
    """Register the star schema tables and all fact partitions in the catalog."""
    register_star(lake, database)


@command
def stream_raw_quality(lake, inbox, state):
    """Incrementally update quality metrics and pass/fail status for each raw month."""
    return layers.maintain_raw_quality(
        read_inbox(lake.spark, inbox, RAW_SCHEMA), lake.raw_quality, state
    )


@command
def stream_staged(lake, inbox, state):
    """Stage raw files as they arrive."""
    return layers.maintain_staged(
        read_inbox(lake.spark, inbox, RAW_SCHEMA), lake.staged, state
    )


@command
def stream_deliveries(lake, inbox, state):
    """Incrementally update each monthly fact partition to its latest delivery."""
    reissued_df = read_inbox(lake.spark, inbox, REISSUED_SCHEMA)
    return layers.maintain_latest_facts(reissued_df, lake.fact_with_lineage, state)


@command
def stream_demand(lake, inbox, state):
    """Incrementally update hourly demand per zone."""
    raw_df = read_inbox(lake.spark, inbox, RAW_SCHEMA)
    return dashboards.maintain_hourly_demand(raw_df, lake.hourly_demand, state)


@command
def stream_takings(lake, inbox, state, zones):
    """Incrementally update the total amount charged per borough over a one-hour sliding window."""
    raw_df = read_inbox(lake.spark, inbox, RAW_SCHEMA)
    return dashboards.maintain_sliding_takings(
        raw_df, zones, lake.sliding_takings, state
    )


@command
def stream_spells(lake, inbox, state):
    """Incrementally update pickup session windows (busy spells) per zone."""
    return spells.maintain_busy_spells(
        read_inbox(lake.spark, inbox, RAW_SCHEMA), lake.busy_spells, state
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    for start_option, end_option in [("first", "last"), ("first_day", "last_day")]:
        if start_option in args and getattr(args, end_option) < getattr(
            args, start_option
        ):
            parser.error("the range ends before it starts")
    try:
        result = args.run(**_resolve_arguments(args))
    except TripmartError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        # Safe to collect: a job's summary has at most one row per month.
        print(result.orderBy(result.columns).toPandas().to_string(index=False))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Load and check taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option_names in _options_by_parameter(handler).values():
            for name in option_names:
                flag = f"--{name.replace('_', '-')}"
                spec = _OPTIONS[name]
                subparser.add_argument(flag, required="default" not in spec, **spec)
    return parser


def _resolve_arguments(args: argparse.Namespace) -> dict[str, object]:
    """Build the command's keyword arguments, converting paths and limits to objects."""
    spark = create_session(f"tripmart {args.run.__name__}")
    factories = {
        "lake": partial(Lake.under, spark),
        "zones": partial(read_zone_csv, spark),
        "deliveries": spark.read.parquet,
        "editions": spark.read.parquet,
        "limits": RawLimits,
        "state": StreamState,
    }
    kwargs = {}
    for param, option_names in _options_by_parameter(args.run).items():
        option_values = [getattr(args, name) for name in option_names]
        kwargs[param] = (
            factories[param](*option_values) if param in factories else option_values[0]
        )
    return kwargs


def _options_by_parameter(handler: Callable) -> dict[str, list[str]]:
    return {
        name: _OPTION_GROUPS.get(name, [name])
        for name in inspect.signature(handler).parameters
    }
