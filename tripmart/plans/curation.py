"""Jobs that write and validate the star schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripmart.months import Month, months_in_years
from tripmart.operators.frames import collect_months, project_to_schema
from tripmart.quality.differences import compare_facts
from tripmart.quality.fact_gate import fact_report
from tripmart.rules import MIN_FACT_ROWS
from tripmart.schemas import ZONE_SNAPSHOTS_SCHEMA
from tripmart.scratch import checkpoint
from tripmart.session import run_concurrently
from tripmart.sources.lake import DIMENSION_SCHEMAS, Lake
from tripmart.star.dimensions import Dimensions, days_in_months, dim_location, dim_time
from tripmart.star.facts import fact_rows, sequenced_fact_rows
from tripmart.star.zone_history import build_zone_history


def build_fact(lake: Lake, months: Sequence[Month] | None = None) -> list[Month]:
    """Rebuild the fact table for ``months`` (default: all) from staging, without a shuffle.

    Fact months with no staged rows are cleared, and a partially written staged month raises an
    error. Returns the non-empty months.
    """
    lake.staged.require_finished(months)
    fact = fact_rows(lake.staged.read(months))
    return lake.fact.replace_months(
        fact, including=lake.fact.stored_among(months), clustered=True
    )


def find_stale_fact_months(lake: Lake, months: Iterable[Month]) -> list[Month]:
    """Return the fully staged ``months`` whose fact partition is unbuilt or out of date."""
    staged, fact = lake.staged, lake.fact
    built_months = fact.finished_months()
    return [
        month
        for month in sorted(set(months).intersection(staged.finished_months()))
        if month not in built_months
        or fact.finished_at(month) <= staged.finished_at(month)
    ]


def sync_fact(lake: Lake, months: Sequence[Month] | None = None) -> DataFrame:
    """Compare ``months`` (default: all) of the fact table to staging and rebuild any that differ.

    Returns each month's differences before the rebuild, and the ``action`` taken.
    """
    lake.staged.require_finished(months)
    expected = fact_rows(lake.staged.read(months))
    differences = checkpoint(compare_facts(expected, lake.fact.read(months)))
    build_fact(lake, collect_months(differences.filter(col("action") != "kept")))
    return differences


def build_sequenced_fact(lake: Lake) -> None:
    """Write the legacy sequence-numbered fact for all compact months, and its time dimension.

    Neither is ever updated, because adding an earlier month would renumber all later trips.
    """
    if not lake.sequenced_fact.is_finished():
        compact = lake.compact.read(lake.compact.finished_months())
        lake.sequenced_fact.create(sequenced_fact_rows(compact), clustered=True)
    if not lake.time_from_monday.is_finished():
        lake.time_from_monday.overwrite(dim_time(lake.spark, monday_first=True))


def build_dimensions(
    lake: Lake, zones: DataFrame, days: DataFrame | None = None
) -> None:
    """Overwrite the four dimensions. By default the dates cover every year in the fact table."""
    if days is None:
        days = days_in_months(
            lake.spark, months_in_years(month.year for month in lake.fact.months())
        )
    write_dimensions(lake, Dimensions.build(zones, days))


def write_dimensions(lake: Lake, dimensions: Dimensions) -> None:
    def write_dimension(name: str) -> None:
        lake.dimension(name).overwrite(getattr(dimensions, name))

    run_concurrently(lake.spark, write_dimension, DIMENSION_SCHEMAS)


def curate(lake: Lake, zones: DataFrame, months: Sequence[Month] | None = None) -> None:
    """Build the star schema for ``months`` (default: all). Other months' keys still resolve."""
    build_fact(lake, months)
    build_dimensions(lake, zones)


def build_location_dimension(lake: Lake, zones: DataFrame) -> None:
    """Overwrite only the location dimension, e.g. after the publisher updates its zone list."""
    lake.dimension("dim_location").overwrite(dim_location(zones))


def add_zone_snapshots(lake: Lake, snapshots: DataFrame) -> None:
    """Add full snapshots of the zone list to its stored history, in any order.

    Rows without ``valid_from`` form the initial snapshot. Snapshots are stored separately and the
    history is rebuilt from all of them, so this is idempotent and an interruption loses no data.
    """
    defaults = {"valid_from": lit(None).cast("date"), "entry_id": lit(0).cast("long")}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in snapshots.columns
    }
    entries = snapshots.withColumns(missing_columns).select(
        project_to_schema(ZONE_SNAPSHOTS_SCHEMA, {})
    )
    lake.zone_editions.replace_partitions(entries, "valid_from")
    lake.zone_history.overwrite(build_zone_history(lake.zone_editions.read()))


def read_dimensions(lake: Lake) -> Dimensions:
    return Dimensions(
        **{name: lake.dimension(name).read() for name in DIMENSION_SCHEMAS}
    )


def star_report(
    lake: Lake, months: Sequence[Month], min_rows: int = MIN_FACT_ROWS
) -> DataFrame:
    """Check the keys, foreign keys and row counts of ``months`` in the stored star schema."""
    return fact_report(lake.fact.read(months), read_dimensions(lake), months, min_rows)
