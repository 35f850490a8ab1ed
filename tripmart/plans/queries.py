"""Entry points that run each job on a data directory in a scratch lake and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, greatest, lit, when

from tripmart.functions.calendar import in_months, period_label
from tripmart.functions.casts import nan_to_null
from tripmart.months import Month, months_in_years, month_span
from tripmart.operators.frames import (
    create_empty_df,
    create_months_df,
    collect_months,
    filter_months,
)
from tripmart.operators.gaps import fill_missing_months
from tripmart.operators.joins import merge_monthly_summaries, union_all
from tripmart.plans import (
    curation,
    landing,
    loads,
    migration,
    monthly,
    reissues,
    repair,
    staging,
)
from tripmart.plans.summaries import monthly_totals, raw_totals
from tripmart.rules import LoadPolicy, RawLimits
from tripmart.schemas import (
    DELIVERED_AT,
    DROPOFF,
    MEASURES,
    PERIOD_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    SOURCE_PERIOD_COLUMNS,
)
from tripmart.scratch import checkpoint, materialize, scratch_path
from tripmart.sources import catalog, inputs
from tripmart.sources.lake import Lake
from tripmart.sources.zones import read_zone_csv, write_zone_csv
from tripmart.staging.deliveries import get_latest_deliveries
from tripmart.staging.trips import stage, stage_for_writing
from tripmart.star import dimensions
from tripmart.star.facts import fact_rows
from tripmart.star.queries import load_stored_star
from tripmart.star.relations import denormalize
from tripmart.star.zone_history import with_zones_as_of_pickup

# Lower minimum monthly row counts, for directories that hold an extract rather than full months.
EXTRACT_POLICY = LoadPolicy(RawLimits(min_rows=100), min_fact_rows=100)


def land_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the original files, then land the reissued files for missing months only.

    Returns one row per month of every source year, with its status after the second run and its
    stored row count. Landed months are immutable, so landing is idempotent.
    """
    lake = Lake.scratch(spark)
    reissued = inputs.reissued_trips(spark, data_dir)
    first_run_months = landing.land_months(lake, [inputs.raw_trips(spark, data_dir)])
    second_run_months = landing.land_months(
        lake, [get_latest_deliveries(reissued).drop(DELIVERED_AT)]
    )
    status = (
        when(in_months(second_run_months), "landed")
        .when(in_months(_collect_source_months(reissued)), "skipped")
        .when(in_months(first_run_months), "kept")
        .otherwise("missing")
    )
    return fill_missing_months(raw_totals(lake)).select(
        period_label().alias("period"),
        when(in_months(first_run_months), 1)
        .when(in_months(second_run_months), 2)
        .alias("landed_in_run"),
        status.alias("status"),
        coalesce("raw_rows", lit(0)).alias("raw_rows"),
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged table of validated, deduplicated and enriched trips.

    All downstream jobs start from this table and can rely on its validation rules and on a key that
    is stable across loads.
    """
    return _create_lake_with_staged(spark, data_dir).staged.read()


def stage_trips_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid raw rows in the compact format.

    Returns one row per valid record, including duplicates, for consumers of the legacy monthly load.
    """
    lake = Lake.scratch(spark)
    staging.stage_compact_months(lake, inputs.raw_trips(spark, data_dir))
    return lake.compact.read()


def rebuild_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reissued files, run a full rebuild, and return monthly row counts before and after.

    Unlike a load, a rebuild also removes months that the raw files no longer produce.
    """
    lake = Lake.scratch(spark)
    staging.stage_months(
        lake, get_latest_deliveries(inputs.reissued_trips(spark, data_dir))
    )
    totals_before = checkpoint(monthly_totals(lake.staged.read(), "rows_before"))
    staging.rebuild_staged(lake, inputs.raw_trips(spark, data_dir))
    totals_after = monthly_totals(
        lake.staged.read(), "rows_after", total_after="total_amount"
    )
    return merge_monthly_summaries([totals_before, totals_after])


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every raw row that staging rejects, with the rules it violates.

    Rows are stored unmodified so they can be reported to the publisher or staged after a rule
    changes.
    """
    lake = Lake.scratch(spark)
    return staging.quarantine_rejects(lake, inputs.raw_trips(spark, data_dir)).select(
        *SOURCE_PERIOD_COLUMNS,
        "vendorid",
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        *ROUTE_COLUMNS,
        "payment_type",
        "fare_amount",
        "total_amount",
        "reasons",
    )


def refile_stray_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign otherwise valid trips that arrived in another month's file.

    Returns one row per misfiled trip, with its outcome. Staging rejects these trips; this job adds
    those that are missing from their pickup month.
    """
    raw = inputs.raw_trips(spark, data_dir)
    years = {month.year for month in _collect_source_months(raw)}
    return staging.reassign_misfiled_trips(
        _create_lake_with_staged(spark, data_dir), raw, years
    )


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the stored staged table and return it.

    Returns one row per staged trip, with its measures and its five foreign keys.
    """
    lake = _create_lake_with_staged(spark, data_dir)
    curation.build_fact(lake)
    return lake.fact.read()


def build_fact_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy fact table, which has a gapless sequential surrogate key.

    Returns one row per compact row, numbered from 1 in pickup order, for consumers that need an
    integer key.
    """
    return _create_lake_with_sequenced_fact(spark, data_dir).sequenced_fact.read()


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the fact table joined to its dimensions.

    Returns one row per trip, read from the five stored tables to show that their keys match.
    """
    lake = _create_lake_with_staged(spark, data_dir)
    curation.curate(lake, inputs.zones(spark, data_dir))
    return denormalize(lake.fact.read(), curation.read_dimensions(lake)).select(
        "trip_id",
        *PERIOD_COLUMNS,
        "full_date",
        "quarter",
        "month_name",
        "day",
        "day_name",
        "day_of_week",
        "weekend",
        "hour",
        "part_of_day",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "payment_type",
        "is_cash",
        "revenue",
    )


def build_star_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one star schema across all source years and layouts, and return daily trips and revenue.

    Returns one row per day in the range. Date keys repeat every year, but each fact row still
    resolves to the correct date.
    """
    lake = Lake.scratch(spark)
    layouts = list(inputs.read_raw_tables(spark, data_dir).values())
    months = month_span(_collect_source_months(*layouts))
    loads.load_range(lake, layouts, inputs.zones(spark, data_dir), months)
    daily_totals = (
        lake.fact.read()
        .groupBy("year", col("pickup_date_id").alias("date_key"))
        .agg(count("*").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    days = (
        lake.dimension("dim_date")
        .read()
        .join(daily_totals, ["year", "date_key"], "left")
    )
    return days.select("full_date", "year", "date_key", "trips", "revenue").fillna(
        {"trips": 0}
    )


def dim_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a date dimension spanning the first to the last source month.

    Returns one row per day. The key is unique across years, so joins do not need a year column.
    """
    months = month_span(_collect_source_months(inputs.raw_trips(spark, data_dir)))
    table = Lake.scratch(spark).date_range
    table.create(
        dimensions.build_dim_date_range(dimensions.days_in_months(spark, months))
    )
    return table.read()


def dim_time_from_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sequenced fact table's time dimension and return it with fact row counts per key.

    Returns one row per hour of the week. That table numbers weekdays from Monday = 0, so the star
    schema's time dimension would map its trips to the wrong days.
    """
    lake = _create_lake_with_sequenced_fact(spark, data_dir)
    time_key = col("pickup_time_id").alias("time_key")
    fact_counts = (
        lake.sequenced_fact.read().groupBy(time_key).agg(count("*").alias("fact_rows"))
    )
    return (
        lake.time_from_monday.read()
        .join(fact_counts, "time_key", "left")
        .fillna({"fact_rows": 0})
    )


def zone_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone history and return each trip with its zone names as of the pickup date.

    Returns one row per trip. Historical reports stay unchanged when a zone is renamed or moved.
    """
    lake = Lake.scratch(spark)
    curation.add_zone_snapshots(lake, inputs.zones(spark, data_dir))
    curation.add_zone_snapshots(lake, inputs.table(spark, data_dir, "zone_editions"))
    fact = fact_rows(stage(inputs.raw_trips(spark, data_dir)))
    return with_zones_as_of_pickup(fact, lake.zone_history.read())


def dim_location_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the zone lookup in the publisher's CSV format.

    Returns one row per zone, with its names preserved exactly.
    """
    lake = Lake.scratch(spark)
    csv_path = scratch_path(spark, "zones")
    write_zone_csv(inputs.zones(spark, data_dir), csv_path)
    curation.build_location_dimension(lake, read_zone_csv(spark, csv_path))
    return lake.dimension("dim_location").read()


def register_star_catalog(
    spark: SparkSession, data_dir: str, database: str = "tripmart_scratch"
) -> DataFrame:
    """Register the star schema, then write its latest month and return the table sizes seen by SQL.

    Returns one row per fact month and one per dimension. Analysts query by table name and must see
    new partitions without the tables being re-registered.
    """
    lake = Lake.scratch(spark)
    fact = inputs.stored_facts(spark, data_dir)
    months = collect_months(fact)
    days = dimensions.days_in_months(
        spark, months_in_years(month.year for month in months)
    )
    lake.fact.replace_months(filter_months(fact, months[:-1]), clustered=True)
    curation.build_dimensions(lake, inputs.zones(spark, data_dir), days)
    catalog.register_star(lake, database)

    lake.fact.replace_months(filter_months(fact, months[-1:]), clustered=True)
    catalog.discover_partitions(spark, database)
    return catalog.get_table_sizes(spark, database)


def run_year_load(
    spark: SparkSession, data_dir: str, policy: LoadPolicy = EXTRACT_POLICY
) -> DataFrame:
    """Load every source year into one lake, applying both quality gates.

    Returns one status row per month. A rejected raw month blocks its whole year; a failed curated
    check is reported, but its rows are not rolled back.
    """
    lake = Lake.scratch(spark)
    raw = inputs.raw_trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    years = sorted({month.year for month in _collect_source_months(raw)})
    outcomes = [loads.try_load_year(lake, [raw], zones, year, policy) for year in years]
    empty_summary = create_empty_df(spark, loads.YEAR_SUMMARY_SCHEMA)
    return union_all([empty_summary, *[outcome.summary for outcome in outcomes]])


def run_monthly_load(
    spark: SparkSession, data_dir: str, policy: LoadPolicy = EXTRACT_POLICY
) -> DataFrame:
    """Run the scheduled load for every month from the first source month to the last.

    Returns one status row per month. A rejected month does not block the others.
    """
    raw = inputs.raw_trips(spark, data_dir)
    months = month_span(_collect_source_months(raw))
    return monthly.load_monthly(Lake.scratch(spark), [raw], months, policy).drop(
        "missing_column"
    )


def reload_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the reissued months and summarize the changes to the fact table.

    Returns one row per source month. Only reissued months are overwritten, and a delivery with no
    valid rows deletes nothing.
    """
    lake = _create_lake_with_staged(spark, data_dir)
    curation.build_fact(lake)
    totals_before = checkpoint(monthly_totals(lake.fact.read(), "rows_before"))

    reissued = inputs.reissued_trips(spark, data_dir)
    reloaded_months = reissues.reload_months(lake, reissued)
    totals_after = monthly_totals(
        lake.fact.read(), "rows_after", revenue_after="revenue"
    )

    delivered_months = _collect_source_months(reissued)
    months_df = create_months_df(
        spark,
        {*_collect_source_months(inputs.raw_trips(spark, data_dir)), *delivered_months},
    )
    action = (
        when(~in_months(delivered_months), "untouched")
        .when(~in_months(reloaded_months), "empty_delivery")
        .when(col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    return merge_monthly_summaries([months_df, totals_before, totals_after]).select(
        *PERIOD_COLUMNS,
        action.alias("action"),
        "rows_before",
        "rows_after",
        "revenue_after",
    )


def merge_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the staged trips, each with the delivery it came from.

    Returns one row per trip. Unlike a reload, a merge keeps trips that are absent from a delivery.
    """
    lake = _create_lake_with_staged(spark, data_dir)
    reissues.merge_deliveries(lake, inputs.reissued_trips(spark, data_dir))
    version_count = (
        coalesce(array_size("versions"), lit(1)).cast("long").alias("versions")
    )
    return lake.staged_with_lineage.read().select(
        "trip_id", *PERIOD_COLUMNS, *MEASURES, "revenue", DELIVERED_AT, version_count
    )


def restore_months_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Apply all deliveries, roll the fact table back to ``moment``, and compare monthly totals.

    Returns one row per month that ever had rows. A point-in-time restore can reproduce a past
    report or undo a bad delivery.
    """
    lake = create_lake_with_fact(spark, data_dir)
    reissues.publish_versions(lake, inputs.reissued_trips(spark, data_dir))
    totals_before = checkpoint(monthly_totals(lake.fact.read(), "rows_before"))
    restored_versions = reissues.restore_as_of(lake, moment)
    totals_after = monthly_totals(
        lake.fact.read(), "rows_after", revenue_after="revenue"
    )
    all_versions = (
        lake.fact_versions.read().select(*PERIOD_COLUMNS, DELIVERED_AT).distinct()
    )
    return merge_monthly_summaries(
        [
            totals_before,
            totals_after,
            restored_versions,
            monthly_totals(all_versions, "kept_versions"),
        ]
    ).select(
        *PERIOD_COLUMNS,
        greatest("kept_versions", lit(1)).alias("versions"),
        "rows_before",
        "rows_after",
        col(DELIVERED_AT).alias("restored_delivery"),
        "revenue_after",
    )


def repair_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored fact table and report the number of duplicates removed for each trip.

    Returns one row per trip. Intended for months whose raw files are no longer available; every
    removed row is quarantined with its rejection reason.
    """
    lake = Lake.scratch(spark)
    star = load_stored_star(spark, data_dir)
    repair.repair_fact(lake, star.fact, star.dimensions)
    duplicate_counts = (
        lake.removed_facts.read()
        .filter(col("reason") == repair.DUPLICATE_ID_REASON)
        .groupBy("trip_id")
        .agg(count("*").alias("copies_removed"))
    )
    total_amount = nan_to_null(col("total_amount")).alias("total_amount")
    repaired = lake.fact.read().select("trip_id", *PERIOD_COLUMNS, total_amount)
    return repaired.join(duplicate_counts, "trip_id", "left").fillna(
        {"copies_removed": 0}
    )


def migrate_weekday_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy Monday-based time keys and return the old and new key of every fact row.

    Most legacy keys pass the referential integrity check but resolve to the wrong weekday.
    """
    lake = Lake.scratch(spark)
    facts = inputs.stored_facts(spark, data_dir)
    lake.fact.replace_months(facts)

    def read_time_keys() -> DataFrame:
        return migration.with_current_time_keys(lake.fact.read()).select(
            "trip_id",
            *PERIOD_COLUMNS,
            "pickup_date_id",
            "old_time_id",
            "key_form",
            "pickup_time_id",
        )

    legacy_rows = materialize(
        read_time_keys().filter(col("key_form") == "legacy"), "legacy-keys"
    )
    migration.migrate_time_keys(lake)
    # Migrated rows now look current, so replace them with their pre-migration snapshot.
    migrated_columns = {
        "old_time_id": col("pickup_time_id"),
        "key_form": lit("current"),
    }
    return (
        read_time_keys()
        .exceptAll(legacy_rows.withColumns(migrated_columns))
        .union(legacy_rows)
    )


def create_lake_with_fact(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and build its fact table from raw trips, without writing a staged table."""
    lake = Lake.scratch(spark)
    trips = stage_for_writing(inputs.raw_trips(spark, data_dir))
    lake.fact.replace_months(fact_rows(trips), clustered=True)
    return lake


def _create_lake_with_staged(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    staging.stage_months(lake, inputs.raw_trips(spark, data_dir))
    return lake


def _create_lake_with_sequenced_fact(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    staging.stage_compact_months(lake, inputs.raw_trips(spark, data_dir))
    curation.build_sequenced_fact(lake)
    return lake


def _collect_source_months(*layouts: DataFrame) -> list[Month]:
    periods = union_all(layout.select(*SOURCE_PERIOD_COLUMNS) for layout in layouts)
    return collect_months(periods, SOURCE_PERIOD_COLUMNS)
