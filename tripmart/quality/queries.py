"""Quality gates and audits for the tables in a data directory. Invalid rows never raise errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.operators.joins import union_all
from tripmart.plans.curation import build_fact, write_dimensions, read_dimensions
from tripmart.plans.staging import stage_months
from tripmart.quality import (
    audits,
    clock_changes,
    coverage,
    fact_gate,
    layouts,
    profiles,
    raw_gate,
)
from tripmart.rules import RAW_LIMITS, RawLimits, TripRules
from tripmart.sources import inputs
from tripmart.sources.lake import Lake
from tripmart.staging.queries import staged_trips
from tripmart.star.queries import load_stored_star


def raw_quality_gate(
    spark: SparkSession, data_dir: str, limits: RawLimits = RAW_LIMITS
) -> DataFrame:
    """Report whether each monthly file of each raw table can be staged, with any failure reasons.

    One row per table and month of the years it covers, including missing months. Invalid files are
    rejected here because staging would otherwise drop their rows silently.
    """
    return union_all(
        raw_gate.validate_raw_months([raw_df], limits).select(
            lit(name).alias("source_table"), "*"
        )
        for name, raw_df in inputs.read_raw_tables(spark, data_dir).items()
    ).drop("faulty_columns")


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw month's row count, nulls and negative durations against their thresholds.

    One row per month, check and column. Unlike the pass/fail result, this shows how close a month
    came to failing.
    """
    return raw_gate.raw_report(inputs.raw_trips(spark, data_dir))


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored schema of each raw table with the expected columns and types.

    One row per table and expected column, read from file metadata only. Use it to diagnose a month
    that fails the gate's schema checks.
    """
    return layouts.schema_report(spark, inputs.read_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly profile of every numeric raw column that staging uses.

    One row per source month and column, over all rows. Use it to set and tune thresholds.
    """
    return profiles.profile_columns(inputs.raw_trips(spark, data_dir))


def measure_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distance, fare and duration distributions.

    One row per month and measure, with a Kolmogorov-Smirnov distance from 0 to 1. This detects
    changes that violate no rule, such as a switch from miles to kilometres.
    """
    return profiles.monthly_drift(staged_trips(spark, data_dir))


def raw_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or low-volume days within each monthly file.

    One row per affected day. A file can be missing days and still pass the gate's row count check.
    """
    return coverage.find_low_volume_days(inputs.raw_trips(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months early or late each vendor's records arrive.

    One row per vendor and delay. Use it to decide when a month can be considered complete.
    """
    return coverage.arrival_delays(inputs.raw_trips(spark, data_dir))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment and rate codes in any raw table that are not mapped to a label.

    One row per column and code. A new upstream code appears here before it becomes an orphan key
    in the fact table.
    """
    return coverage.find_unmapped_codes(
        inputs.read_raw_tables(spark, data_dir).values()
    )


def vendor_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's rejections by rule, and how many rows relaxing a rule would recover.

    One row per source month, vendor and rule with at least one failing row.
    """
    return audits.rejection_rates(inputs.raw_trips(spark, data_dir))


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed: TripRules = TripRules(passengers=(0, 6), minutes=(2, 180)),
) -> DataFrame:
    """Report what the ``proposed`` rules would add to and remove from the staged data.

    One row per month with trips under either rule set. Use it to assess a change before restaging.
    """
    return audits.rule_impact(inputs.raw_trips(spark, data_dir), proposed)


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with duplicate raw records.

    One row per duplicated trip, with the measures that differ between its records. This shows
    whether deduplication drops exact duplicates or conflicting amounts.
    """
    return audits.find_duplicate_trips(inputs.raw_trips(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across the raw, staged and fact layers.

    One row per source month. The totals must balance, exposing silent data loss between layers.
    """
    lake = Lake.scratch(spark)
    raw_df = inputs.raw_trips(spark, data_dir)
    build_fact(lake, stage_months(lake, raw_df))
    return audits.reconcile_layers(raw_df, lake.staged.read(), lake.fact.read())


def clock_change_audit(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Find records whose duration is incorrect or ambiguous because of a DST transition.

    One row per affected record, with its actual duration and whether staging misclassifies it.
    """
    return union_all(
        clock_changes.find_dst_affected_trips(
            inputs.table(spark, data_dir, name), time_zone
        ).select(lit(name).alias("source_table"), "*")
        for name in ("raw_trips", "raw_trips_recent")
    )


def reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trips that were later refunded.

    One row per refunded trip, with the refund. Staging drops the negative record, so these trips
    overstate revenue.
    """
    return audits.find_reversals(inputs.raw_trips(spark, data_dir))


def charge_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor's billed totals differ from the sum of their charges.

    One row per source month and vendor, over all rows with a total. A vendor that omits a charge
    from its totals shows a consistent discrepancy.
    """
    return audits.charge_discrepancies(inputs.raw_trips(spark, data_dir))


def curated_integrity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the stored fact and dimension tables.

    One row per month and foreign key, counting distinct orphan values. Inner joins drop the fact
    rows that have these values.
    """
    lake = Lake.scratch(spark)
    star = load_stored_star(spark, data_dir)
    write_dimensions(lake, star.dimensions)
    return fact_gate.integrity_report(star.fact, read_dimensions(lake), star.months)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored fact table that have no matching dimension row.

    One row per month, foreign key and value, with its fact row count. Use it to diagnose a failed
    referential integrity check.
    """
    star = load_stored_star(spark, data_dir)
    return fact_gate.find_orphan_keys(star.fact, star.dimensions)


def foreign_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly cardinality of each foreign key in the stored fact table.

    One row per month and foreign key. This detects a key that a load filled with a single default.
    """
    star = load_stored_star(spark, data_dir)
    return fact_gate.key_usage(star.fact, star.dimensions)


def fact_key_and_volume_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored fact table for null ids, duplicate ids and low-volume months.

    Three rows per month and one per year, reported as month 0. These checks detect duplicate or
    incomplete loads.
    """
    return fact_gate.primary_key_report(inputs.stored_facts(spark, data_dir))


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the stored fact table and the periods in which they occur.

    One row per duplicate id. Duplicates within a month suggest a repeated write; duplicates across
    months suggest a write to the wrong partition.
    """
    return fact_gate.find_duplicate_ids(inputs.stored_facts(spark, data_dir))


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored fact rows that violate each staging rule.

    One row per month and rule. Any violation means that rows reached the fact table without being
    staged properly.
    """
    return fact_gate.count_rule_violations(inputs.stored_facts(spark, data_dir))
