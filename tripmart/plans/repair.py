"""Jobs that repair a fact table that failed its quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tripmart.functions.calendar import day_in_period, month_ordinal
from tripmart.functions.casts import nan_to_null
from tripmart.functions.labels import concat_flag_names
from tripmart.functions.predicates import fails
from tripmart.months import Month, months_in_years
from tripmart.operators.frames import validate_schema
from tripmart.operators.repeats import flag_possible_duplicates
from tripmart.quality.fact_gate import fact_report
from tripmart.quality.report import require_passed
from tripmart.schemas import FACT_SCHEMA
from tripmart.scratch import materialize
from tripmart.sources.lake import Lake
from tripmart.star.dimensions import Dimensions
from tripmart.star.relations import broadcast_dimensions, build_relations

DUPLICATE_ID_REASON = "repeated_id"


def repair_in_place(lake: Lake, dimensions: Dimensions) -> None:
    """Repair the lake's fact table in place. Rerunning after any interruption loses no rows."""
    lake.fact.finish_rewrite()
    repair_fact(lake, lake.fact.read(), dimensions)


def repair_fact(lake: Lake, fact: DataFrame, dimensions: Dimensions) -> None:
    """Write one valid row per trip to the lake's fact table and all other rows to ``removed_facts``.

    Deduplication keeps the valid row in the earliest month, breaking ties by highest total. The
    result is revalidated. ``fact`` may be the lake's own fact table.

    Trip ID hashes identify possible duplicates, and only those rows are grouped by ID. Every row
    gets a unique number, which distinguishes exact duplicates and avoids skew by spreading an ID
    with millions of duplicates across all tasks.
    """
    validate_schema(fact, FACT_SCHEMA, "the fact table")
    lake.fact.finish_rewrite()
    flagged_rows = _with_rejection_reason(
        flag_possible_duplicates(fact, ["trip_id"], "contested"), dimensions
    )
    flagged_rows = materialize(
        flagged_rows.withColumn("row_number", monotonically_increasing_id()), "facts"
    )
    is_valid = col("reason").isNull()
    is_valid_and_unique = is_valid & ~col("contested")

    suspect_rows = flagged_rows.filter(~is_valid_and_unique)
    deduplicated_rows = _deduplicate_trips(suspect_rows.filter(is_valid))
    removed_rows = suspect_rows.join(
        deduplicated_rows, "row_number", "left_anti"
    ).fillna({"reason": DUPLICATE_ID_REASON})
    affected_months = _quarantine_rows(
        lake, removed_rows.select(*FACT_SCHEMA.names, "reason"), _checksum(suspect_rows)
    )

    repaired_fact = (
        flagged_rows.filter(is_valid_and_unique)
        .select(*FACT_SCHEMA.names)
        .union(deduplicated_rows.select(*FACT_SCHEMA.names))
    )
    written_months = lake.fact.rewrite_months(repaired_fact, including=affected_months)
    months = months_in_years(month.year for month in written_months)
    report = fact_report(lake.fact.read(months), dimensions, months, min_rows=0)
    require_passed(report, "check of the repaired fact")


def _with_rejection_reason(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add a ``reason`` column listing the checks each row fails, or null for valid rows."""
    violations = {"missing_id": fails(col("trip_id") != "")}
    joined = fact
    for foreign_key, dimension, join_keys in build_relations(
        broadcast_dimensions(dimensions)
    ):
        match_column = f"known_{foreign_key}"
        joined = joined.join(
            dimension.select(*join_keys, lit(True).alias(match_column)),
            join_keys,
            "left",
        )
        violations[f"orphan_{foreign_key}"] = col(match_column).isNull()
    violations["date_outside_month"] = ~day_in_period(col("pickup_date_id"))
    return joined.select(*fact.columns, concat_flag_names(violations).alias("reason"))


def _checksum(suspect_rows: DataFrame) -> int:
    """Return an order-independent checksum of the rows, used as the repair ID."""
    row_hash = xxhash64(*FACT_SCHEMA.names, "reason").cast("decimal(38,0)")
    return suspect_rows.agg(xxhash64(F.sum(row_hash))).first()[0]


def _quarantine_rows(
    lake: Lake, removed_rows: DataFrame, repair_id: int
) -> list[Month]:
    """Store removed rows under ``repair_id``. A rerun overwrites only that repair's rows."""
    entries = removed_rows.withColumn("repair", lit(repair_id).cast("long"))
    lake.removed_facts.record(entries)
    return lake.removed_facts.months_of_entry(repair_id)


def _deduplicate_trips(candidates: DataFrame) -> DataFrame:
    # Break ties on the remaining columns so the retained values are deterministic.
    sort_key = struct(
        (-month_ordinal()).alias("earliness"),
        nan_to_null(col("total_amount")).alias("total"),
        struct(*FACT_SCHEMA.names, "row_number").alias("row"),
    )
    return (
        candidates.groupBy("trip_id")
        .agg(F.max(sort_key).alias("best"))
        .select("best.row.*")
    )
