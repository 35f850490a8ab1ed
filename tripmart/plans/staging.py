"""Jobs that write the staging layer."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tripmart.errors import TripmartError
from tripmart.functions.calendar import in_months, month_ordinal
from tripmart.months import Month
from tripmart.operators.frames import collect_months, filter_months
from tripmart.operators.joins import broadcast_if_small
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import PERIOD_COLUMNS, SOURCE_PERIOD_COLUMNS, STAGED_SCHEMA
from tripmart.scratch import materialize
from tripmart.sources.lake import Lake
from tripmart.staging.compact import stage_compact
from tripmart.staging.trips import deduplicate_trips, enrich, stage_for_writing
from tripmart.staging.validity import get_rejected_records, get_out_of_month_records


def stage_months(
    lake: Lake,
    raw: DataFrame,
    months: Sequence[Month] | None = None,
    rules: TripRules = TRIP_RULES,
    discard_corrections: bool = False,
) -> list[Month]:
    """Stage ``months`` (all by default) in one pass and return the months that have trips.

    A requested month that is already stored but no longer has trips is emptied. Other months are
    unchanged. Overwriting a reloaded, merged or refiled month requires ``discard_corrections``.
    """
    corrections = {} if discard_corrections else lake.corrections.jobs()
    if corrections:
        _require_no_corrections(
            corrections,
            collect_months(raw, SOURCE_PERIOD_COLUMNS) if months is None else months,
        )
    trips = stage_for_writing(filter_months(raw, months, SOURCE_PERIOD_COLUMNS), rules)
    existing_months = lake.staged.stored_among(months) if months else []
    written_months = lake.staged.replace_months(
        trips, including=existing_months, clustered=True
    )
    lake.corrections.forget(written_months + existing_months)
    return written_months


def rebuild_staged(
    lake: Lake,
    raw: DataFrame,
    rules: TripRules = TRIP_RULES,
    discard_corrections: bool = False,
) -> None:
    """Overwrite the entire staged table, dropping all existing month partitions."""
    corrections = lake.corrections.jobs()
    if not discard_corrections:
        _require_no_corrections(corrections, corrections)
    lake.staged.overwrite(stage_for_writing(raw, rules), clustered=True)
    lake.corrections.forget(corrections)


def stage_compact_months(
    lake: Lake, raw: DataFrame, rules: TripRules = TRIP_RULES
) -> list[Month]:
    """Write the months missing from the compact table and return those months."""
    is_already_staged = in_months(lake.compact.finished_months(), SOURCE_PERIOD_COLUMNS)
    return lake.compact.add_months(stage_compact(raw.filter(~is_already_staged), rules))


def quarantine_rejects(
    lake: Lake,
    raw: DataFrame,
    months: Sequence[Month] | None = None,
    rules: TripRules = TRIP_RULES,
) -> DataFrame:
    """Quarantine the records that staging rejects in ``months`` (all by default), with their reasons.

    A processed month that no longer has rejects is emptied. Reads back and returns the written rows.
    """
    input_rows = filter_months(raw, months, SOURCE_PERIOD_COLUMNS)
    reprocessed_rows = filter_months(
        input_rows, lake.rejected.months(), SOURCE_PERIOD_COLUMNS
    )
    rejected_rows = get_rejected_records(input_rows, rules)
    quarantine = replace(lake.rejected, schema=rejected_rows.schema)
    written_months = quarantine.replace_months(
        rejected_rows, including=collect_months(reprocessed_rows, SOURCE_PERIOD_COLUMNS)
    )
    return quarantine.read(written_months)


def reassign_misfiled_trips(
    lake: Lake, raw: DataFrame, years: Iterable[int], rules: TripRules = TRIP_RULES
) -> DataFrame:
    """Add otherwise valid trips from the wrong monthly file to their staged pickup month.

    Only pickups within ``years`` are reassigned. Already staged trips are left unchanged, so the
    job is idempotent. Returns each misfiled trip with its ``outcome``.
    """
    first_seen = F.min(month_ordinal(SOURCE_PERIOD_COLUMNS)).alias("first_seen")
    misfiled_trips = deduplicate_trips(
        get_out_of_month_records(raw, rules), also=[first_seen]
    )
    misfiled_trips = materialize(enrich(misfiled_trips, keep=["first_seen"]), "strays")
    months = collect_months(misfiled_trips)
    lake.staged.require_finished(months)

    # The staged table is the large side, so semi-join it to the misfiled IDs to avoid shuffling it.
    staged_ids = lake.staged.read(months).select("trip_id")
    matched_ids = staged_ids.join(
        broadcast_if_small(misfiled_trips.select("trip_id")), "trip_id", "left_semi"
    )
    matched_ids = matched_ids.withColumn("is_staged", lit(True))
    outcome = (
        when(col("is_staged"), "already_staged")
        .when(~col("year").isin(list(years)), "out_of_range")
        .otherwise("refiled")
    )
    classified_trips = materialize(
        misfiled_trips.join(matched_ids, "trip_id", "left").withColumn(
            "outcome", outcome
        ),
        "stray-outcomes",
    )
    reassigned_trips = classified_trips.filter(col("outcome") == "refiled").select(
        *STAGED_SCHEMA.names
    )
    lake.corrections.record(
        affected_months := collect_months(reassigned_trips), "refile"
    )
    lake.staged.extend(reassigned_trips, affected_months)
    months_late = (col("first_seen") - month_ordinal()).alias("months_late")
    return classified_trips.select(
        "trip_id", *PERIOD_COLUMNS, months_late, "total_amount", "outcome"
    )


def _require_no_corrections(
    corrections: dict[Month, str], months: Iterable[Month]
) -> None:
    conflicts = [
        f"{month} ({corrections[month]})"
        for month in sorted(months)
        if month in corrections
    ]
    if conflicts:
        raise TripmartError(
            f"staging would discard the corrections of {', '.join(conflicts)}"
        )
