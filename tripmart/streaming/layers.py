"""Streaming jobs that maintain the core layers: raw quality results, staged trips and facts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.calendar import in_months
from tripmart.functions.predicates import all_of
from tripmart.months import Month
from tripmart.operators.frames import create_empty_df
from tripmart.quality.raw_gate import (
    NULL_COUNT_COLUMNS,
    content_findings,
    compute_monthly_metrics,
    check_min_rows,
)
from tripmart.rules import RAW_LIMITS, TRIP_RULES, RawLimits, TripRules
from tripmart.schemas import DELIVERED_AT, PERIOD_COLUMNS, PICKUP
from tripmart.sources.tables import DailyTable, MonthlyTable, Table
from tripmart.staging.deliveries import get_latest_deliveries
from tripmart.staging.trips import (
    DEDUP_ORDER,
    deduplicate_trips,
    enrich,
    stage,
    stage_for_writing,
)
from tripmart.staging.validity import get_valid_records
from tripmart.star.facts import fact_rows
from tripmart.streaming.journal import BATCH_COLUMN, JournalChange
from tripmart.streaming.state import StreamState


def maintain_raw_quality(
    raw: DataFrame, target: Table, state: StreamState, limits: RawLimits = RAW_LIMITS
) -> StreamingQuery:
    """Maintain running quality metrics and check results per source month in ``target``."""
    null_counts = [col(name) for name in NULL_COUNT_COLUMNS.values()]
    metrics = compute_monthly_metrics(raw).select(
        col("year").alias("source_year"),
        col("month").alias("source_month"),
        "row_count",
        "null_time_rows",
        "negative_rows",
        sum(null_counts).alias("null_cells"),
        greatest(*null_counts).alias("worst_column_nulls"),
        check_min_rows(limits)["passed"].alias("enough_rows"),
        all_of(finding["passed"] for finding in content_findings(limits)).alias(
            "content_passed"
        ),
    )
    # An incomplete table means a batch was interrupted. Its retry will rewrite the table.
    if not target.is_finished():
        target.overwrite(create_empty_df(raw.sparkSession, metrics.schema))
    return state.start(
        metrics, lambda batch_df, _: target.overwrite(batch_df), "complete"
    )


def maintain_staged(
    raw: DataFrame,
    staged: DailyTable,
    state: StreamState,
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Incrementally update ``staged`` to match batch staging of all rows received so far.

    New trips are appended. A day is rewritten only when a duplicate supersedes a stored record.
    """

    def process_batch(change: JournalChange) -> None:
        committed_months = (
            set() if change.is_repeat else change.months & set(staged.finished_months())
        )
        new_months = change.months.difference(staged.months())
        stale_days = {
            day
            for day in change.days
            if Month.of(day) not in committed_months | new_months
        }
        if new_months:
            trips = stage_for_writing(change.journal.log.read(new_months), rules)
            staged.replace_months(trips, clustered=True)
        if committed_months:
            new_trips, updated_days = _detect_batch_changes(
                change.rows(committed_months), change.batch
            )
            stale_days.update(updated_days)
            if append_months := committed_months - staged.months_to_split(updated_days):
                should_append = in_months(append_months) & ~col(PICKUP).cast(
                    "date"
                ).isin(updated_days)
                staged.extend(new_trips.filter(should_append), append_months)
        staged.replace_days(
            stale_days, lambda days: stage(change.journal.read_days(days), rules)
        )

    return state.start_journaled(
        get_valid_records(raw, rules), process_batch, shared=staged
    )


def maintain_latest_facts(
    reissued: DataFrame,
    fact: MonthlyTable,
    state: StreamState,
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Keep each month of ``fact`` in sync with its latest delivery that contains a valid row.

    Deliveries may span batches and arrive out of order. Fact rows keep ``delivered_at`` as lineage.
    Older deliveries are skipped, and new trips from the current delivery are appended. A newer
    delivery, or a duplicate that supersedes a stored trip, overwrites the whole month, because
    catalogs require each partition to be a single directory.
    """
    lineage = [DELIVERED_AT]

    def process_batch(change: JournalChange) -> None:
        batch_df = change.rows().filter(col(BATCH_COLUMN) == change.batch)
        overwrite_months = set()
        same_delivery_months = set()
        for *period, incoming_ts in (
            batch_df.groupBy(*PERIOD_COLUMNS).agg(F.max(DELIVERED_AT)).collect()
        ):
            month = Month(*period)
            (stored_ts,) = fact.read([month]).select(DELIVERED_AT).first() or [None]
            if change.is_repeat or stored_ts is None or incoming_ts > stored_ts:
                overwrite_months.add(month)
            elif incoming_ts == stored_ts:
                same_delivery_months.add(month)
        if same_delivery_months:
            records = get_latest_deliveries(change.rows(same_delivery_months))
            new_trips, updated_days = _detect_batch_changes(
                records, change.batch, lineage
            )
            overwrite_months.update(map(Month.of, updated_days))
            append_months = same_delivery_months - overwrite_months
            fact.extend(
                fact_rows(new_trips.filter(in_months(append_months)), lineage),
                append_months,
            )
        if overwrite_months:
            records = get_latest_deliveries(change.journal.log.read(overwrite_months))
            trips = stage_for_writing(records, rules, per=lineage)
            fact.replace_months(fact_rows(trips, keep=lineage), clustered=True)

    return state.start_journaled(
        get_valid_records(reissued, rules, keep=lineage), process_batch
    )


def _detect_batch_changes(
    records: DataFrame, batch: int, per: Sequence[str] = ()
) -> tuple[DataFrame, list[date]]:
    """Return the staged trips first seen in ``batch`` and the days where it supersedes a record.

    Duplicates are compared within the journal rather than against stored rows, whose downcast
    amounts may tie even when the source values differ.
    """
    sort_key = struct(*DEDUP_ORDER)
    previous_best = F.max(when(col(BATCH_COLUMN) < batch, sort_key)).alias("earlier")
    trips = deduplicate_trips(records, per, also=[previous_best])
    updated_days = (
        trips.filter(col("earlier") != sort_key)
        .select(col(PICKUP).cast("date"))
        .distinct()
    )
    return enrich(trips.filter(isnull("earlier")), keep=per), [
        day for (day,) in updated_days.collect()
    ]
