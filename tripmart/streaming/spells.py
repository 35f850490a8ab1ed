"""Streaming job that sessionizes each zone's pickups into busy spells.

Spark's session windows would hold a zone's whole history in one task's state, as there is no
watermark to evict it. Instead, each batch re-aggregates its affected hours into time slots the size
of the maximum gap. Slots are merged into daily spells, and only spells near midnight are merged
across days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.calendar import period_columns
from tripmart.functions.clock import (
    SECOND,
    from_micros,
    hour_number,
    hour_start,
    micros,
    bucket_index,
)
from tripmart.months import Month
from tripmart.operators.spans import merge_spans
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    PICKUP,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripmart.sources.tables import DailyTable
from tripmart.staging.trips import DEDUP_KEY
from tripmart.staging.validity import get_valid_records
from tripmart.streaming.journal import JournalChange, Journal
from tripmart.streaming.state import StreamState

_SPAN_SCHEMA = build_schema(pulocationid=INT, first=LONG, last=LONG, events=LONG)
_SLOT_SCHEMA = build_schema(_SPAN_SCHEMA, hour_start=TIMESTAMP_NTZ, slot=LONG)
_SLOT_KEY = ("pulocationid", "hour_start", "slot")
_DAILY_SPELL_SCHEMA = build_schema(
    _SPAN_SCHEMA, date=DATE, at_edge=BOOLEAN, year=INT, month=INT
)


def maintain_busy_spells(
    raw: DataFrame,
    target: DailyTable,
    state: StreamState,
    max_gap_seconds: int = 600,
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Maintain one row per spell in ``target``, stored under the spell's start date.

    A spell continues while each trip starts at most ``max_gap_seconds`` after the previous one.
    Trips are deduplicated, and a late-arriving trip may merge two spells.
    """
    max_gap_micros = max_gap_seconds * SECOND
    slot_journal = Journal(
        raw.sparkSession, f"{state.folder}/slots", _SLOT_SCHEMA, "hour_start"
    )
    daily_spells = DailyTable(
        raw.sparkSession, f"{state.folder}/pieces", _DAILY_SPELL_SCHEMA, time="date"
    )

    def rebuild_daily_spells(days: list[date]) -> DataFrame:
        return _build_daily_spells(slot_journal.newest(days, _SLOT_KEY), max_gap_micros)

    def apply_change(change: JournalChange) -> None:
        slot_journal.record(
            _aggregate_slots(change.rows(), max_gap_micros), change.batch
        )
        daily_spells.replace_days(change.days, rebuild_daily_spells)
        boundary_spans = merge_spans(
            daily_spells.read().filter("at_edge"), ["pulocationid"], max_gap_micros
        )

        def build_output_spells(days: list[date]) -> DataFrame:
            interior_spans = daily_spells.read(map(Month.of, days)).filter(
                ~col("at_edge")
            )
            spans = interior_spans.select(*boundary_spans.columns).union(boundary_spans)
            spells = spans.filter(_micros_to_date(col("first")).isin(days)).select(
                "pulocationid",
                from_micros(col("first")).alias("first_pickup"),
                from_micros(col("last")).alias("last_pickup"),
                col("events").alias("trips"),
            )
            return spells.withColumns(period_columns("first_pickup"))

        lookahead = timedelta(days=1, seconds=max_gap_seconds)
        target.replace_days(
            _find_affected_start_dates(boundary_spans, change.days, lookahead),
            build_output_spells,
        )

    return state.start_journaled(
        get_valid_records(raw, rules).select(*DEDUP_KEY), apply_change
    )


def _aggregate_slots(records: DataFrame, max_gap_micros: int) -> DataFrame:
    """Deduplicate pickups and aggregate them into one span per zone, hour and time slot.

    Slots are the size of the maximum gap, so pickups in a slot always belong to the same spell.
    """
    pickup_micros = micros(col(PICKUP))
    hour = hour_start(hour_number(col(PICKUP)))
    return (
        records.select(*DEDUP_KEY)
        .distinct()
        .withColumns(
            {"hour_start": hour, "slot": bucket_index(pickup_micros, max_gap_micros)}
        )
        .groupBy(*_SLOT_KEY)
        .agg(
            F.min(pickup_micros).alias("first"),
            F.max(pickup_micros).alias("last"),
            count("*").alias("events"),
        )
    )


def _build_daily_spells(slots: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge slots into spells per zone and day; ``at_edge`` flags those that may cross midnight."""
    slots_with_date = slots.withColumn("date", _micros_to_date(col("first")))
    at_edge = _micros_to_date(col("first") - max_gap_micros) != _micros_to_date(
        col("last") + max_gap_micros
    )
    spans = merge_spans(slots_with_date, ["pulocationid", "date"], max_gap_micros)
    return spans.withColumns({"at_edge": at_edge, **period_columns("date")})


def _find_affected_start_dates(
    spells: DataFrame, changed_days: set[date], lookahead: timedelta
) -> set[date]:
    """Return the current and previous start dates of spells affected by new pickups.

    Includes ``changed_days``, the start date of any spell overlapping a changed day, and the days
    within ``lookahead`` after that day whose first spell may have been merged into it.
    """
    start_date = _micros_to_date(col("first"))
    end_date = _micros_to_date(col("last"))
    affected_days = set(changed_days)
    for start, end in (
        spells.filter(start_date < end_date)
        .select(start_date, end_date)
        .distinct()
        .collect()
    ):
        for day in (day for day in changed_days if start <= day <= end):
            following_days = (
                day + timedelta(days=n + 1) for n in range(lookahead.days)
            )
            affected_days.update(
                [
                    start,
                    *[later_day for later_day in following_days if later_day <= end],
                ]
            )
    return affected_days


def _micros_to_date(epoch_micros: Column) -> Column:
    return from_micros(epoch_micros).cast("date")
