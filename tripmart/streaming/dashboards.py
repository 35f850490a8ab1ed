"""Streaming jobs that maintain live metrics per zone and borough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.clock import hour_number, hour_start
from tripmart.operators.ranges import balanced_partition_count
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import HOURLY_DEMAND_SCHEMA, PICKUP
from tripmart.sources.tables import DailyTable
from tripmart.staging.trips import deduplicate_trips, enrich
from tripmart.staging.validity import get_valid_records
from tripmart.star.zones import with_pickup_borough
from tripmart.streaming.journal import JournalChange, Journal
from tripmart.streaming.state import StreamState


def maintain_hourly_demand(
    raw: DataFrame,
    target: DailyTable,
    state: StreamState,
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Maintain trip, passenger and revenue totals per pickup zone and clock hour in ``target``.

    A higher-ranked duplicate supersedes the earlier record, which a running sum cannot retract,
    so affected hours are recomputed from deduplicated records. Range partitioning by pickup time
    limits the trips and hours each task holds. If a pickup time is too skewed for that, duplicates
    are combined by partial aggregation before the shuffle instead.
    """
    metrics = Journal(
        raw.sparkSession, f"{state.folder}/hours", HOURLY_DEMAND_SCHEMA, "window_start"
    )
    key = ["window_start", "pulocationid"]

    def recompute_hours(change: JournalChange) -> None:
        records = change.rows()
        if num_partitions := balanced_partition_count(records, PICKUP):
            records = records.repartitionByRange(num_partitions, PICKUP)
        hourly_totals = (
            enrich(deduplicate_trips(records))
            .withColumn("window_start", hour_start(hour_number(col(PICKUP))))
            .groupBy(*key)
            .agg(
                count("*").alias("trips"),
                F.sum("passenger_count").alias("passengers"),
                F.sum("revenue").alias("revenue"),
            )
        )
        metrics.record(hourly_totals, change.batch)
        target.replace_days(change.days, lambda days: metrics.newest(days, key))

    return state.start_journaled(get_valid_records(raw, rules), recompute_hours)


def maintain_sliding_takings(
    raw: DataFrame,
    zones: DataFrame,
    target: DailyTable,
    state: StreamState,
    length: str = "60 minutes",
    step: str = "15 minutes",
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Maintain valid record counts and total amounts per borough and sliding window in ``target``.

    Duplicates are counted. Each batch emits only changed windows, which are upserted by key.
    """
    changed_windows = (
        with_pickup_borough(get_valid_records(raw, rules), zones)
        .groupBy(window(PICKUP, length, step), "pickup_borough")
        .agg(count("*").alias("reports"), F.sum("total_amount").alias("takings"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )

    def upsert_windows(change: JournalChange) -> None:
        key = ["window_start", "pickup_borough"]
        target.replace_days(change.days, lambda days: change.journal.newest(days, key))

    return state.start_journaled(
        changed_windows, upsert_windows, "window_start", mode="update"
    )
