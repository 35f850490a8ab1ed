"""Replay an input table through each streaming job over several runs and return the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans.queries import create_lake_with_fact
from tripmart.schemas import (
    DELIVERED_AT,
    DROPOFF,
    PERIOD_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
)
from tripmart.scratch import scratch_path
from tripmart.sources import inputs
from tripmart.sources.lake import Lake
from tripmart.streaming import dashboards, layers, spells
from tripmart.streaming.feed import replay
from tripmart.streaming.state import StreamState


def stream_raw_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw quality metrics and check results after all files have been processed.

    One row per source month. Metrics are written after every batch, so quality problems are
    visible before a month is complete.
    """
    metrics = Lake.scratch(spark).raw_quality
    _run_replay(layers.maintain_raw_quality, inputs.raw_trips(spark, data_dir), metrics)
    return metrics.read()


def stream_stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips written by the streaming job.

    One row per trip, matching batch staging regardless of how duplicates are spread across
    micro-batches.
    """
    staged = Lake.scratch(spark).staged
    _run_replay(layers.maintain_staged, inputs.raw_trips(spark, data_dir), staged)
    return staged.read().select(
        "trip_id",
        PICKUP,
        DROPOFF,
        *ROUTE_COLUMNS,
        "passenger_count",
        "rate_code_name",
        "payment_type_name",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "trip_duration_minutes",
        "revenue",
        *PERIOD_COLUMNS,
    )


def stream_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final delivery and its totals for each month of the fact table.

    One row per month. Deliveries may span batches and arrive out of order; versions never mix.
    """
    fact = create_lake_with_fact(spark, data_dir).fact_with_lineage
    _run_replay(
        layers.maintain_latest_facts, inputs.reissued_trips(spark, data_dir), fact
    )
    return (
        fact.read()
        .groupBy(*PERIOD_COLUMNS, DELIVERED_AT)
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("revenue").alias("revenue"),
        )
    )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, passenger and revenue totals per pickup zone and clock hour.

    One row per zone and hour with pickups, for a live demand map. Trips are deduplicated to their
    highest-ranked record.
    """
    demand = Lake.scratch(spark).hourly_demand
    _run_replay(
        dashboards.maintain_hourly_demand, inputs.raw_trips(spark, data_dir), demand
    )
    return demand.read().drop(*PERIOD_COLUMNS)


def stream_borough_sliding_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and total amounts over one-hour windows sliding every 15 minutes.

    One row per borough and window, for a live dashboard. Duplicates are not removed.
    """
    totals = Lake.scratch(spark).sliding_takings
    raw = inputs.raw_trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    _run_replay(dashboards.maintain_sliding_takings, raw, zones, totals)
    return totals.read().drop(*PERIOD_COLUMNS)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups with a maximum gap of ten minutes.

    One row per session (busy spell). Long sessions show where cabs can expect steady demand.
    """
    sessions = Lake.scratch(spark).busy_spells
    _run_replay(
        spells.maintain_busy_spells, inputs.raw_trips(spark, data_dir), sessions
    )
    return sessions.read().drop(*PERIOD_COLUMNS)


def _run_replay(job: Callable[..., StreamingQuery], df: DataFrame, *args) -> None:
    """Replay ``df`` through ``job(stream, *args, state)`` with a fresh state directory."""
    state = StreamState(scratch_path(df.sparkSession, "stream"))
    replay(df, lambda stream: job(stream, *args, state))
