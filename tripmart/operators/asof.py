"""A skew-tolerant forward as-of join with unbounded lookahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    some,
    struct,
    when,
)

from tripmart.functions.clock import hour_number
from tripmart.operators.joins import join_null_safe, union_all

# An (hour, key) bucket is hot if its combined probe and event count exceeds this.
_HOT_KEY_THRESHOLD = 1 << 12

# Probes with the same key and timestamp are salted across at most this many tasks.
_NUM_SALTS = 1 << 12


def join_asof_forward(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    payload: str,
    payload_expr: Column | None = None,
) -> DataFrame:
    """Join each probe to the first event with the same ``key`` at or after its ``time``.

    Both sides must have non-null ``key`` and ``time`` columns. Returns ``probes`` with a ``next``
    struct of the event's ``time`` and ``payload``, or null if there is no match. Timestamp ties
    are broken by the smallest payload.

    If the payload is larger than its source columns, pass ``payload_expr`` to compute it after the
    shuffle. Columns present on both sides must then have matching types.

    Probes and events are co-partitioned in one shuffle, and each (hour, key) bucket is searched
    independently. Unmatched probes fall back to the first event of a later hour, found with a
    window over one row per hour. Hot buckets are first deduplicated by timestamp, which bounds task
    size regardless of skew. Each of their timestamps is matched once per salt among its probes, so
    the probes stay distributed across tasks.
    """
    if payload_expr is None:
        events, payload_expr = events.select(
            key, time, col(payload).alias("_given")
        ), col("_given")
    bucket_keys = ["_hour", key]
    probes, events = (
        side.withColumns({"_hour": hour_number(col(time)), "_is_event": lit(is_event)})
        for side, is_event in [(probes, False), (events, True)]
    )
    bucket_sizes = (
        union_all([probes, events]).groupBy(bucket_keys).agg(count("*").alias("_rows"))
    )
    hot_buckets = broadcast(bucket_sizes.filter(col("_rows") > _HOT_KEY_THRESHOLD))
    # Spark would push a semi or anti join down into the inputs, recomputing them for each split.
    regular_probes, regular_events, hot_probes, hot_events = (
        join_null_safe(side, hot_buckets, bucket_keys, "left")
        .filter(condition)
        .drop("_rows")
        for condition in (isnull("_rows"), isnotnull("_rows"))
        for side in (probes, events)
    )

    hot_probes = hot_probes.withColumn(
        "_salt", pmod(F.hash(*probes.columns), _NUM_SALTS)
    )
    deduped_probes = hot_probes.select(
        time, *bucket_keys, "_salt", "_is_event"
    ).distinct()
    deduped_events = (
        hot_events.groupBy(time, key)
        .agg(min_by(struct(*events.columns), payload_expr).alias("_winner"))
        .select("_winner.*")
    )

    def build_timeline(*sides: DataFrame) -> DataFrame:
        value = col("_value")
        return (
            union_all(sides)
            .repartition(*bucket_keys)
            .withColumn("_value", when(col("_is_event"), payload_expr))
            .withColumn(
                "_event", when(value.isNotNull(), struct(time, value.alias(payload)))
            )
        )

    regular_df, hot_df = build_timeline(regular_probes, regular_events), build_timeline(
        deduped_probes, deduped_events
    )
    fallbacks = _find_fallback_events([regular_df, hot_df], key)
    regular_df, hot_df = (
        _match_next_events(df, fallbacks, key, time) for df in (regular_df, hot_df)
    )
    join_keys = [time, key, "_salt"]
    hot_df = hot_probes.join(hot_df.select(*join_keys, "next"), join_keys, "left")
    columns = [time, key, *probes.drop(time, *bucket_keys, "_is_event").columns, "next"]
    return regular_df.select(columns).union(hot_df.select(columns))


def _find_fallback_events(timelines: list[DataFrame], key: str) -> DataFrame:
    """For each (hour, key) with probes, return the first event of any later hour as ``_later``."""
    aggregates = F.min("_event").alias("_first"), some(~col("_is_event")).alias(
        "_probed"
    )
    later_hours = (
        Window.partitionBy(key)
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(
            timeline.groupBy("_hour", key).agg(*aggregates) for timeline in timelines
        )
        .withColumn("_later", F.min("_first").over(later_hours))
        .filter("_probed")
        .select("_hour", key, "_later")
    )


def _match_next_events(
    timeline: DataFrame, fallbacks: DataFrame, key: str, time: str
) -> DataFrame:
    """Return the probes in ``timeline``, each with its ``next`` event."""
    rest_of_hour = (
        Window.partitionBy("_hour", key)
        .orderBy(desc(time), desc("_is_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("next", F.min("_event").over(rest_of_hour))
        .filter(~col("_is_event"))
        .join(fallbacks, ["_hour", key], "left")
        .withColumn("next", coalesce("next", "_later"))
    )
