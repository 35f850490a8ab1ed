"""Trip anomaly scoring based on deviation from peer groups."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.calendar import part_of_day
from tripmart.functions.keys import null_safe_hash
from tripmart.operators.joins import Lookup
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.schemas import PERIOD_COLUMNS, ROUTE_COLUMNS
from tripmart.scratch import materialize
from tripmart.star.zones import with_pickup_borough, with_zone


class AnomalyFeature(NamedTuple):
    """A trip feature that contributes to the anomaly score.

    ``peers`` lists the grouping columns of each peer group, from most to least specific.
    ``least_spread`` is a lower bound on the spread, so that small differences do not score as
    extreme in low-variance groups such as flat-fare trips.
    """

    name: str
    peers: list[tuple[str, ...]]
    least_spread: float

    @property
    def peer_columns(self) -> dict[str, tuple[str, ...]]:
        return {
            f"{self.name}_peers_{level}": columns
            for level, columns in enumerate(self.peers)
        }


ANOMALY_FEATURES = (
    AnomalyFeature(
        "speed",
        peers=[("length", "pickup_borough", "day_part", "pickup_weekend"), ("length",)],
        least_spread=0.15,
    ),
    AnomalyFeature(
        "fare",
        peers=[
            ("year", "ratecodeid", "length", "duration"),
            ("ratecodeid", "duration"),
        ],
        least_spread=0.1,
    ),
    AnomalyFeature("tip", peers=[("payment_type",)], least_spread=0.1),
    AnomalyFeature(
        "route",
        peers=[ROUTE_COLUMNS, ("pickup_borough", "dropoff_borough")],
        least_spread=0.15,
    ),
)

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

_OUTPUT_COLUMNS = ("trip_id", *PERIOD_COLUMNS, *ROUTE_COLUMNS)


def score_anomalies(
    trips: DataFrame,
    zones: DataFrame,
    min_peers: int = 20,
    review_threshold: float = 6.0,
) -> DataFrame:
    """Compute each trip's speed, fare, tip and route length deviations and a combined score.

    A deviation is a robust z-score relative to the median of the most specific peer group with at
    least ``min_peers`` trips, or 0 if there is no such group. ``anomaly_score`` is the Euclidean
    norm of the deviations, so several moderate deviations can also produce a high score.
    """
    scored = materialize(_build_features(trips, zones), "anomaly-features")
    peer_stats = Lookup(
        materialize(_compute_peer_stats(scored, min_peers), "anomaly-norms"),
        ["peer_group"],
        "peers",
    )
    for feature in ANOMALY_FEATURES:
        scored = _with_deviation(scored, peer_stats, feature)

    deviations = {
        feature.name: col(f"{feature.name}_deviation") for feature in ANOMALY_FEATURES
    }
    score = sqrt(sum(deviation * deviation for deviation in deviations.values()))
    max_deviation = greatest(*map(F.abs, deviations.values()))
    reasons = [
        when(F.abs(deviation) == max_deviation, name)
        for name, deviation in deviations.items()
    ]
    return scored.select(
        *_OUTPUT_COLUMNS,
        *deviations.values(),
        score.alias("anomaly_score"),
        when(max_deviation > 0, coalesce(*reasons)).alias("main_reason"),
        (score > review_threshold).alias("needs_review"),
    )


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build log-scaled feature values and hashed peer group keys for each trip."""

    def clip(value: Column) -> Column:
        return least(greatest(value, lit(-20.0)), lit(20.0))

    log_miles = clip(log("trip_distance"))
    log_minutes = log("trip_duration_minutes")
    feature_values = {
        "speed": log_miles - log_minutes,
        "fare": clip(log("fare_amount")),
        "tip": when(col("tip_rate").isNotNull(), clip(asinh("tip_rate"))),
        "route": log_miles,
    }
    bins = {
        # The outer bins (below 0.4 and above 20 miles) are open-ended so that every trip has peers.
        "length": least(greatest(floor(log_miles * 4), lit(-5)), lit(12)),
        "duration": floor(log_minutes * 4),
        "day_part": part_of_day(col("pickup_hour")),
    }
    enriched_trips = with_pickup_borough(trips, zones)
    enriched_trips = with_zone(
        enriched_trips, zones, "dolocationid", dropoff_borough="borough"
    )
    return enriched_trips.withColumns(bins).select(
        *_OUTPUT_COLUMNS,
        *[
            (rint(value * 100) / 100).alias(name)
            for name, value in feature_values.items()
        ],
        *[
            xxhash64(lit(column), null_safe_hash(group_columns)).alias(column)
            for feature in ANOMALY_FEATURES
            for column, group_columns in feature.peer_columns.items()
        ],
    )


def _compute_peer_stats(features_df: DataFrame, min_peers: int) -> DataFrame:
    """Compute the median (``centre``) and ``spread`` per peer group, for all features at once.

    Groups with fewer than ``min_peers`` trips are dropped.
    """
    observations = [
        struct(col(column).alias("peer_group"), col(feature.name).alias("observed"))
        for feature in ANOMALY_FEATURES
        for column in feature.peer_columns
    ]
    percentile_specs = {
        f"p{pct}": Percentile("observed", pct / 100) for pct in (10, 50, 90)
    }
    spread = (col("p90") - col("p10")) / _NORMAL_INTERDECILE_RANGE
    return (
        exact_percentiles(
            features_df.select(inline(array(*observations))),
            ["peer_group"],
            percentile_specs,
        )
        .filter(col("group_size") >= min_peers)
        .withColumnsRenamed({"group_size": "peers", "p50": "centre"})
        .select("peer_group", "peers", "centre", spread.alias("spread"))
    )


def _with_deviation(
    features_df: DataFrame, peer_stats: Lookup, feature: AnomalyFeature
) -> DataFrame:
    df, level_deviations = features_df, []
    for column in feature.peer_columns:
        centre = f"{column}_centre"
        spread = f"{column}_spread"
        df = peer_stats.join(df.withColumn("peer_group", col(column)), "left").drop(
            "peers"
        )
        df = df.withColumnsRenamed({"centre": centre, "spread": spread})
        scale = greatest(spread, lit(feature.least_spread))
        level_deviations.append((col(feature.name) - col(centre)) / scale)
    deviation = coalesce(*level_deviations, lit(0.0))
    return df.select(*features_df.columns, deviation.alias(f"{feature.name}_deviation"))
