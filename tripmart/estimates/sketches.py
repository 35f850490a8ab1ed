"""Distinct counts, quantiles and frequent routes, each using one pass and a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tripmart.functions.calendar import period_label
from tripmart.functions.keys import null_safe_hash
from tripmart.schemas import (
    NATURAL_KEY,
    PERIOD_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_PERIOD_COLUMNS,
)
from tripmart.star.zones import with_pickup_borough

QUANTILE_MEASURES = (
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
)
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(raw_df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct trip and route counts per source month, per source year and overall.

    Monthly HyperLogLog sketches are merged to get the yearly and overall counts. The default sketch
    size has a standard error of 0.8%.
    """
    keys = {"distinct_trips": NATURAL_KEY, "distinct_routes": ROUTE_COLUMNS}
    hashed_df = raw_df.select(
        *SOURCE_PERIOD_COLUMNS,
        *[null_safe_hash(columns).alias(name) for name, columns in keys.items()],
    )
    monthly_sketches_df = hashed_df.groupBy(*SOURCE_PERIOD_COLUMNS).agg(
        count("*").alias("raw_rows"),
        *[hll_sketch_agg(name, log2_registers).alias(name) for name in keys],
    )
    year = col("source_year").cast("string")
    periods = array(period_label(SOURCE_PERIOD_COLUMNS), year, lit("all"))
    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys],
        )
    )


def monthly_quantiles(
    trips_df: DataFrame,
    zones_df: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each measure per month and pickup borough.

    Each estimate's rank is within ``rank_error`` times the group size of the exact rank.
    """
    group_columns = [*PERIOD_COLUMNS, "pickup_borough"]
    probabilities = list(_QUANTILES.values())
    accuracy = int(1 / rank_error)
    quantile_aggs = [
        percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(name)
        for name in measures
    ]
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        with_pickup_borough(trips_df, zones_df)
        .groupBy(*group_columns)
        .agg(count("*").alias("trips"), *quantile_aggs)
        .unpivot([*group_columns, "trips"], list(measures), "measure", "estimates")
        .select(*group_columns, "measure", "trips", *estimates)
    )


def frequent_routes(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of a source year's rows.

    Counts are exact: route cardinality is so low relative to the row count that each task's partial
    aggregate is no larger than a sketch of this accuracy would be.
    """
    route_counts_df = (
        raw_df.dropna(subset=list(ROUTE_COLUMNS))
        .groupBy("source_year", *ROUTE_COLUMNS)
        .count()
    )
    yearly_totals_df = route_counts_df.groupBy("source_year").agg(
        F.sum("count").alias("year_rows")
    )
    return (
        route_counts_df.join(broadcast(yearly_totals_df), "source_year")
        .filter(col("count") / col("year_rows") >= min_share)
        .withColumnRenamed("count", "estimated_rows")
    )
