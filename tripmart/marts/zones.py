"""Trip aggregations by pickup and dropoff location."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    hour,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripmart.functions.aggregates import trips_and_revenue
from tripmart.functions.calendar import part_of_day
from tripmart.functions.clock import hour_number, hour_start, bucket_index
from tripmart.operators.gaps import fill_gaps
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from tripmart.scratch import checkpoint
from tripmart.star.zones import with_pickup_borough, with_zone


def busiest_routes(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by trip count per pickup borough; ties go to lower zone IDs."""
    pickup = "pickup_location_id"
    dropoff = "dropoff_location_id"
    routes = fact.groupBy(pickup, dropoff).agg(count("*").alias("trips"))
    routes = with_zone(
        routes, zones, pickup, pickup_borough="borough", pickup_zone="zone_name"
    )
    rank_window = Window.partitionBy("pickup_borough").orderBy(
        desc("trips"), pickup, dropoff
    )
    top_routes = routes.withColumn("flow_rank", row_number().over(rank_window))
    top_routes = top_routes.filter(col("flow_rank") <= k)
    return with_zone(top_routes, zones, dropoff, dropoff_zone="zone_name").select(
        "pickup_borough",
        "flow_rank",
        pickup,
        dropoff,
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the borough origin-destination matrix, split by weekday and weekend."""
    group_columns = ["pickup_weekend", "pickup_borough", "dropoff_borough"]
    enriched_trips = with_pickup_borough(trips, zones)
    flows = (
        with_zone(enriched_trips, zones, "dolocationid", dropoff_borough="borough")
        .groupBy(*group_columns)
        .agg(*trips_and_revenue(), F.sum("tolls_amount").alias("tolls"))
    )
    borough_pair = sort_array(array("pickup_borough", "dropoff_borough"))
    pair_total = F.sum("trips").over(Window.partitionBy("pickup_weekend", borough_pair))
    origin_total = F.sum("trips").over(
        Window.partitionBy("pickup_weekend", "pickup_borough")
    )
    is_same_borough = col("pickup_borough").eqNullSafe(col("dropoff_borough"))
    return flows.select(
        *group_columns,
        "trips",
        when(is_same_borough, pair_total)
        .otherwise(pair_total - col("trips"))
        .alias("reverse_trips"),
        (col("trips") / origin_total).alias("origin_share"),
        "revenue",
        "tolls",
    )


def net_flows(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running total by zone and hour of day."""

    def build_event(zone_column: str, timestamp_column: str, pickups: int) -> Column:
        return struct(
            col(zone_column).alias("location_id"),
            hour(timestamp_column).alias("hour"),
            lit(pickups).alias("pickups"),
        )

    events = array(
        build_event("pulocationid", PICKUP, 1), build_event("dolocationid", DROPOFF, 0)
    )
    hourly = (
        trips.select(inline(events))
        .groupBy("location_id", "hour")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(1 - col("pickups")).alias("dropoffs"),
        )
    )
    running_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        fill_gaps(hourly, ["location_id"], "hour", sequence(lit(0), lit(23)))
        .fillna(0)
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )


def demand_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank every zone in ``zones`` by yearly pickups and compute the cumulative trip share.

    Trips from unknown zones are excluded from the output but count toward the share's denominator.
    """
    demand = checkpoint(
        trips.groupBy("year", col("pulocationid").alias("locationid")).agg(
            count("*").alias("trips"),
            count_distinct(col(PICKUP).cast("date")).alias("active_days"),
            F.sum("revenue").alias("revenue"),
        )
    )
    yearly = demand.groupBy("year").agg(F.sum("trips").alias("year_trips"))
    all_years = yearly.agg(collect_list(struct("year", "year_trips"))).scalar()
    rank_window = Window.partitionBy("year").orderBy(desc("trips"), "locationid")
    return (
        zones.withColumn("years", all_years)
        .select("locationid", "borough", "zone_name", inline("years"))
        .join(demand, ["year", "locationid"], "left")
        .fillna(0, ["trips", "active_days"])
        .withColumn("demand_rank", row_number().over(rank_window))
        .withColumn(
            "cumulative_share", F.sum("trips").over(rank_window) / col("year_trips")
        )
        .drop("year_trips")
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute exact p50 and p95 duration and p50 speed by route and part of day."""
    group_columns = [*ROUTE_COLUMNS, "part_of_day"]
    percentile_specs = {
        "minutes_p50": Percentile("trip_duration_minutes", 0.5),
        "minutes_p95": Percentile("trip_duration_minutes", 0.95),
        "speed_p50": Percentile("avg_speed_mph", 0.5),
    }
    enriched_trips = trips.withColumn("part_of_day", part_of_day(col("pickup_hour")))
    return exact_percentiles(enriched_trips, group_columns, percentile_specs).select(
        *group_columns,
        col("group_size").alias("trips"),
        *percentile_specs,
        (col("minutes_p95") / col("minutes_p50")).alias("delay_ratio"),
    )


def find_demand_spikes(
    trips: DataFrame, lookback_weeks: int = 4, min_score: float = 3.0
) -> DataFrame:
    """Return hours in which a zone's pickups far exceeded its baseline.

    The baseline is the mean for the same hour of the week over the previous ``lookback_weeks``.
    Days with no pickups in any zone are treated as missing data and excluded from the baseline
    rather than counted as zero demand.
    """
    hourly = checkpoint(
        trips.groupBy("pulocationid", hour_number(col(PICKUP)).alias("hour"))
        .agg(count("*").alias("trips"))
        .withColumn("day", bucket_index(col("hour"), 24))
    )

    def lookback_window(*partition_columns: str | Column) -> WindowSpec:
        return (
            Window.partitionBy(*partition_columns)
            .orderBy("day")
            .rangeBetween(-7 * lookback_weeks, -7)
        )

    baseline_days = count("*").over(lookback_window(col("day") % 7)).cast("int")
    baseline_day_counts = (
        hourly.select("day").distinct().withColumn("baseline_days", baseline_days)
    )
    same_hour_window = lookback_window("pulocationid", col("hour") % (7 * 24))
    baseline = try_divide(coalesce("earlier_trips", lit(0)), "baseline_days")
    return (
        hourly.withColumn("earlier_trips", F.sum("trips").over(same_hour_window))
        .join(broadcast(baseline_day_counts), "day")
        .select(
            "pulocationid",
            hour_start(col("hour")).alias("hour_start"),
            "trips",
            "baseline_days",
            baseline.alias("baseline"),
            ((col("trips") - baseline) / sqrt(baseline + 1)).alias("score"),
        )
        .filter(col("score") >= min_score)
    )
