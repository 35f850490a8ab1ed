"""Trip volume aggregations over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    date_add,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tripmart.functions.aggregates import sum_where, trips_and_revenue
from tripmart.functions.calendar import days_of_year, month_ordinal, period_label
from tripmart.functions.keys import time_key
from tripmart.operators.gaps import fill_gaps
from tripmart.operators.joins import join_null_safe
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.schemas import PERIOD_COLUMNS, PICKUP
from tripmart.star.dimensions import dim_time
from tripmart.star.zones import with_pickup_borough


def trip_volume(fact: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by month and part of day."""
    time_dim = broadcast(dim_time(fact.sparkSession))
    enriched_fact = fact.join(
        time_dim, col("pickup_time_id") == col("time_key"), "left"
    )
    return enriched_fact.groupBy(*PERIOD_COLUMNS, "part_of_day").agg(
        *trips_and_revenue()
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue with 7-day and year-to-date metrics.

    Missing days are zero-filled within each year that has trips.
    """
    daily = trips.groupBy("year", col(PICKUP).cast("date").alias("full_date")).agg(
        *trips_and_revenue()
    )
    daily_filled = fill_gaps(daily, ["year"], "full_date", days_of_year(col("year")))

    # Copy each year's last week into the next year's window partition so that the 7-day lookback
    # works across the year boundary.
    partition_year = explode(sequence("year", year(date_add("full_date", 7))))
    date_window = Window.partitionBy("seen_from").orderBy(unix_date("full_date"))
    in_partition_year = col("year") == col("seen_from")
    trends = {
        "mean_trips_7d": avg("trips").over(date_window.rangeBetween(-6, 0)),
        "trips_week_before": F.max("trips").over(date_window.rangeBetween(-7, -7)),
        "trips_ytd": sum_where(in_partition_year, "trips").over(date_window),
        "revenue_ytd": sum_where(in_partition_year, "revenue").over(date_window),
    }
    return (
        daily_filled.withColumns(
            {name: zeroifnull(name) for name in ("trips", "revenue")}
        )
        .withColumn("seen_from", partition_year)
        .withColumns(trends)
        .filter(in_partition_year)
        .select("full_date", "trips", "revenue", *trends)
    )


def hour_of_week_demand(trips: DataFrame) -> DataFrame:
    """Aggregate demand, revenue and speed for each of the 168 hours of the week."""
    hour_of_week = time_key(col("pickup_hour"), col("pickup_dayofweek"))
    keyed_trips = trips.withColumn("time_key", hour_of_week)
    totals = keyed_trips.groupBy("time_key").agg(
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("revenue").alias("revenue"),
        avg("trip_duration_minutes").alias("mean_minutes"),
    )
    speeds = exact_percentiles(
        keyed_trips,
        ["time_key"],
        {"median_speed_mph": Percentile("avg_speed_mph", 0.5)},
    )
    # A regular equi-join would add a not-null filter to one side and prevent scan reuse.
    metrics = join_null_safe(totals, speeds.drop("group_size"), ["time_key"], "left")
    time_slots = join_null_safe(
        dim_time(trips.sparkSession), metrics, ["time_key"], "left"
    )
    return time_slots.fillna(0, ["trips", "passengers"])


def borough_growth(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly trips, share, and month-over-month and year-over-year ratios by borough."""
    borough_window = Window.partitionBy("pickup_borough").orderBy(month_ordinal())

    def growth_ratio(lag_months: int) -> Column:
        prior_trips = F.max("trips").over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )
        return col("trips") / prior_trips

    return (
        with_pickup_borough(trips, zones)
        .groupBy(*PERIOD_COLUMNS, "pickup_borough")
        .agg(count("*").alias("trips"))
        .withColumns(
            {
                "month_share": col("trips")
                / F.sum("trips").over(Window.partitionBy(*PERIOD_COLUMNS)),
                "ratio_to_last_month": growth_ratio(1),
                "ratio_to_last_year": growth_ratio(12),
            }
        )
    )


def subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, distinct routes and revenue by time grain, borough and payment type.

    Distinct route counts are not additive across months or payment types, but route sets can be
    merged. The dropoff zones of each pickup zone are stored as a bitmap of 64-bit words, merged
    with bitwise OR. The resulting bit counts are additive, so the sixteen grouping sets run on
    small pre-aggregates instead of sixteen copies of the trips.
    """
    dropoff = col("dolocationid")
    dropoff_bit = call_function("shiftleft", lit(1).cast("long"), dropoff % 64)
    sums = [F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")]
    periods = array(
        period_label(),
        format_string("%04d-Q%d", "year", ceil(col("month") / 3)),
        format_string("%04d", "year"),
        lit("all"),
    )
    monthly = trips.groupBy(
        *PERIOD_COLUMNS,
        "payment_type_name",
        "pulocationid",
        floor(dropoff / 64).alias("word")
    ).agg(*trips_and_revenue(), bit_or(dropoff_bit).alias("reached"))
    zone_totals = (
        _with_subtotal(monthly, "payment_type_name", "by_payment")
        .withColumn("period", explode(periods))
        .groupBy("period", "by_payment", "payment_type_name", "pulocationid", "word")
        .agg(*sums, bit_count(bit_or("reached")).alias("routes"))
    )
    group_columns = [
        "period",
        "by_borough",
        "by_payment",
        "pickup_borough",
        "payment_type_name",
    ]
    return (
        _with_subtotal(
            with_pickup_borough(zone_totals, zones), "pickup_borough", "by_borough"
        )
        .groupBy(*group_columns)
        .agg(*sums, F.sum("routes").alias("routes"))
        .select(*group_columns, "trips", "routes", "revenue")
    )


def _with_subtotal(df: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Add a subtotal copy of each row, with ``column`` null and ``flag_column`` false."""
    exploded = df.withColumn(flag_column, explode(lit([True, False])))
    return exploded.withColumn(column, when(col(flag_column), col(column)))
