"""Fare, payment and tip aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions.aggregates import trips_and_revenue
from tripmart.functions.keys import trip_key
from tripmart.functions.labels import CARD_PAYMENT, PAYMENT_LABELS
from tripmart.operators.gaps import fill_gaps
from tripmart.operators.joins import join_lookup, join_null_safe
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.schemas import PERIOD_COLUMNS, ROUTE_COLUMNS
from tripmart.scratch import materialize
from tripmart.star.dimensions import dim_payment
from tripmart.star.zones import with_pickup_borough, with_zone


def fare_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, mean fare and tip-to-fare ratio by payment type and borough."""
    payments = dim_payment(fact.sparkSession).select("payment_type_id", "payment_type")
    tip_share = try_divide(zeroifnull(F.sum("tip_amount")), F.sum("fare_amount"))
    return (
        with_zone(fact, zones, "pickup_location_id", pickup_borough="borough")
        .join(broadcast(payments), "payment_type_id", "left")
        .groupBy("payment_type", "pickup_borough")
        .agg(
            *trips_and_revenue(),
            avg("fare_amount").alias("mean_fare"),
            tip_share.alias("tip_share"),
        )
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute monthly trip count, revenue and trip share for every known payment code.

    Trips with a null or unknown code are excluded from the output but count toward the share's
    denominator.
    """
    known_codes = list(PAYMENT_LABELS)
    unknown_code = -1
    code = when(col("payment_type").isin(known_codes), col("payment_type")).otherwise(
        unknown_code
    )
    totals = trips.groupBy(*PERIOD_COLUMNS, code.alias("code")).agg(
        *trips_and_revenue()
    )
    return (
        fill_gaps(totals, PERIOD_COLUMNS, "code", lit([*known_codes, unknown_code]))
        .fillna({"trips": 0})
        .withColumn(
            "trip_share",
            col("trips") / F.sum("trips").over(Window.partitionBy(*PERIOD_COLUMNS)),
        )
        .join(
            broadcast(dim_payment(trips.sparkSession)),
            col("code") == col("payment_key"),
        )
        .select(
            *PERIOD_COLUMNS,
            "payment_key",
            "payment_type",
            "is_cash",
            "trips",
            "revenue",
            "trip_share",
        )
    )


def filter_card_payments(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a non-null tip. Tips are only recorded for card payments."""
    return trips.filter(
        (col("payment_type") == CARD_PAYMENT) & col("tip_amount").isNotNull()
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize card tips by vendor and pickup borough, with exact tip rate percentiles."""
    group_columns = ["vendorid", "pickup_borough"]
    card_trips = with_pickup_borough(filter_card_payments(trips), zones)
    totals = card_trips.groupBy(*group_columns).agg(
        count("*").alias("trips"),
        avg((col("tip_amount") > 0).cast("int")).alias("tipped_share"),
        avg("tip_rate").alias("mean_tip_rate"),
    )
    percentile_specs = {
        f"p{pct}": Percentile("tip_rate", pct / 100) for pct in (25, 50, 75, 95)
    }
    percentiles = exact_percentiles(card_trips, group_columns, percentile_specs).drop(
        "group_size"
    )
    return join_null_safe(totals, percentiles, group_columns, "left")


def fares_by_distance(trips: DataFrame, max_mile_band: int = 30) -> DataFrame:
    """Compute exact fare percentiles and mean unit prices by year, rate code and one-mile band."""
    group_columns = ["year", "rate_code_name", "mile_band"]
    mile_band = floor(least("trip_distance", lit(max_mile_band))).cast("int")
    binned_trips = trips.withColumn("mile_band", mile_band)
    means = binned_trips.groupBy(*group_columns).agg(
        avg("fare_per_mile").alias("mean_fare_per_mile"),
        avg("fare_per_minute").alias("mean_fare_per_minute"),
    )
    percentile_specs = {
        f"fare_p{pct}": Percentile("fare_amount", pct / 100) for pct in (10, 50, 90)
    }
    percentiles = exact_percentiles(
        binned_trips, group_columns, percentile_specs
    ).select(*group_columns, col("group_size").alias("trips"), *percentile_specs)
    return join_null_safe(percentiles, means, group_columns)


def find_fare_outliers(
    trips: DataFrame, min_peers: int = 5, factor: float = 3
) -> DataFrame:
    """Return trips with fares above ``factor`` times the median for their year, route and rate code.

    Fares are compared in whole cents, which doubles represent exactly. ``trips`` is scanned twice.
    """
    group_columns = ["year", *ROUTE_COLUMNS, "ratecodeid"]
    trips_with_cents = trips.withColumn(
        "cents", F.round(col("fare_amount").cast("double") * 100)
    )
    medians = exact_percentiles(
        trips_with_cents, group_columns, {"median_cents": Percentile("cents", 0.5)}
    )
    medians = materialize(
        medians.filter(col("group_size") >= min_peers), "median-fares"
    )
    return (
        join_lookup(trips_with_cents, medians, group_columns, uses="group_size")
        .filter(col("cents") > factor * col("median_cents"))
        .select(
            trip_key().alias("trip_id"),
            *group_columns,
            (col("cents") / 100).alias("fare_amount"),
            col("group_size").alias("peers"),
            (col("median_cents") / 100).alias("median_fare"),
            try_divide("cents", "median_cents").alias("fare_ratio"),
        )
    )
