"""Dashboard queries over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.calendar import in_months
from tripmart.marts import fares, volume, zones
from tripmart.plans import publishing, reissues
from tripmart.plans.queries import create_lake_with_fact
from tripmart.sources import inputs
from tripmart.sources.lake import Lake
from tripmart.staging.queries import staged_trips, materialize_staged_trips
from tripmart.star.facts import fact_rows


def mart_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of trip counts and revenue by month and part of day.

    The mart is small enough for a dashboard to read in full, and is partitioned by month to support
    incremental refreshes.
    """
    mart = Lake.scratch(spark).volume_mart
    mart.overwrite(volume.trip_volume(_build_fact(spark, data_dir)))
    return mart.read()


def refresh_volume_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the reissued months and return the incrementally refreshed volume mart.

    The result matches a full refresh, but only the changed months are recomputed. The ``refreshed``
    column flags those months.
    """
    lake = create_lake_with_fact(spark, data_dir)
    publishing.refresh_volume(lake, lake.fact.months())
    reloaded_months = reissues.reload_months(
        lake, inputs.reissued_trips(spark, data_dir)
    )
    publishing.refresh_volume(lake, reloaded_months)
    return lake.volume_mart.read().withColumn("refreshed", in_months(reloaded_months))


def mart_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of fares and tips by payment type and pickup borough.

    One row per pair, across all months. Null and unknown codes or zones are grouped under null, so
    no trips are dropped.
    """
    mart = Lake.scratch(spark).fares_mart
    mart.overwrite(
        fares.fare_summary(_build_fact(spark, data_dir), inputs.zones(spark, data_dir))
    )
    return mart.read()


def mart_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of the ten busiest routes per pickup borough.

    One row per route, ranked within its borough so that the largest borough does not dominate the
    results.
    """
    mart = Lake.scratch(spark).flows_mart
    mart.overwrite(
        zones.busiest_routes(
            _build_fact(spark, data_dir), inputs.zones(spark, data_dir)
        )
    )
    return mart.read()


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue with a 7-day moving average and year-to-date totals.

    One row per calendar day of each year that has trips. Missing days are zero-filled so that
    outages stay visible.
    """
    return volume.daily_trend(staged_trips(spark, data_dir))


def time_slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, revenue and speed by hour of the week.

    Always 168 rows, aggregated across all years. Intended for shift planning.
    """
    return volume.hour_of_week_demand(staged_trips(spark, data_dir))


def borough_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year trip count ratios by borough.

    One row per month and borough with trips. A ratio is null if the comparison month had no trips.
    """
    return volume.borough_growth(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals for every combination of time grain, pickup borough and payment type.

    One row per group with trips. Distinct route counts are non-additive and cannot be rolled up in
    a dashboard, so each level is precomputed here.
    """
    return volume.subtotals(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trip counts and revenue by month and payment type.

    Seven rows per month, one per known payment code, to track the shift between cash and card.
    """
    return fares.payment_mix(staged_trips(spark, data_dir))


def tip_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip rate distribution of card payments by vendor and pickup borough.

    One row per pair, with exact percentiles. Cash tips are not recorded and would only add zeros.
    """
    return fares.tip_rates(staged_trips(spark, data_dir), inputs.zones(spark, data_dir))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare statistics by trip distance and rate code.

    One row per year, rate code and one-mile band (capped at 30), with exact percentiles for quoting
    fare ranges.
    """
    return fares.fares_by_distance(staged_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely overcharges: fares far above the median for their route and rate code.

    One row per trip whose fare exceeds three times the median of a peer group of at least five trips.
    """
    return fares.find_fare_outliers(
        materialize_staged_trips(spark, data_dir, "year", "fare_amount")
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between each pair of boroughs, split by weekday and weekend.

    One row per direction, including the reverse trip count to show where cabs return empty.
    """
    return zones.borough_flows(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net inflow by zone, showing cab surpluses and shortages.

    Twenty-four rows per zone, one per hour of the day. Net inflow is dropoffs minus pickups.
    """
    return zones.net_flows(staged_trips(spark, data_dir))


def zone_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by yearly pickups to show demand concentration and unserved zones.

    One row per year and zone in the lookup table, including zones with no trips.
    """
    return zones.demand_ranking(
        staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel time percentiles by route and part of day.

    One row per combination with trips. The exact median and 95th percentile measure travel time
    reliability.
    """
    return zones.travel_times(staged_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a zone's pickups far exceeded its baseline from recent weeks.

    One row per flagged zone and hour. Spikes suggest events or a vendor sending spurious records.
    """
    return zones.find_demand_spikes(staged_trips(spark, data_dir))


def _build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(staged_trips(spark, data_dir))
