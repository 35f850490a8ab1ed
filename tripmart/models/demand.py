"""Daily pickup forecasts per zone, backtested on the final weeks of the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    lit,
    pmod,
    sequence,
    unix_date,
)

from tripmart.functions.aggregates import sum_where
from tripmart.schemas import PICKUP
from tripmart.scratch import checkpoint

# Smoothing prior: a zone needs about this many recent trips on a given day of the week before its
# own seasonality outweighs the citywide pattern.
_PRIOR_TRIPS = 30.0


def backtest_demand(
    trips: DataFrame, horizon: int = 28, half_life_days: float = 42
) -> DataFrame:
    """Forecast the last ``horizon`` days per zone from earlier data, alongside the actuals.

    ``naive_trips`` is a seasonal naive baseline that repeats the last week before the horizon.
    """
    day = unix_date(col(PICKUP).cast("date")).alias("day")
    daily = checkpoint(
        trips.groupBy("pulocationid", day).agg(count("*").alias("trips"))
    )
    last_day = daily.agg(F.max("day")).first()[0] or 0
    first_day = last_day - horizon + 1

    def alias_daily_counts(day_column: str, count_column: str) -> DataFrame:
        return daily.withColumnsRenamed({"day": day_column, "trips": count_column})

    return (
        _estimate_weekday_rates(daily.filter(col("day") < first_day), half_life_days)
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .withColumn("naive_day", first_day - 7 + (col("day") - first_day) % 7)
        .join(
            alias_daily_counts("day", "actual_trips"), ["pulocationid", "day"], "left"
        )
        .join(
            alias_daily_counts("naive_day", "naive_trips"),
            ["pulocationid", "naive_day"],
            "left",
        )
        .select(
            "pulocationid",
            date_from_unix_date("day").alias("full_date"),
            "actual_trips",
            "naive_trips",
            get("rates", _weekday()).alias("forecast_trips"),
        )
        .fillna(0, ["actual_trips", "naive_trips"])
    )


def _weekday() -> Column:
    return pmod("day", lit(7))


def _estimate_weekday_rates(history: DataFrame, half_life_days: float) -> DataFrame:
    """Estimate each zone's pickups for each day of the week, as the array column ``rates``.

    A rate is the product of the zone's share of citywide trips, the citywide mean for that weekday
    and the zone's smoothed seasonal factor. Weights decay exponentially with age, and days with no
    trips in any zone are treated as missing data.
    """
    latest_day = history.agg(F.max("day")).scalar()
    weighted = history.withColumn(
        "weight", F.pow(0.5, (latest_day - col("day")) / half_life_days)
    )
    city_totals = (
        weighted.groupBy("day", "weight")
        .agg(F.sum("trips").alias("trips"))
        .groupBy(_weekday().alias("weekday"))
        .agg(
            F.sum(col("trips") * col("weight")).alias("trips"),
            F.sum("weight").alias("days"),
        )
        .collect()
    )
    totals_by_weekday = {row.weekday: row for row in city_totals if row.days > 0}
    city_trips = sum(row.trips for row in city_totals) or 1.0
    city_days = sum(row.days for row in city_totals) or 1.0

    weighted_trips = col("trips") * col("weight")
    zone_share = F.sum(weighted_trips) / city_trips

    def estimate_rate(weekday: int) -> Column:
        if weekday not in totals_by_weekday:
            return zone_share * (city_trips / city_days)
        expected = zone_share * totals_by_weekday[weekday].trips
        observed = sum_where(_weekday() == weekday, weighted_trips)
        seasonal_factor = (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
        return expected / totals_by_weekday[weekday].days * seasonal_factor

    return weighted.groupBy("pulocationid").agg(
        array(*map(estimate_rate, range(7))).alias("rates")
    )
